"""Row numbers over several partitions, against sorting in memory and reference SQL."""

import random

import pytest

from scorecraft.operators.ranking import number_rows
from scorecraft.plans import football_sql, history
from tests.conftest import assert_same_rows


def _numbered(rows):
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0] is not None, r[0] or 0))
    valued = [r[2] for r in rows if r[2] is not None]
    seen, out = {}, []
    for place, (k, g, v) in enumerate(order, 1):
        seen[g] = seen.get(g, 0) + 1
        share = None if v is None or len(valued) == 1 else sum(x < v for x in valued) / (len(valued) - 1)
        out.append((k, g, v, place, seen[g], share))
    return out


@pytest.mark.parametrize("values", [[0.5], [0.0, 0.0, 0.0, 0.0, 1.0, None], list(range(50)), [None], [2.0, 2.0, 1.0]])
def test_numbers_have_no_gaps_with_ties_nulls_and_a_value_that_fills_blocks(spark, values):
    draw = random.Random(len(values))
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice(values)) for i in range(600)]
    rows = [(k, g, None if v is None else float(v)) for k, g, v in rows] + [(None, "a", 2.0)]
    table = spark.createDataFrame(rows, "k long, g string, v double").repartition(5)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several blocks of few rows
    try:
        got = number_rows(table, "v", ["k"], {"place": [], "group_place": ["g"]}, percentile="share").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert sorted(map(tuple, got), key=lambda r: r[3]) == _numbered(rows)


def test_numbers_of_an_empty_table(spark):
    none = spark.createDataFrame([], "k long, v double")
    assert number_rows(none, "v", ["k"], {"place": []}, percentile="share").collect() == []


def test_play_ranking_matches_reference_sql(spark, small_dir, duck):
    assert_same_rows(history.all_time_play_ranking(spark, small_dir), football_sql.PLAY_RANKING_SQL, duck)


def test_play_ranking_example(spark):
    plays = spark.createDataFrame(
        [(i, 2020 + i % 2, "A", e, " as given ") for i, e in enumerate([2.0, 1.0, 5.0, 2.0])],
        "play_id long, season int, posteam string, epa double, description string",
    )
    got = {r["play_id"]: (r["all_time_place"], r["season_place"], r["percentile"]) for r in history.build_play_ranking(plays).collect()}
    assert got == {2: (1, 1, 1.0), 0: (2, 2, 1 / 3), 3: (3, 1, 1 / 3), 1: (4, 2, 0.0)}
    assert history.build_play_ranking(plays.limit(1)).first()["percentile"] is None
