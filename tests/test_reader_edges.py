"""Readers and jobs on awkward inputs: odd CSV files, tables of part files, missing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from scorecraft.operators.checks import DataCheckError, check_populated, check_unique_key
from scorecraft.plans import football
from scorecraft.sources.csv import read_csv, read_csv_folder, write_csv
from scorecraft.sources.play_files import import_play_files
from scorecraft.sources.tables import read_table
from scorecraft.streaming import jobs


def _text(*names):
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def test_csv_folder_matches_by_name_whatever_the_width(spark, tmp_path):
    names = [f"c{i}" for i in range(70)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(str(i) for i in range(70)) + "\n")
    (tmp_path / "blank.csv").write_text('c1,,c69,c1\n"two\nlines",2,3,4\n')
    got = {tuple(r) for r in read_csv_folder(spark, str(tmp_path), _text("c0", "c1", "c69")).collect()}
    assert got == {("0", "1", "69"), (None, "two\nlines", "3")}


def test_csv_round_trip_keeps_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" padded ", 'a "quoted"\nbreak')]
    write_csv(spark.createDataFrame(rows, _text("a", "b")), str(tmp_path / "out"))
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "out"), _text("a", "b")).collect()] == rows


def test_stream_reads_a_folder_of_part_files(spark, tiny_dir, tmp_path):
    games = read_table(spark, tiny_dir, "games")
    games.repartition(3).write.parquet(str(tmp_path / "games.parquet"))
    from_parts = jobs.games_stream_upsert(spark, str(tmp_path)).collect()
    assert from_parts and sorted(from_parts) == sorted(jobs.games_stream_upsert(spark, tiny_dir).collect())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.plays_stream_upsert(spark, str(tmp_path))


@pytest.mark.parametrize("table, column", [("plays", "epa"), ("plays", "loaded_at"), ("games", "updated_at")])
def test_panel_names_a_missing_column(spark, tiny_dir, tmp_path, table, column):
    for name in ("plays", "games"):
        rows = read_table(spark, tiny_dir, name)
        (rows.drop(column) if name == table else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(DataCheckError, match=column):
        football.team_season_panel(spark, str(tmp_path))


def test_data_checks_raise(spark):
    rows = spark.createDataFrame([(1, None), (1, None)], "k int, v int")
    with pytest.raises(DataCheckError, match="repeat"):
        check_unique_key(rows, ["k"])
    with pytest.raises(DataCheckError, match="hold no values"):
        check_populated(rows, ["k", "v"])


def test_play_files_replace_their_seasons_and_must_hold_the_needed_columns(spark, tiny_dir, tmp_path):
    plays = read_table(spark, tiny_dir, "plays")
    first, second = [r[0] for r in plays.select("season").distinct().orderBy("season").limit(2).collect()]
    log = str(tmp_path / "log")
    for season, name, gone in ((first, "a", "sack"), (second, "b", "drive")):
        plays.filter(plays["season"] == season).drop(gone).write.parquet(str(tmp_path / name / "deep"))
        got = import_play_files(spark, str(tmp_path / name), log)
    own = got.filter(got["season"] == first)
    assert own.filter("sack = 0").count() == own.count() == plays.filter(plays["season"] == first).count()
    assert got.filter(got["season"] == second).filter("drive IS NOT NULL").count() == 0
    assert all(f"season={first}" in f for f in own.inputFiles()) or "PartitionFilters: [isnotnull(season" in own._jdf.queryExecution().toString()
    plays.drop("epa", "posteam").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(DataCheckError, match="lacks epa, posteam"):
        import_play_files(spark, str(tmp_path / "bad"), log)
