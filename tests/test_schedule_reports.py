"""Plays against the schedule, margin ratings, postseason and bracket odds, and look-alike champions."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.plans import football, football_sql, qualification, schedule
from scorecraft.session import fresh_path
from scorecraft.sources.tables import GAMES, PLAYS, read_table
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,reference", [
    (schedule.play_game_reconciliation, football_sql.RECONCILIATION_SQL),
    (schedule.postseason_matchup_odds, football_sql.MATCHUP_ODDS_SQL),
    (football.champion_lookalikes, football_sql.CHAMPION_LOOKALIKES_SQL),
], ids=["reconciliation", "matchups", "lookalikes"])
def test_report_matches_reference_sql(spark, scale, job, reference):
    assert_same_rows(job(spark, data_dir(scale)), reference, duck_for(data_dir(scale)))


def test_contradicting_plays_are_set_aside_unchanged(spark, small_dir):
    path = fresh_path(spark, "set_aside")
    report = schedule.reconcile_plays(read_table(spark, small_dir, "plays"), read_table(spark, small_dir, "games"), path)
    assert_same_rows(spark.read.parquet(path), football_sql.CONTRADICTING_PLAYS_SQL, duck_for(small_dir))
    assert report.agg(F.sum("plays")).first()[0] == football.plays_current(spark, small_dir).count()


def _game(i, home, away, scores=(None, None), season=2020, kind="REG"):
    return (f"g{i}", season, kind, 1, dt.date(season, 9, 1), home, away, *scores, dt.datetime(2021, 1, 1))


def test_every_state_of_a_game(spark):
    games = spark.createDataFrame(
        [_game(1, "A", "B", (1, 0)), _game(2, "A", "B"), _game(3, "A", "B", (1, 0)), _game(4, "A", "B", (1, None))], GAMES)
    known = [(1, "g1", 2020, "A", "B"), (2, "g1", 2020, "A", None), (3, "g1", 2019, "C", "B"), (4, "g1", 2020, "B", "D"),
             (5, "g2", 2020, None, None), (6, "G1", 2020, "A", "B")]
    plays = spark.createDataFrame([dict(zip(("play_id", "game_id", "season", "posteam", "defteam"), p)) for p in known], PLAYS)
    got = {r["game_id"]: tuple(r)[1:] for r in schedule.build_reconciliation(plays, games).collect()}
    assert got == {
        "g1": (2020, "ok", 4, 2, 1), "g2": (2020, "no result", 1, 0, 0), "g3": (2020, "no plays", 0, 0, 0),
        "g4": (2020, "not played", 0, 0, 0), "G1": (None, "no game", 1, None, None),
    }
    assert {r["play_id"] for r in schedule.build_contradicting_plays(plays, games).collect()} == {3, 4, 6}
    assert schedule.build_reconciliation(plays.limit(0), games.limit(0)).count() == 0


def test_ratings_correct_for_the_opponents(spark):
    games = [_game(1, "A", "B", (7, 0)), _game(2, "B", "C", (5, 3)), _game(3, "X", "Y", (0, 4)), _game(4, "Y", "X", (2, 0)),
             _game(5, "A", "A", (9, 0)), _game(6, "A", "C"), _game(7, "C", "A", (50, 0), kind="SB"), _game(8, "C", "A", (3, 0), 2021)]
    got = {(r["season"], r["team"]): r for r in schedule.build_schedule_ratings(spark.createDataFrame(games, GAMES)).collect()}
    want = {"A": 16 / 3, "B": -5 / 3, "C": -11 / 3, "X": -1.5, "Y": 1.5}
    assert {t for s, t in got if s == 2020} == set(want)
    assert all(math.isclose(got[2020, t]["rating"], r, abs_tol=1e-9) for t, r in want.items())
    assert got[2020, "X"]["games"] == 2 and math.isclose(got[2021, "C"]["rating"], 1.5)


def test_ratings_solve_the_stored_schedule(spark):
    games = football.build_current_games(read_table(spark, data_dir("sf0.1"), "games"))
    swapped = games.withColumns({
        "home_team": F.col("away_team"), "away_team": F.col("home_team"), "home_score": F.col("away_score"),
        "away_score": F.col("home_score"),
    })
    ratings = {(r["season"], r["team"]): r for r in schedule.build_schedule_ratings(games).collect()}
    other = {(r["season"], r["team"]): r["rating"] for r in schedule.build_schedule_ratings(swapped).collect()}
    assert ratings.keys() == other.keys() and all(abs(ratings[k]["rating"] - other[k]) < 1e-6 for k in other)
    met = {}
    for g in games.filter("game_type = 'REG' AND home_team <> away_team").dropna(subset=["home_score", "away_score"]).collect():
        met.setdefault((g["season"], g["home_team"]), []).append((g["away_team"], g["home_score"] - g["away_score"]))
        met.setdefault((g["season"], g["away_team"]), []).append((g["home_team"], g["away_score"] - g["home_score"]))
    assert met.keys() == ratings.keys()
    for (season, team), seen in met.items():
        row = ratings[season, team]
        opponents = np.mean([ratings[season, o]["rating"] for o, _ in seen])
        assert row["games"] == len(seen) and math.isclose(row["mean_margin"], np.mean([m for _, m in seen]), abs_tol=1e-9)
        assert abs(row["schedule_strength"] - opponents) < 1e-6
        assert abs(row["rating"] - row["mean_margin"] - row["schedule_strength"]) < 1e-9


def test_matchup_without_known_strength_stays(spark):
    games = [_game(1, "A", "B", (3, 1)), _game(2, "A", "B", (0, 1), kind="SB"), _game(3, "A", "N", (1, 0), kind="WC"),
             _game(4, "B", "A", (2, 2), kind="DIV")]
    got = {r["game_id"]: r for r in schedule.build_matchup_odds(spark.createDataFrame(games, GAMES)).collect()}
    assert math.isclose(got["g2"]["p_home"], 0.9) and got["g2"]["winner"] == "B" and got["g2"]["favourite_won"] is False
    assert got["g3"]["winner"] == "A" and got["g3"]["p_home"] is None and got["g3"]["favourite_won"] is None
    assert got["g4"]["winner"] is None and got["g4"]["favourite_won"] is None and len(got) == 3


def _bracket_by_hand(strengths):
    """Title and final chances by playing every outcome of the bracket; ``strengths`` are in seed order."""
    size = 1
    while size < len(strengths):
        size *= 2
    title, final = np.zeros(len(strengths)), np.zeros(len(strengths))

    def play(slots, chance):
        if len(slots) == 1:
            title[slots[0]] += chance
            return
        if len(slots) == 2:
            final[slots] += chance
        pairs = [(slots[i], slots[-1 - i]) for i in range(len(slots) // 2)]
        for picks in itertools.product(*[[(a, None)] if b is None else [(a, b), (b, a)] for a, b in pairs]):
            p = chance
            for won, lost in picks:
                if lost is not None:
                    total = strengths[won] + strengths[lost]
                    p *= strengths[won] / total if total else 0.5
            if p:
                play([won for won, _ in picks], p)

    play([*range(len(strengths)), *[None] * (size - len(strengths))], 1.0)
    return final, title


STANDINGS = "season string, rank int, team string, playoff boolean, gf int, ga int"


def test_lookalike_ties_and_missing_pillars(spark):
    schema = "season int, team string, offensive_score double, defensive_score double, situational_score double, qb_score double"
    rows = [(1, "A", 0.5, 0.5, 0.5, 0.5), (2, "B", 0.5, 0.5, 0.5, 0.5), (2, "C", None, 0.5, 0.5, 0.5), (3, "D", 0.5, 0.5, 0.5, 0.9),
            (3, "E", 0.5, 0.5, 0.5, None), (3, "F", 0.5, 0.5, 0.5, 0.1), (3, "G", 0.5, 0.5, 0.5, 0.6)]
    index = spark.createDataFrame(rows, schema)
    got = {r["team"]: tuple(r)[2:] for r in football.build_champion_lookalikes(index, index.filter("team in ('A', 'B', 'C')")).collect()}
    none = (None,) * 4
    assert got["A"] == got["C"] == got["E"] == none and got["B"] == (1, "A", 0.0, 1)
    assert got["D"] == (2, "B", pytest.approx(0.4), 2) and got["F"][3] == 2 and got["G"][3] == 1


def test_hockey_pillars_by_hand(spark, small_dir):
    stats = read_table(spark, small_dir, "team_seasons")
    table = stats.toPandas().drop_duplicates(["SEASON", "TEAM"]).set_index(["SEASON", "TEAM"])
    scores = {}
    for pillar, metrics in qualification.HOCKEY_PILLARS.items():
        placed = []
        for metric, up in metrics.items():
            by = table[metric].groupby("SEASON")
            share = (by.rank(method="min") - 1) / (by.transform("count") - 1)
            placed.append(share if up else 1 - share)
        scores[pillar] = 100 * sum(placed) / len(placed)
    got = qualification.hockey_team_pillars(spark, small_dir).collect()
    assert len(got) == len(table)
    for r in got:
        want = [scores[p][r["season"], r["team"]] for p in qualification.HOCKEY_PILLARS]
        assert np.allclose([r[p] for p in qualification.HOCKEY_PILLARS], want) and math.isclose(r["balance"], np.mean(want))
