"""Team form, rankings and forecasts: reference SQL, models fitted by hand, and no knowledge of later games."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from scorecraft.plans import football_sql, form
from scorecraft.sources.tables import GAMES
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("job,reference", [
    (form.team_form_before_game, football_sql.FORM_BEFORE_GAME_SQL),
    (form.weekly_power_rankings, football_sql.WEEKLY_RANKINGS_SQL),
], ids=["form", "rankings"])
def test_report_matches_reference_sql(spark, tiny_dir, job, reference):
    assert_same_rows(job(spark, tiny_dir), reference, duck_for(tiny_dir))


def _game(i, day, home, away, scores=(None, None), season=2020):
    return (f"g{i}", season, "REG", day, dt.date(season, 9, day), home, away, *scores, None)


PLAYS = "game_id string, posteam string, defteam string, epa double"


def test_form_ignores_the_same_day_and_the_game_itself(spark):
    games = [_game(1, 1, "A", "B", (7, 3)), _game(2, 2, "C", "A", (5, 5)), _game(3, 2, "A", "D", (1, 0)),
             _game(4, 9, "B", "A"), _game(5, 9, "E", "E", (1, 1)), _game(6, 10, "E", "A", (0, 9))]
    plays = [("g1", "A", "B", 1.0), ("g1", "A", "B", 2.0), ("g1", "B", "A", -1.0), ("g2", "A", "C", 6.0),
             ("g3", "D", "A", 4.0), ("g4", "A", "B", 99.0), ("g5", "E", "E", 2.0), ("other", "A", "B", 50.0)]
    table, log = spark.createDataFrame(games, GAMES), spark.createDataFrame(plays, PLAYS)
    got = {(r["game_id"], r["venue"]): tuple(r)[6:] for r in form.build_form_before_games(table, log).collect()}
    assert len(got) == 12
    assert got["g1", "HOME"] == (0, None, None, None, None)
    assert got["g2", "AWAY"] == got["g3", "HOME"] == (1, 1.5, -1.0, 1.0, 4.0)
    assert got["g4", "AWAY"] == (3, 3.0, 1.5, 2 / 3, 5 / 3)
    assert got["g6", "HOME"] == (1, 2.0, 2.0, 0.0, 0.0)


def _fit(x, y):
    """Newton's method in memory: intercept and slope."""
    design = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ b))
        b += np.linalg.solve((design.T * (p * (1 - p))) @ design, design.T @ (y - p))
    return b


def test_game_forecast_knows_earlier_seasons_only(spark):
    folder = data_dir("sf0.1")
    games, valid = form._games_and_plays(spark, folder)
    rows = form.build_form_before_games(games, valid).collect()
    diffs = {}
    for r in rows:
        if r["prior_epa_off"] is not None and r["prior_epa_def"] is not None:
            diffs.setdefault(r["game_id"], {})[r["venue"]] = r["prior_epa_off"] - r["prior_epa_def"]
    diffs = {g: d["HOME"] - d["AWAY"] for g, d in diffs.items() if len(d) == 2}
    played = {r["game_id"]: r for r in games.collect()}
    got = {r["game_id"]: r for r in form.game_win_forecast(spark, folder).collect()}
    assert got.keys() == played.keys()
    for season in (2008, 2015, 2024):
        known = [(diffs[i], float(g["home_score"] > g["away_score"])) for i, g in played.items()
                 if g["season"] < season and i in diffs and g["home_score"] is not None and g["away_score"] is not None]
        x, y = map(np.array, zip(*known))
        ones, zeros = x[y == 1], x[y == 0]
        finite = len(ones) and len(zeros) and zeros.max() > ones.min() and ones.max() > zeros.min()
        a, b = _fit(x, y) if finite else (None, None)
        for i, g in got.items():
            if g["season"] != season:
                continue
            assert g["n_train"] == len(known)
            if i not in diffs or not finite:
                assert g["p_home"] is None
            else:
                assert math.isclose(g["p_home"], 1 / (1 + math.exp(-a - b * diffs[i])), rel_tol=1e-6)
    first = min(g["season"] for g in got.values())
    assert all(g["n_train"] == 0 and g["p_home"] is None for g in got.values() if g["season"] == first)


SIDES = "match_date date, win_flag int, xg_diff double, home_flag int"


def _sides(years, rule):
    draw = random.Random(1)
    rows = []
    for year in years:
        for _ in range(60):
            x = draw.gauss(0, 1)
            won = rule(draw, x)
            rows += [(dt.date(year, 5, 1), won, x, 1), (dt.date(year, 5, 1), int(not won and draw.random() < 0.8), -x, 0)]
    return rows
