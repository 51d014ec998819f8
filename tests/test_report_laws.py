"""Reports without reference SQL, checked by the laws they must obey on the
sf0.01 tables (shares sum to 100, probabilities add up, grids have the
stated points, tiers are ordered) and by brute force where it is small."""

import math

import numpy as np
from pyspark.sql import functions as F

from scorecraft.plans import audience, football, qualification, roster
from scorecraft.sources.tables import read_table


def test_top_pillars_and_long_form(spark, small_dir):
    index = football.team_season_index(spark, small_dir)
    tops = {(r["season"], r["team"]): r["top_pillars"] for r in football.build_top_pillars(index).collect()}
    names = [("Offense", "offensive_score"), ("Defense", "defensive_score"), ("Situational", "situational_score"),
             ("QB", "qb_score")]
    for r in index.collect():
        present = [(-r[c], i, n) for i, (n, c) in enumerate(names) if r[c] is not None]
        want = ", ".join(n for _, _, n in sorted(present)[:2]) or None
        assert tops[(r["season"], r["team"])] == want
    long = football.build_pillars_long(index)
    assert long.count() == 5 * index.count()
    assert long.filter(F.col("label") != F.concat_ws(" ", "team", F.col("season").cast("string"))).count() == 0


def test_champion_best_pillars_are_the_champions_top_pillars(spark, small_dir):
    best = football.champion_best_pillars(spark, small_dir)
    assert best.columns == ["season", "team", "top_pillars", "sbwi", "season_rank"]
    got = {(r["season"], r["team"]): (r["top_pillars"], r["sbwi"], r["season_rank"]) for r in best.collect()}
    champions = {(r["season"], r["champion"]) for r in football.season_champions(spark, small_dir).collect()}
    index = football.team_season_index(spark, small_dir)
    tops = {(r["season"], r["team"]): r["top_pillars"] for r in football.build_top_pillars(index).collect()}
    scores = {(r["season"], r["team"]): (r["sbwi"], r["season_rank"]) for r in index.collect()}
    want = {key: (tops[key], *scores[key]) for key in champions if key in tops}
    assert len(got) == len(best.collect()) and got.keys() == want.keys()
    for key, (top, sbwi, rank) in want.items():
        assert got[key][0] == top and got[key][2] == rank
        assert (got[key][1] is None and sbwi is None) or math.isclose(got[key][1], sbwi, rel_tol=1e-9)


def _trend_by_hand(rows):
    scores = ["sbwi", "offensive_score", "defensive_score", "situational_score", "qb_score", "season_rank"]
    by_key = {(r["team"], r["season"]): r for r in rows}
    out = {}
    for (team, season), r in by_key.items():
        prev = by_key.get((team, season - 1))
        out[(team, season)] = {
            f"{c}_change": None if prev is None or r[c] is None or prev[c] is None else r[c] - prev[c] for c in scores
        }
    return out


def _assert_trend(trend_rows, index_rows):
    want = _trend_by_hand(index_rows)
    got = {(r["team"], r["season"]): r for r in trend_rows}
    assert got.keys() == want.keys() and len(trend_rows) == len(index_rows)
    for key, changes in want.items():
        for c, v in changes.items():
            g = got[key][c]
            assert (g is None) == (v is None), (key, c, g, v)
            if v is not None:
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-12), (key, c, g, v)


def test_index_trend_with_gaps_and_nulls(spark):
    # Made-up index rows: a team with a season gap, a null score and a single season.
    rows = [
        ("AAA", 2001, 0.5, 0.4, 0.6, 0.5, 0.3, 2), ("AAA", 2002, 0.7, None, 0.6, 0.6, 0.8, 1),
        ("AAA", 2004, 0.2, 0.1, 0.2, 0.3, 0.2, 3), ("AAA", 2005, 0.4, 0.3, 0.5, 0.4, 0.4, 2),
        ("BBB", 2001, 0.6, 0.7, 0.5, 0.6, 0.6, 1), ("BBB", 2002, 0.3, 0.2, 0.4, 0.3, 0.3, 2),
        ("CCC", 2003, 0.9, 0.9, 0.9, 0.9, 0.9, 1),
    ]
    index = spark.createDataFrame(rows, "team string, season int, sbwi double, offensive_score double, "
                                        "defensive_score double, situational_score double, qb_score double, "
                                        "season_rank int")
    trend = football.build_index_trend(index).collect()
    _assert_trend(trend, [r.asDict() for r in index.collect()])
    by = {(r["team"], r["season"]): r for r in trend}
    assert by[("AAA", 2004)]["sbwi_change"] is None and by[("CCC", 2003)]["sbwi_change"] is None
    assert by[("AAA", 2002)]["offensive_score_change"] is None
    assert by[("AAA", 2002)]["season_rank_change"] == -1


def test_index_trend_equals_brute_force(spark, small_dir):
    index = football.team_season_index(spark, small_dir)
    _assert_trend(football.build_index_trend(index).collect(), [r.asDict() for r in index.collect()])


def test_approx_deciles_within_rank_error(spark, small_dir):
    approx = football.season_epa_quantiles_approx(spark, small_dir).collect()
    valid = football.build_valid_plays(read_table(spark, small_dir, "plays"), ["season", "epa"]).toPandas()
    for r in approx:
        vals = np.sort(valid.loc[valid.season == r["season"], "epa"].to_numpy())
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], side="left") + 1
        hi = np.searchsorted(vals, r["value"], side="right")
        target = r["p"] * n
        assert min(abs(lo - target), abs(hi - target)) <= max(0.001 * n, 1) or lo <= target <= hi


def test_country_top_bottom(spark, small_dir):
    out = roster.country_top_bottom_metrics(spark, small_dir).collect()
    countries = read_table(spark, small_dir, "skaters").select("country").distinct().count()
    assert len(out) == 2 * countries
    for r in out:
        assert len(r["top2"].split(", ")) == 2 and len(r["bot2"].split(", ")) == 2


def test_qualification_model_and_histogram(spark, small_dir):
    table = {r["term"]: r for r in qualification.qualification_model(spark, small_dir).collect()}
    assert set(table) == {"intercept", "GFPG", "PDO", "SV_PCT"}
    hist = qualification.qualification_fitted_histogram(spark, small_dir).toPandas()
    assert hist["count"].sum() == read_table(spark, small_dir, "team_seasons").dropna(
        subset=["PLAYOFF", "GFPG", "PDO", "SV_PCT"]).count()


def test_audience_trends_and_density(spark, small_dir):
    trends = audience.audience_linear_trends(spark, small_dir).collect()
    assert len(trends) == 12
    for r in trends:
        if r["p_value"] is not None:
            assert 0.0 <= r["p_value"] <= 1.0
    dens = audience.audience_metric_density(spark, small_dir).toPandas()
    for metric, g in dens.groupby("metric"):
        g = g.sort_values("i")
        assert len(g) == 512
        integral = np.trapezoid(g["density"], g["x"])
        assert abs(integral - 1.0) < 0.01
