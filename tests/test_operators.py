"""Operators on small rows built here, including nulls, ties and repeats,
checked against closed forms or brute-force computations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.functions.expressions import split_two_numbers, top_names
from scorecraft.operators.ranking import percentile_rank
from scorecraft.operators.relational import latest_per_key
from scorecraft.operators.stats import (
    exact_quantiles,
    kernel_density,
    linear_trends,
    median_abs_deviation,
    student_t_two_sided_p,
)
from scorecraft.operators.tiers import optimal_1d_tiers


def test_percentile_rank_ties_nulls_and_single_value(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("a", None), ("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = [(r["g"], r["x"], r["p"]) for r in df.select("g", "x", percentile_rank("x", ["g"]).alias("p")).collect()]
    want = sorted([("a", 1.0, 0.0), ("a", 2.0, 1 / 3), ("a", 2.0, 1 / 3), ("a", 5.0, 1.0), ("a", None, None),
                   ("b", 7.0, None)], key=lambda t: (t[0], t[1] is None, t[1] or 0))
    got = sorted(got, key=lambda t: (t[0], t[1] is None, t[1] or 0))
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert (g[2] is None and w[2] is None) or math.isclose(g[2], w[2])


@pytest.mark.parametrize("sizes", [[1, 2, 3, 4, 17, 250, 1000]])
def test_exact_quantiles_match_type7(spark, sizes):
    rng = np.random.default_rng(7)
    rows = []
    for gi, n in enumerate(sizes):
        vals = np.round(rng.normal(size=n), 2)  # rounding creates repeated values
        rows += [(gi, float(v)) for v in vals]
        rows.append((gi, None))
    df = spark.createDataFrame(rows, "g int, x double")
    probs = {"q10": 0.1, "q25": 0.25, "med": 0.5, "q90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, ["g"], accuracy=100).collect()}
    for gi, n in enumerate(sizes):
        vals = np.array([v for g, v in rows if g == gi and v is not None])
        assert got[gi]["n"] == n
        for name, p in probs.items():
            assert math.isclose(got[gi][name], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_quantiles_with_a_null_group_and_a_value_that_fills_most_of_it(spark):
    rng = np.random.default_rng(3)
    groups = {None: [5.0] * 4000 + rng.normal(5, 1, 1000).tolist(), "a": rng.exponential(size=5000).tolist(), "b": [2.5]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, x double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"low": 0.05, "mid": 0.5, "top": 1.0}, ["g"], accuracy=200).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        assert np.allclose([got[g][c] for c in ("low", "mid", "top")], np.quantile(vs, [0.05, 0.5, 1.0]), rtol=1e-12)


def test_median_abs_deviation_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    r = median_abs_deviation(df, "x").first()
    assert r["median"] == 3.0 and r["mad"] == 1.5


def test_split_two_numbers_handles_dashes_and_notes(spark):
    rows = [("2–1",), ("3 — 3",), ("0-2 (4–2 pen)",), ("5",), (None,), ("x",)]
    df = spark.createDataFrame(rows, "s string")
    a, b = split_two_numbers("s")
    got = [(r[0], r[1]) for r in df.select(a, b).collect()]
    assert got == [(2, 1), (3, 3), (0, 2), (5, None), (None, None), (None, None)]


def test_latest_per_key_keeps_latest_and_collapses_repeats(spark):
    rows = [(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, "only"), (3, 7, "late-old"), (3, 9, "kept")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(1, 20, "new"), (2, 5, "only"), (3, 9, "kept")]


def test_top_names_skip_nulls_and_keep_order_on_ties(spark):
    df = spark.createDataFrame([(1.0, 3.0, 3.0, None), (None, None, None, None), (None, 2.0, None, None)],
                               "a double, b double, c double, d double")
    expr = top_names([("A", "a"), ("B", "b"), ("C", "c"), ("D", "d")], 2)
    assert [r[0] for r in df.select(expr).collect()] == ["B, C", None, "B"]


def _brute_tiers(values, k):
    distinct = sorted(set(values))
    best = None
    for cuts in itertools.combinations(range(1, len(distinct)), min(k, len(distinct)) - 1):
        bounds = [0, *cuts, len(distinct)]
        groups = [set(distinct[bounds[i]:bounds[i + 1]]) for i in range(len(bounds) - 1)]
        sse = 0.0
        for g in groups:
            members = [v for v in values if v in g]
            m = sum(members) / len(members)
            sse += sum((v - m) ** 2 for v in members)
        if best is None or sse < best[0] - 1e-12:
            best = (sse, groups)
    return best[1]


def _expected_tiers(values, k):
    groups = _brute_tiers(values, k)
    means = sorted(((sum(v for v in values if v in g) / sum(1 for v in values if v in g)), g) for g in groups)
    expected = {}
    for rank, (mean, g) in enumerate(reversed(means), start=1):
        for v in g:
            expected[v] = (f"Tier {rank}", mean)
    return expected


@pytest.mark.parametrize("k", [4, 2, 5])
def test_optimal_tiers_equal_brute_force(spark, k):
    rng = np.random.default_rng(3 + k)
    values = [float(v) for v in np.round(np.concatenate([rng.normal(0, 1, 12), rng.normal(5, 1, 8)]), 1)]
    values += values[:3]  # repeated values share a tier
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(999, None)], "id int, x double")
    out = optimal_1d_tiers(df, "x", k).collect()
    expected = _expected_tiers(values, k)
    assert len(out) == len(values) + 1
    for r in out:
        if r["x"] is None:
            assert r["tier"] is None and r["tier_mean"] is None
        else:
            assert r["tier"] == expected[r["x"]][0]
            assert r["tier_mean"] == pytest.approx(expected[r["x"]][1], rel=1e-9, abs=1e-12)


def _least_cost(values, k):
    """Least squared deviations of k groups of sorted values, trying every cut."""
    x = np.sort(values) - np.mean(values)
    n, total, squares = np.arange(len(x) + 1), np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    best = np.append(0.0, np.full(len(x), np.inf))
    for _ in range(k):
        best = np.array([np.inf] + [
            np.min(best[:j] + squares[j] - squares[:j] - (total[j] - total[:j]) ** 2 / (j - n[:j])) for j in range(1, len(x) + 1)])
    return best[-1]


def test_tiers_of_many_values_stay_optimal(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.exponential(1, 4000), np.full(1500, 0.25), rng.normal(6, 0.3, 500)])
    df = spark.createDataFrame([(float(v),) for v in [*values, math.nan]], "x double").repartition(5)
    rows = optimal_1d_tiers(df, "x", 4, most_values=300).collect()
    assert [r["tier"] for r in rows if math.isnan(r["x"])] == [None]
    rows = [r for r in rows if not math.isnan(r["x"])]
    assert {r["tier"] for r in rows} == {"Tier 1", "Tier 2", "Tier 3", "Tier 4"}
    assert sum((r["x"] - r["tier_mean"]) ** 2 for r in rows) == pytest.approx(_least_cost(values, 4), rel=1e-9)
    assert optimal_1d_tiers(df.limit(0), "x").count() == 0


def test_optimal_tiers_with_fewer_values_than_tiers(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 7.0), (4, None)], "id int, x double")
    out = {r["id"]: (r["tier"], r["tier_mean"]) for r in optimal_1d_tiers(df, "x", 4).collect()}
    assert out == {1: ("Tier 2", 2.0), 2: ("Tier 2", 2.0), 3: ("Tier 1", 7.0), 4: (None, None)}


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 7.5, 10.0]
    df = spark.createDataFrame([("m", v) for v in vals] + [("m", None)], "metric string, value double")
    out = sorted(kernel_density(df, "metric", "value", points=16).collect(), key=lambda r: r["i"])
    x = np.array(vals)
    sd = x.std(ddof=1)
    iqr = np.quantile(x, 0.75) - np.quantile(x, 0.25)
    h = 0.9 * min(sd, iqr / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 16)
    dens = np.array([np.mean(np.exp(-((g - x) / h) ** 2 / 2) / math.sqrt(2 * math.pi)) / h for g in grid])
    assert len(out) == 16
    for r, g, d in zip(out, grid, dens):
        assert math.isclose(r["x"], g, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["density"], d, rel_tol=1e-9)
        assert math.isclose(r["bandwidth"], h, rel_tol=1e-12)


def test_linear_trends_and_t_test(spark):
    rows = [(1.0, 2.0), (2.0, 4.5), (3.0, 5.5), (4.0, 8.5), (5.0, 9.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    r = {(x["x"], x["y"]): x for x in linear_trends(df, ["a", "b"]).collect()}[("a", "b")]
    xs, ys = np.array([1, 2, 3, 4, 5.0]), np.array([2, 4.5, 5.5, 8.5, 9.0])
    slope, intercept = np.polyfit(xs, ys, 1)
    rr = np.corrcoef(xs, ys)[0, 1]
    assert r["n"] == 5
    assert math.isclose(r["slope"], slope, rel_tol=1e-9)
    assert math.isclose(r["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(r["t_value"], rr * math.sqrt(3 / (1 - rr * rr)), rel_tol=1e-9)


def test_student_t_p_values_known_points():
    assert math.isclose(student_t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(student_t_two_sided_p(0.0, 5), 1.0, rel_tol=1e-12)
    assert math.isclose(student_t_two_sided_p(-3.0, 2), 0.09546597, rel_tol=1e-6)


def test_exact_quantile_type7_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    r = exact_quantiles(df, F.col("x"), {"q25": 0.25, "m": 0.5, "q75": 0.75}).first()
    assert (r["q25"], r["m"], r["q75"]) == (1.75, 3.0, 5.0)


def test_exact_quantiles_with_one_value_on_most_rows(spark):
    values = np.concatenate([np.full(20_000, 5.0), np.arange(3_000) / 300])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = {"low": 0.05, "mid": 0.5, "high": 0.95}
    row = exact_quantiles(df, "x", probs, accuracy=100).first()
    for name, p in probs.items():
        assert math.isclose(row[name], float(np.quantile(values, p)), rel_tol=1e-12)
