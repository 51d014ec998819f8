"""Statistical transforms over whole tables or groups.

Exact quantiles hold no group in memory: a first pass builds a mergeable quantile
sketch per group, a second pass counts the rows below a bracket around each
wanted rank and those of every distinct value inside it, and a running count over
the sorted values finds the rank.  The sketch's rank guarantee decides the bracket
width, so the answer is exact (type 7 interpolation) while less than a thousandth
of a large group is sorted, in a sort that may spill.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.functions.expressions import normal_density
from scorecraft.operators.relational import attach

_DEFAULT_ACCURACY = 10000


def _bracket_probs(p: float, deltas: Sequence[float]) -> list[tuple[float, float]]:
    return [(max(0.0, p - d), min(1.0, p + d)) for d in deltas]


def exact_quantiles(
    df: DataFrame,
    col: str | Column,
    probs: dict[str, float],
    by: Sequence[str] = (),
    accuracy: int = _DEFAULT_ACCURACY,
    count_col: str | None = "n",
) -> DataFrame:
    """Type 7 quantiles of a column per group: one row per group.

    ``probs`` maps output names to probabilities.  Null values are skipped;
    groups with no value give no row.
    """
    by = list(by)
    xcol = F.col(col) if isinstance(col, str) else col
    base = df.select(*by, xcol.cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    eps = 1.0 / accuracy
    deltas = [4.0 * eps, 1.0 / 256, 1.0 / 32, 1.0 / 4]
    grid: list[float] = []
    for p in probs.values():
        for lo, hi in _bracket_probs(p, deltas):
            grid.extend([lo, hi])
    grid = sorted(set(grid))
    pos = {g: i for i, g in enumerate(grid)}

    sketch = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
        F.percentile_approx("_x", grid, accuracy).alias("_q"),
    )
    n = F.col("_n").cast("double")
    bounds = []
    for name, p in probs.items():
        lo_expr, hi_expr = F.col("_min"), F.col("_max")
        # widest bracket first, so the narrowest that is guaranteed wins
        for d, (lo, hi) in reversed(list(zip(deltas, _bracket_probs(p, deltas)))):
            ok = F.lit(d) >= F.lit(2.0 * eps) + F.lit(3.0) / n
            lo_expr = F.when(ok, F.col("_q")[pos[lo]]).otherwise(lo_expr)
            hi_expr = F.when(ok, F.col("_q")[pos[hi]]).otherwise(hi_expr)
        bounds += [lo_expr.alias(f"_lo_{name}"), hi_expr.alias(f"_hi_{name}")]
    brackets = sketch.select(*[F.col(c).alias(f"_of_{c}") for c in by], "_n", *bounds)
    x = F.col("_x")
    if by:
        beside = base.join(brackets, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by])
    else:
        beside = attach(base, brackets)

    # Every row inside a bracket counts under its own value.  The others only count as rows below the next bracket,
    # so they become one entry for each bracket, just before its lowest value.
    inside = reduce(Column.__or__, (x.between(F.col(f"_lo_{name}"), F.col(f"_hi_{name}")) for name in probs))
    next_up = F.array_min(F.array(*[F.when(F.col(f"_lo_{name}") > x, F.col(f"_lo_{name}")) for name in probs]))
    entries = beside.groupBy(*by, F.when(inside, x).otherwise(next_up).alias("_value"), inside.alias("_own")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_n").alias("_n")
    ).filter(F.col("_value").isNotNull())  # null: above all brackets
    # The running count streams through a sort that may spill, so no group is held in memory.
    earlier = Window.partitionBy(*by).orderBy("_value", "_own").rowsBetween(Window.unboundedPreceding, -1)
    ranked = entries.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))

    def value_at(rank: Column) -> Column:
        """The value of a rank counted from 0."""
        held = F.col("_own") & (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))
        return F.max(F.when(held, F.col("_value")))

    place = {name: (F.col("_n") - 1).cast("double") * F.lit(float(p)) for name, p in probs.items()}
    found = ranked.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[value_at(F.floor(h)).alias(f"_low_{name}") for name, h in place.items()],
        *[value_at(F.least(F.floor(h) + 1, F.col("_n") - 1)).alias(f"_high_{name}") for name, h in place.items()],
    )
    cols = [*by]
    if count_col:
        cols.append(F.col("_n").alias(count_col))
    return found.select(*cols, *[
        (F.col(f"_low_{name}") + (h - F.floor(h)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, h in place.items()
    ])


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: one row per group and p.

    The value at p has a rank within n / accuracy of p * n.
    """
    by = list(by)
    sk = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("_q")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return sk.select(
        *by,
        F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))),
    )


def median_abs_deviation(
    df: DataFrame, col: str, by: Sequence[str] = (), accuracy: int = _DEFAULT_ACCURACY
) -> DataFrame:
    """Median and median absolute deviation (constant 1) per group."""
    by = list(by)
    base = df.select(*by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    med = exact_quantiles(base, "_v", {"median": 0.5}, by, accuracy)
    dev = attach(base, med.select(*by, "median"), by).select(
        *by, F.abs(F.col("_v") - F.col("median")).alias("_d")
    )
    mad = exact_quantiles(dev, "_d", {"mad": 0.5}, by, accuracy, count_col=None)
    return med.join(mad, by, "left") if by else attach(med, mad)


def mean_sd(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation per column (nulls skipped)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_samp(c).alias(f"_sd_{c}")]
    return df.groupBy(*by).agg(*aggs)


def zscores(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = "_z") -> DataFrame:
    """(x - mean) / sample sd per column; null when the deviation is 0 or undefined."""
    by = list(by)
    out = attach(df, mean_sd(df, cols, by), by)
    for c in cols:
        out = out.withColumn(
            f"{c}{suffix}", F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}"))
        )
    return out.drop(*[f"_{k}_{c}" for c in cols for k in ("mean", "sd")])


def pearson(x: Column, y: Column) -> Column:
    """Pearson r that gives null (not an error) for a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(df: DataFrame, cols: Sequence[str], diagonal_one: bool = True) -> DataFrame:
    """Pearson r and n for every ordered pair, after dropping incomplete rows.

    A single aggregate computes all pairs in one pass.
    """
    cols = list(cols)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.stddev_samp(c).alias(f"_sd_{c}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(pearson(F.col(a), F.col(b)).alias(f"_r_{a}__{b}"))
    one = clean.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.when(F.col(f"_sd_{a}") > 0, F.lit(1.0)) if diagonal_one else F.lit(None)
            else:
                lo, hi = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                r = F.col(f"_r_{lo}__{hi}")
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r"), F.col("_n").alias("n")))
    return one.select(F.inline(F.array(*rows)))


def box_summary(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier count and mean per group."""
    by = list(by)
    base = long.filter(F.col(value).isNotNull())
    q = exact_quantiles(base, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    j = base.join(q, by)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value)
    return j.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"),
        F.avg(v).alias("mean"),
    )


def centred_histogram(df: DataFrame, col: str, width: float, by: Sequence[str] = ()) -> DataFrame:
    """Counts per right-closed bin (k w - w/2, k w + w/2]; one row per non-empty bin."""
    k = F.ceil(F.col(col) / F.lit(float(width)) - F.lit(0.5)).cast("int")
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*by, k.alias("k"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("bin_center", F.col("k") * F.lit(float(width)))
    )


def linear_trends(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Least-squares line of y on x, r, n and the t statistic for every ordered pair."""
    cols = list(cols)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    pairs = [(a, b) for a in cols for b in cols if a != b]
    for a, b in pairs:
        tag = f"{a}__{b}"
        aggs += [
            F.try_divide(F.covar_samp(a, b), F.var_samp(a)).alias(f"_s_{tag}"),
            F.avg(a).alias(f"_mx_{tag}"),
            F.avg(b).alias(f"_my_{tag}"),
            pearson(F.col(a), F.col(b)).alias(f"_r_{tag}"),
        ]
    one = clean.agg(*aggs)
    rows = []
    n = F.col("_n")
    for a, b in pairs:
        tag = f"{a}__{b}"
        slope = F.col(f"_s_{tag}")
        r = F.col(f"_r_{tag}")
        t = F.when(
            (n >= 3) & (F.abs(r) < 1),
            r * F.sqrt((n - 2).cast("double") / (F.lit(1.0) - r * r)),
        )
        rows.append(
            F.struct(
                F.lit(a).alias("x"),
                F.lit(b).alias("y"),
                slope.alias("slope"),
                (F.col(f"_my_{tag}") - slope * F.col(f"_mx_{tag}")).alias("intercept"),
                r.alias("r"),
                n.alias("n"),
                t.alias("t_value"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def kernel_density(long: DataFrame, key: str, value: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per key on an even grid of ``points`` points.

    Bandwidth 0.9 * min(sd, IQR / 1.34) * n^-0.2 (the non-zero one when the
    smaller is 0); the grid runs from min - 3h to max + 3h.  Each distinct
    value is weighted by its count and spreads over the grid inside one task;
    partial aggregation sums the grid before the shuffle.
    """
    base = long.select(key, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    q = exact_quantiles(base, "_v", {"_q1": 0.25, "_q3": 0.75}, [key], count_col=None)
    moments = base.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    st = moments.join(q, key)
    iqr = (F.col("_q3") - F.col("_q1")) / F.lit(1.34)
    small = F.least(F.col("_sd"), iqr)
    spread = F.when(small > 0, small).otherwise(F.greatest(F.col("_sd"), iqr))
    h = F.lit(0.9) * spread * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    st = st.withColumn("bandwidth", F.when(h > 0, h)).filter(F.col("bandwidth").isNotNull())
    st = st.withColumn("_lo", F.col("_min") - F.lit(3.0) * F.col("bandwidth")).withColumn(
        "_step", (F.col("_max") + F.lit(3.0) * F.col("bandwidth") - F.col("_lo")) / F.lit(float(points - 1))
    )
    weights = base.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_w"))
    j = weights.join(st.select(key, "_n", "bandwidth", "_lo", "_step"), key)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    spread_rows = j.select(
        key, "_n", "bandwidth", "_lo", "_step",
        F.inline(
            F.transform(
                grid,
                lambda i: F.struct(
                    i.alias("i"),
                    (F.col("_w") * normal_density((F.col("_lo") + i * F.col("_step") - F.col("_v")) / F.col("bandwidth"))).alias("_c"),
                ),
            )
        ),
    )
    dens = spread_rows.groupBy(key, "i").agg(
        F.sum("_c").alias("_s"), F.first("_n").alias("_n"), F.first("bandwidth").alias("bandwidth"),
        F.first("_lo").alias("_lo"), F.first("_step").alias("_step"),
    )
    return dens.select(
        key,
        F.col("i").cast("int").alias("i"),
        (F.col("_lo") + F.col("i") * F.col("_step")).alias("x"),
        (F.col("_s") / (F.col("_n") * F.col("bandwidth"))).alias("density"),
        "bandwidth",
    )


def student_t_two_sided_p(t: float | None, dof: float) -> float | None:
    """Two-sided p value of Student's t: I_{v / (v + t^2)}(v / 2, 1 / 2)."""
    if t is None or dof is None or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_cf(b, a, 1.0 - x) / b


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h
