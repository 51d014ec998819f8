"""Tiers of one column: the exact one-dimensional k-means optimum over a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet

MOST_VALUES = 2_000  # distinct values that the last step looks at one by one
FIRST_BLOCKS = 200  # later steps cut every block that is still open into about four


class _Blocks:
    """Neighbouring values in blocks, known by their counts, sums and sums of squares."""

    def __init__(self, n: np.ndarray, total: np.ndarray, squares: np.ndarray):
        self.size = len(n)
        self.sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares)]

    def cost(self, first: np.ndarray, end: int) -> np.ndarray:
        """Squared deviations from their mean of the blocks from ``first`` up to before ``end``; 0 for none."""
        n, total, squares = (x[end] - x[first] for x in self.sums)
        return np.where(n > 0, np.maximum(squares - total * total / np.maximum(n, 1), 0), 0.0)

    def best_cuts(self, k: int) -> tuple[float, list[int]]:
        """The least cost of k groups of whole blocks, and the first block of each group."""
        best = np.append(0.0, np.full(self.size, np.inf))
        came_from = []
        for _ in range(k):
            step, origin = np.full(self.size + 1, np.inf), np.zeros(self.size + 1, int)
            for end in range(1, self.size + 1):
                costs = best[:end] + self.cost(np.arange(end), end)
                origin[end] = np.argmin(costs)
                step[end] = costs[origin[end]]
            best, came_from = step, [*came_from, origin]
        cuts, end = [], self.size
        for origin in reversed(came_from):
            end = int(origin[end])
            cuts.append(end)
        return float(best[self.size]), cuts[::-1]

    def least_before(self, k: int) -> list[np.ndarray]:
        """For 1 to k - 1 cuts and every block that holds the last of them: no grouping costs less up to that block.

        Blocks with a cut inside are left out, which never makes a group dearer.
        """
        bounds = [np.array([self.cost(np.array(0), b) for b in range(self.size)])]
        for _ in range(k - 2):
            last = bounds[-1]
            bounds.append(np.array([
                min(last[b], np.min(last[:b] + self.cost(np.arange(1, b + 1), b), initial=np.inf)) for b in range(self.size)
            ]))
        return bounds


def _may_hold_a_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, k: int) -> np.ndarray:
    """Which blocks a best grouping may cut, inside or at an end."""
    blocks = _Blocks(n, total, squares)
    reached = blocks.best_cuts(k)[0]
    before = blocks.least_before(k)
    after = [bound[::-1] for bound in _Blocks(n[::-1], total[::-1], squares[::-1]).least_before(k)]
    least = np.min([a + b for a, b in zip(before, reversed(after))], axis=0)
    return least <= reached + 1e-9 * squares.sum()


def _best_tiers(values: DataFrame, k: int, most_values: int) -> list[tuple[float, float]]:
    """(lowest value, mean) of each tier, ascending, from distinct values ``v`` that occur ``n`` times."""
    whole = values.agg(F.count("v").alias("m"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean")).first()
    k = min(k, whole["m"])
    if not k:
        return []
    if k == 1:
        return [(values.agg(F.min("v")).first()[0], whole["mean"])]
    x = F.col("v") - whole["mean"]
    edges: set[float] = set()
    still_open, left, parts = values, whole["m"], FIRST_BLOCKS
    while True:
        last = left <= most_values
        if last:
            edges |= {r["v"] for r in still_open.select("v").collect()}
        else:
            edges |= set(still_open.approxQuantile("v", [i / parts for i in range(parts + 1)], 0.25 / parts))
        blocks = Bucketizer(splits=[-np.inf, *sorted(edges), np.inf], inputCol="v", outputCol="block").transform(values)
        rows = blocks.groupBy("block").agg(
            F.sum("n").alias("n"), F.sum(x * F.col("n")).alias("total"), F.sum(x * x * F.col("n")).alias("squares"),
            F.min("v").alias("low"), F.count("v").alias("m"),
        ).orderBy("block").collect()
        n, total, squares = (np.array([r[c] for r in rows], float) for c in ("n", "total", "squares"))
        if last:
            cuts = _Blocks(n, total, squares).best_cuts(k)[1]
            return [(rows[a]["low"], whole["mean"] + total[a:b].sum() / n[a:b].sum()) for a, b in zip(cuts, [*cuts[1:], len(rows)])]
        kept = _may_hold_a_cut(n, total, squares, k)
        edges = {r["low"] for i, r in enumerate(rows) if i and (kept[i] or kept[i - 1])}
        inside = [r for r, keep in zip(rows, kept) if keep and r["m"] > 1]
        still_open, left = blocks.where(F.col("block").isin([r["block"] for r in inside])), sum(r["m"] for r in inside)
        parts = 4 * len(inside)


def optimal_1d_tiers(
    df: DataFrame, col: str, k: int = 4, tier_prefix: str = "Tier ", most_values: int = MOST_VALUES
) -> DataFrame:
    """``df`` with the ``tier`` of ``col`` and its mean: the k groups that minimise the squared deviations from group means.

    'Tier 1' has the highest mean; equal values share a tier, and fewer than k
    distinct values give fewer tiers.  Null and NaN have none.

    The distinct values are counted and written once.  Each step sums them in
    blocks, finds a good grouping of whole blocks, and rules out every block where a
    cut would cost more than that at the least.  Only what remains is looked at more
    closely, until ``most_values`` distinct values are left; these are settled one by
    one.  The result is the exact optimum, no task gathers the values, and the tiers
    are a comparison with k numbers, without a join.  The blocks that the Spark driver
    sees grow with the square root of the number of distinct values.
    """
    value = F.col(col).cast("double")
    counts = df.select(value.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("v").agg(F.count("v").alias("n"))
    tiers = _best_tiers(write_parquet(counts, fresh_path(df.sparkSession, "tier_values")), k, most_values)
    name, mean = F.lit(None).cast("string"), F.lit(None).cast("double")
    for place, (low, average) in enumerate(tiers):
        here = (value >= low) & ~F.isnan(value)
        name = F.when(here, f"{tier_prefix}{len(tiers) - place}").otherwise(name)
        mean = F.when(here, average).otherwise(mean)
    return df.withColumns({"tier": name, "tier_mean": mean})
