"""Ranks and shares within groups, and row numbers over tables of any size.

The window expressions here are meant for aggregated tables (team-seasons,
countries, playoff fields) whose size is bounded by the number of entities.
Raw logs are numbered by ``number_rows``, which never gathers a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet


def _window(by: Sequence[str] | None):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def percentile_rank(col: str, by: Sequence[str] | None = None) -> Column:
    """(min rank - 1) / (non-null count - 1), ascending, within the group.

    Ties share the lowest rank, a null value stays null and a group with a
    single value gives null.  This differs from ``percent_rank``, which counts
    nulls and gives 0 for a lone value.
    """
    w = _window(by)
    r = F.rank().over(w.orderBy(F.col(col).asc_nulls_last()))
    n = F.count(col).over(w)
    return F.when(F.col(col).isNotNull(), F.try_divide((r - 1).cast("double"), (n - 1).cast("double")))


def dense_rank_desc(value: Column, by: Sequence[str] | None = None) -> Column:
    """Dense rank from the highest value; a null value gets no rank."""
    w = _window(by).orderBy(value.desc_nulls_last())
    return F.when(value.isNotNull(), F.dense_rank().over(w)).cast("int")


def row_number_desc(value: Column, tiebreak: Sequence[Column], by: Sequence[str] | None = None) -> Column:
    """1 for the highest value; nulls rank last; ties follow ``tiebreak``."""
    w = _window(by).orderBy(value.desc_nulls_last(), *tiebreak)
    return F.row_number().over(w).cast("int")


def share_of_total(col: str, by: Sequence[str] | None = None, scale: float = 100.0) -> Column:
    """scale * x / sum(x) within the group."""
    return F.try_divide(F.lit(scale) * F.col(col), F.sum(col).over(_window(by)))


def number_rows(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    places: Mapping[str, Sequence[str]],
    percentile: str | None = None,
) -> DataFrame:
    """Number the rows of a table of any size from the highest ``value`` down.

    ``places`` maps each new column to the columns it counts within: ``[]``
    numbers the whole table, ``["season"]`` each season.  Numbers start at 1 and
    leave no gap; equal values follow ``tiebreak`` (ascending, nulls first) and
    null values come last.  ``percentile`` names a column for the share of the other
    rows that have a lower value: equal values have the same, null values are not
    counted and have none, nor has a lone value.

    The table is sorted once into blocks, the partitions of a range exchange, and
    written.  A row's number is its place in its block plus the rows of its group
    in earlier blocks, which a table of one row per block and group tells.  Blocks
    hold about equally many rows even if most share one value, as the tiebreak
    splits them too.
    """
    spark = df.sparkSession
    in_block = (1 << 33) - 1  # the low bits of monotonically_increasing_id count rows, the high ones partitions
    ordered = df.orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    stored = write_parquet(ordered.withColumn("_at", F.monotonically_increasing_id()), fresh_path(spark, "ordered"))
    rows = stored.withColumn("_block", F.shiftright("_at", 33)).repartition("_block")

    for name, by in places.items():
        by = list(by)
        if by:
            inside = F.row_number().over(Window.partitionBy("_block", *by).orderBy("_at"))
        else:
            inside = F.col("_at").bitwiseAND(F.lit(in_block)) + 1
        before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        keys = ["_block", *by]
        starts = stored.groupBy(F.shiftright("_at", 33).alias("_block"), *by).agg(F.count(F.lit(1)).alias("_n")).select(
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        )
        same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        rows = rows.withColumn(name, inside.cast("long")).join(starts, same, "left").withColumn(
            name, F.col(name) + F.col("_start")
        ).drop("_start", *[f"_k{i}" for i in range(len(keys))])

    if percentile:
        rows = rows.join(_rows_after(stored, value), "_block", "left")
        w = Window.partitionBy("_block").orderBy(F.col(value).asc_nulls_first())
        # rank() - 1 counts the block's rows with a lower value, and its null values
        below = F.rank().over(w) - 1 - F.col("_nulls") + F.col("_after")
        equal_later = F.when(F.col(value) == F.col("_least"), F.col("_equal_after")).otherwise(0)
        share = F.try_divide((below - equal_later).cast("double"), (F.col("_all") - 1).cast("double"))
        rows = rows.withColumn(percentile, F.when(F.col(value).isNotNull(), share))
    return rows.select(*df.columns, *places, *([percentile] if percentile else []))


def _rows_after(stored: DataFrame, value: str) -> DataFrame:
    """For each block its null values and lowest value, the valued rows of all and of later blocks, and how many of
    the later ones equal that lowest value: the only value that can go on in a later block."""
    block = F.shiftright("_at", 33).alias("_block")
    edges = stored.groupBy(block).agg(
        F.count_if(F.col(value).isNull()).alias("_nulls"), F.count(value).alias("_valued"), F.min(value).alias("_least")
    )
    lowest = F.broadcast(edges.select("_least").distinct())  # at most one row for each block
    equal = stored.join(lowest, F.col(value) == F.col("_least"), "left_semi").groupBy(
        block.alias("_later"), F.col(value).alias("_same")
    ).agg(F.count(F.lit(1)).alias("_n"))
    ties = edges.join(equal, (F.col("_least") == F.col("_same")) & (F.col("_later") > F.col("_block"))).groupBy(
        "_block"
    ).agg(F.sum("_n").alias("_equal_after"))
    later = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    return edges.join(ties, "_block", "left").select(
        "_block", "_nulls", "_least", F.sum("_valued").over(Window.partitionBy()).alias("_all"),
        F.coalesce(F.sum("_valued").over(later), F.lit(0)).alias("_after"),
        F.coalesce("_equal_after", F.lit(0)).alias("_equal_after"),
    )
