"""Keyed reductions and joins: latest version per key, first row per key,
and attaching whole-table or per-group statistics to every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
    combine_before_shuffle: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that tie on (key, order) must be copies of each other, as in landed
    feeds where a repeat is an exact resend.  The reduction is ``max_by`` over
    the packed row, so a key never holds more than one candidate.

    Landed feeds repeat few keys, so by default rows are shuffled by key first
    and reduced after the shuffle: one sort per reducer instead of an extra
    sort on every map task that would save almost nothing.  Set
    ``combine_before_shuffle`` when keys repeat often.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    if order not in cols:
        cols.append(order)
    packed = F.struct(*[F.col(c) for c in cols])
    src = df.select(*keys, *cols)
    if not combine_before_shuffle:
        src = src.repartition(*keys)
    out = src.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (ascending struct order).

    ``order`` lists the sort columns, most significant first; ties beyond them
    must not exist.  Computed as ``min_by`` over a packed row.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    sort_key = F.struct(*order)
    out = df.groupBy(*keys).agg(F.min_by(packed, sort_key).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Put statistics beside every row.

    With ``by`` the statistics are a per-group table joined on the group keys.
    Without it they are a single aggregate row, joined on a constant key and
    broadcast: its size is one row whatever the input size.
    """
    if by:
        return df.join(stats, list(by), "left")
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(stats.withColumn("_one", F.lit(1))), "_one", "left"
    ).drop("_one")


def select_available(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """The candidate columns that the table has, in the candidates' order; others are skipped."""
    return df.select(*[c for c in candidates if c in df.columns])


BROADCAST_ROWS = 100_000


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str], most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with the columns of ``lookup``, whose ``on`` is unique; rows without a match keep nulls.

    The lookup is broadcast only if it is found to have no more than ``most_rows``
    rows; a larger one is joined by a shuffle.
    """
    if lookup.limit(most_rows + 1).count() <= most_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, list(on), "left")
