"""Data checks: each runs one small aggregate job and raises when the data breaks the rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """A table does not satisfy a rule a job relies on."""


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows beyond the first for each key (0 when the key is unique)."""
    row = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra"))
        .first()
    )
    return int(row["extra"])


def check_unique_key(df: DataFrame, keys: Sequence[str], name: str = "table") -> DataFrame:
    extra = duplicate_key_rows(df, keys)
    if extra:
        raise DataCheckError(f"{name}: {extra} rows repeat the key {list(keys)}")
    return df


def check_populated(df: DataFrame, cols: Sequence[str], name: str = "table") -> DataFrame:
    """The table has rows and every listed column holds at least one value."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols]).first()
    if row["_rows"] == 0:
        raise DataCheckError(f"{name} has no rows")
    empty = [c for c in cols if row[c] == 0]
    if empty:
        raise DataCheckError(f"{name}: columns {empty} hold no values")
    return df
