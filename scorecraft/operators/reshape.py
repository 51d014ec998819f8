"""Wide-to-long and two-sided contest reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str] | Sequence[tuple[str, Column]],
    name_col: str = "metric",
    value_col: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """One row per id and listed column, nulls kept.

    ``cols`` holds column names, or (label, column) pairs when the label in the
    output differs from the column.  Implemented as one ``inline`` generator,
    so the table is scanned once and nothing shuffles.
    """
    pairs = [(c, F.col(c)) if isinstance(c, str) else (c[0], F.col(c[1]) if isinstance(c[1], str) else c[1])
             for c in cols]
    entries = F.array(
        *[F.struct(F.lit(label).alias(name_col), c.cast(value_type).alias(value_col)) for label, c in pairs]
    )
    return df.select(*ids, F.inline(entries))


def contest_to_sides(
    df: DataFrame,
    keep: Sequence[str],
    home: dict[str, Column],
    away: dict[str, Column],
) -> DataFrame:
    """Each contest row becomes two participant rows, one per side.

    ``home`` and ``away`` map output column names to expressions for that
    side; both must list the same names in the same order.
    """
    if list(home) != list(away):
        raise ValueError("home and away sides must define the same columns")
    sides = F.array(
        F.struct(*[e.alias(n) for n, e in home.items()]),
        F.struct(*[e.alias(n) for n, e in away.items()]),
    )
    return df.select(*keep, F.inline(sides))
