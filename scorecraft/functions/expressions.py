"""Column expressions.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """0/1 indicator; a predicate that is null counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def is_one(c: ColumnOrName) -> Column:
    """True only when the value is exactly 1 (null is not 1)."""
    return _c(c).eqNullSafe(F.lit(1))


def safe_rate(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den when den is positive, otherwise null."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def split_two_numbers(text: ColumnOrName) -> tuple[Column, Column]:
    """First two integers of a text split on runs of non-digits.

    '2–1 (4–2 pen)' gives 2 and 1, '3' gives 3 and null.
    """
    parts = F.filter(F.split(_c(text), "[^0-9]+"), lambda x: x != "")
    return F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")


def logistic(x: ColumnOrName) -> Column:
    """1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def normal_density(z: ColumnOrName) -> Column:
    """Standard normal density exp(-z^2 / 2) / sqrt(2 pi)."""
    zc = _c(z)
    return F.exp(-(zc * zc) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def pythagorean(scored: ColumnOrName, allowed: ColumnOrName) -> Column:
    """scored^2 / (scored^2 + allowed^2); null if either is null or both are 0."""
    s, a = _c(scored).cast("double"), _c(allowed).cast("double")
    return F.try_divide(s * s, s * s + a * a)


def weighted_sum(terms: Sequence[tuple[float, ColumnOrName]]) -> Column:
    """Linear blend in the given order; one null term makes the sum null."""
    out = None
    for w, c in terms:
        term = F.lit(float(w)) * _c(c)
        out = term if out is None else out + term
    return out


def row_mean(cols: Sequence[ColumnOrName]) -> Column:
    """Mean across columns of one row, skipping nulls; null if all are null."""
    vals = F.array_compact(F.array(*[_c(c).cast("double") for c in cols]))
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def row_count_present(cols: Sequence[ColumnOrName]) -> Column:
    """How many of the columns are not null in this row."""
    return F.size(F.array_compact(F.array(*[_c(c).cast("double") for c in cols])))


def top_names(named: Sequence[tuple[str, ColumnOrName]], k: int = 2, descending: bool = True) -> Column:
    """Names of a row's k largest (or smallest) values joined by ', '.

    Null values are skipped; equal values keep the listed order.  Null when no
    value is present.
    """
    entries = F.array(
        *[
            F.struct(
                (-_c(c) if descending else _c(c)).cast("double").alias("v"),
                F.lit(i).alias("o"),
                F.lit(name).alias("n"),
            )
            for i, (name, c) in enumerate(named)
        ]
    )
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    picked = F.slice(F.array_sort(present), 1, k)
    names = F.transform(picked, lambda e: e["n"])
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def ranked_names_nulls_last(named: Sequence[tuple[str, ColumnOrName]], k: int, descending: bool) -> Column:
    """Names of the k highest (or lowest) values; nulls sort after every value."""
    entries = F.array(
        *[
            F.struct(
                _c(c).isNull().alias("missing"),
                (-_c(c) if descending else _c(c)).cast("double").alias("v"),
                F.lit(i).alias("o"),
                F.lit(name).alias("n"),
            )
            for i, (name, c) in enumerate(named)
        ]
    )
    picked = F.slice(F.array_sort(entries), 1, k)
    return F.array_join(F.transform(picked, lambda e: e["n"]), ", ")


def threshold_label(value: ColumnOrName, rules: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First rule whose threshold the value exceeds wins; null stays null."""
    v = _c(value)
    expr = None
    for cut, label in rules:
        expr = F.when(v > cut, F.lit(label)) if expr is None else expr.when(v > cut, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(otherwise)))


def parse_date_any(text: ColumnOrName, formats: Sequence[str] = ("yyyy-MM-dd", "M/d/yyyy")) -> Column:
    """Date from text written in any of the formats; null when none fits."""
    t = F.trim(_c(text))
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def integer_text(text: ColumnOrName) -> Column:
    """Integer from trimmed text; anything that is not a whole number is null."""
    t = F.trim(_c(text))
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))


def sym_bin(x: ColumnOrName, width: float) -> Column:
    """Index k of the right-closed bin (k w - w/2, k w + w/2] holding x."""
    return F.ceil(_c(x) / F.lit(float(width)) - F.lit(0.5)).cast("int")


def clean_name(header: ColumnOrName) -> Column:
    """A header as lower-case words joined by ``_``, split where case changes too.

    'NHLe SCORE' gives nh_le_score, ' ADJ PPG ' gives adj_ppg and 'gamesPlayed'
    gives games_played; whatever is no letter or digit separates words.
    """
    words = F.regexp_replace(_c(header), r"(?<=\p{Ll})(?=\p{Lu})|(?<=\p{Lu})(?=\p{Lu}\p{Ll})", "_")
    return F.trim(F.lower(F.regexp_replace(words, r"[^\p{L}\p{N}]+", "_")), F.lit("_"))


def percent_text(value: ColumnOrName, digits: int = 2) -> Column:
    """A percentage as text with all its decimals, such as '7.10%'; null stays null."""
    return F.when(_c(value).isNotNull(), F.format_string(f"%.{int(digits)}f%%", _c(value).cast("double")))


def relabel_list(names: ColumnOrName, labels: Mapping[str, str], separator: str = ", ") -> Column:
    """A joined list with every name replaced by its label, in the same order.

    Whole names are looked up, so no label is changed by another replacement; a
    name without a label stays.
    """
    table = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    parts = F.split(_c(names), F.lit(rf"\Q{separator}\E"))
    return F.array_join(F.transform(parts, lambda n: F.coalesce(F.try_element_at(table, n), n)), separator)
