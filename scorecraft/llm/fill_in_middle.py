"""Rearranged texts that teach a model to fill in the middle of a document."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents

LINE = r"[^\n]*+\n|[^\n]++"
MARKERS = ("<P>", "<S>", "<M>")


def _check_markers(markers: Sequence[str]) -> None:
    """Markers that could begin inside another one would make the parts ambiguous."""
    if len(set(markers)) != 3 or not all(markers):
        raise ValueError("three different markers are needed")
    for one, other in [*permutations(markers, 2), *((m, m) for m in markers)]:
        inside = one != other and one in other
        if inside or any(one.endswith(other[:n]) for n in range(1, min(len(one), len(other)))):
            raise ValueError(f"markers {one!r} and {other!r} may overlap")


def restore_text(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    before, after, middle = markers

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    psm = F.concat(between(before, after), F.substring_index(output, middle, -1), between(after, middle))
    spm = F.concat(between(before, middle), F.substring_index(output, middle, -1), between(after, before))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    rate: int = 100,
    suffix_first: int = 50,
    unit: str = LINE,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Cut every text into prefix, middle and suffix between units and put the middle last.

    ``unit`` is the Java pattern of one unit (a line by default); units are
    counted first, and two counts drawn from a hash of ``seed`` and doc_id say
    where the text is cut.  One match of a pattern that takes exactly so many
    units, without backtracking, gives all three parts.  ``rate`` per cent of the
    texts are rearranged, ``suffix_first`` per cent of those start with the
    suffix (form ``spm``), the others with the prefix (``psm``).

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.  An
    empty text, one that holds a marker already, or one outside the rate keeps
    its text (``plain``, lengths null); a null text counts as empty, a null
    doc_id as an empty one.  Equal rows give equal results; an empty table gives
    no rows.  Other columns are ignored.
    """
    _check_markers(markers)
    before, after, middle = markers
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = documents.select("doc_id", text.alias("text"), *[draw(i).alias(f"h{i}") for i in range(4)]).withColumn(
        "n", F.regexp_count("text", F.lit(unit)).cast("long")
    )
    cuts = [F.col("h0") % (F.col("n") + 1), F.col("h1") % (F.col("n") + 1)]
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains(F.col("text"), F.lit(marker))
    drawn = drawn.select(
        "doc_id", "text", "n", F.least(*cuts).alias("first_cut"), F.greatest(*cuts).alias("second_cut"),
        F.when((F.col("text") == "") | marked | (F.col("h2") % 100 >= rate), "plain")
        .when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )

    units = F.lit(f"((?:{unit}){{")
    pattern = F.concat(
        F.lit(r"\A"), units, F.col("first_cut").cast("string"), F.lit("}+)"),
        units, (F.col("second_cut") - F.col("first_cut")).cast("string"), F.lit(r"}+)((?s:.*+))\z"),
    )
    # Dollars and backslashes have a meaning in a replacement.
    quoted = {m: re.sub(r"([$\\])", r"\\\1", m) for m in markers}
    order = F.when(F.col("form") == "spm", f"{quoted[after]}$3{quoted[before]}$1{quoted[middle]}$2").otherwise(
        f"{quoted[before]}$1{quoted[after]}$3{quoted[middle]}$2"
    )
    rearranged = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace(F.col("text"), pattern, order)
    )

    out = drawn.withColumn("output", rearranged)
    middle_chars = F.char_length(F.substring_index("output", middle, -1)).cast("long")
    next_marker = F.when(F.col("form") == "spm", F.lit(middle)).otherwise(F.lit(after))
    prefix_start = F.locate(before, F.col("output")) + len(before)
    prefix_chars = (F.call_function("locate", next_marker, F.col("output")) - prefix_start).cast("long")
    moved = F.col("form") != "plain"
    return out.select(
        "doc_id", "n", "form", F.when(moved, prefix_chars).alias("prefix_chars"),
        F.when(moved, middle_chars).alias("middle_chars"), "output",
    )


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged between its lines: cuts, form and checksums of the result and of the text
    rebuilt from it."""
    made = fill_in_middle(read_documents(spark, folder))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
