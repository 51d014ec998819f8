"""Removal of passages that the corpus has already had, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from scorecraft.llm.tables import read_documents
from scorecraft.llm.text_arrays import RollingHash, mix, slices, utf8
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet

PASSAGE = 100  # bytes of the shortest passage that is removed
TRIGGER = 24  # bytes that the rolling hash reads to end a phrase
_REACH = PASSAGE - TRIGGER + 1  # triggers in a passage
_BLOCK = 8  # windows compared at once inside a phrase
_SIDE = _BLOCK - 1

# A stretch is a run of n windows, the first at byte ``at`` of a document.  Only stretches of one group can have equal
# windows; stretches with the same content have all of them equal.  The last two fields serve the next finer cut.
_STRETCH = ("group", "content", "doc", "tie", "at", "n", "lead", "left", "right")
_STRETCH_TYPE = "group long, content long, doc long, tie long, at int, n int, lead int, left long, right long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into phrases: (text, first byte, windows, bytes before the trigger, trigger hash, phrase hash).

    A window is a run of ``PASSAGE`` bytes.  Its trigger is the one, of all short
    runs inside it, with the smallest rolling hash, the first of equals; so the
    trigger follows from the window's bytes alone.  Neighbouring windows that have
    the same trigger form a phrase, which spans their bytes.  Equal windows thus
    always lie in phrases of the same trigger, wherever they stand.
    """
    rolling = RollingHash(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    if len(data) < PASSAGE:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(len(data) - TRIGGER + 1)
    hashes = rolling.of(at, at + TRIGGER)
    least = _least((hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), _REACH)
    start = np.flatnonzero(np.arange(len(least)) + PASSAGE <= ends[: len(least)])
    trigger = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = trigger[1:] != trigger[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin, trigger = start[first], trigger[first]
    phrase = mix(rolling.of(begin, begin + count - 1 + PASSAGE) + (trigger - begin).astype(np.uint64))
    text = np.searchsorted(offsets, begin, "right") - 1
    return text, begin - offsets[text], count, trigger - begin, hashes[trigger], phrase


def _stretches(**columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"at": np.int32, "n": np.int32, "lead": np.int32}
    size = len(columns["group"])
    arrays = [pa.array(columns.get(name, np.zeros(size, np.int64)).astype(kinds.get(name, np.int64), copy=False)) for name in _STRETCH]
    return pa.RecordBatch.from_arrays(arrays, names=list(_STRETCH))


def _phrase_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, tie = (batch[name].to_numpy(zero_copy_only=False) for name in ("doc", "tie"))
        for start, stop in slices(batch["text"]):
            text, at, n, lead, trigger, phrase = phrases(*utf8(batch["text"][start:stop]))
            yield _stretches(group=trigger.view(np.int64), content=phrase.view(np.int64), doc=doc[start + text],
                             tie=tie[start + text], at=at, n=n, lead=lead)


def _seven_bytes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The seven bytes from each start as one number; places outside the data repeat its ends."""
    return sum(data[np.clip(start + k, 0, len(data) - 1)].astype(np.int64) << (8 * (_SIDE - 1 - k)) for k in range(_SIDE))


def _block_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the given phrases of each text into blocks of eight windows, counted from the trigger.

    A block's group is the hash of the core, the bytes that all of its eight
    windows have.  A window is the core with bytes of the seven on its ``left``
    and ``right``; ``lead`` is how many the block's first window has on the left.
    """
    for batch in batches:
        doc, tie = (batch[name].to_numpy(zero_copy_only=False) for name in ("doc", "tie"))
        for start, stop in slices(batch["text"]):
            data, offsets = utf8(batch["text"][start:stop])
            given = batch["phrases"][start:stop]
            own = np.repeat(np.arange(stop - start), pc.list_value_length(given).to_numpy())
            flat = given.flatten()
            at, n, lead = (flat.field(name).to_numpy().astype(np.int64) for name in ("at", "n", "lead"))
            phrase = np.repeat(np.arange(len(at)), n)
            step = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
            before = lead[phrase] - step  # bytes from the window's start to the trigger
            number = before // _BLOCK
            new = np.ones(len(phrase), bool)
            new[1:] = (phrase[1:] != phrase[:-1]) | (number[1:] != number[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(phrase)))
            phrase, step, before, number = phrase[first], step[first], before[first], number[first]
            begin = offsets[own[phrase]] + at[phrase] + step
            core = begin + before % _BLOCK
            rolling = RollingHash(data)
            group = mix(rolling.of(core, core + PASSAGE - _SIDE) + number.astype(np.uint64))
            content = mix(rolling.of(begin, begin + count - 1 + PASSAGE) + (before * _BLOCK * 2 + count).astype(np.uint64))
            yield _stretches(
                group=group.view(np.int64), content=content.view(np.int64), doc=doc[start + own[phrase]],
                tie=tie[start + own[phrase]], at=at[phrase] + step, n=count, lead=before % _BLOCK,
                left=_seven_bytes(data, core - _SIDE), right=_seven_bytes(data, core + PASSAGE - _SIDE),
            )


def _window_stretches(blocks: DataFrame) -> DataFrame:
    """Every window of the blocks by itself; its content is the exact bytes that it has beside the core."""
    each = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("step")).withColumn("lead", F.col("lead") - F.col("step"))
    content = F.expr("shiftleft(left & (shiftleft(1L, 8 * lead) - 1), 8 * (7 - lead)) | shiftright(right, 8 * lead)")
    return each.select(
        F.xxhash64("group", "lead", content).alias("group"), content.alias("content"), "doc", "tie",
        (F.col("at") + F.col("step")).alias("at"), F.lit(1).alias("n"), "lead", "left", "right",
    )


def _judge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches: those whose content came earlier (``repeated``), and the first ones of each content
    that share their group with another content.

    Only the row before is remembered.  Where a partition begins or ends within a
    group, its first or last content may go on next door; that one is given out
    too, for the finer cut to decide.
    """
    held = None  # the last first stretch, whose group may go on
    last = None  # group and content of the row before, and the place of that content's first stretch

    def out(rows: pa.RecordBatch, repeated: bool) -> pa.RecordBatch:
        return rows.append_column("repeated", pa.array(np.full(len(rows), repeated)))

    linked = True  # the partition's first group may have begun in the one before
    for batch in batches:
        if not len(batch):
            continue
        group, content, *place = (batch[name].to_numpy() for name in ("group", "content", "doc", "tie", "at"))
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (content[1:] != content[:-1])
        if last is not None:
            new[0] = (group[0], content[0]) != last[0]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        repeated = np.zeros(len(new), bool)
        for i, part in enumerate(place):
            origin = part[np.maximum(first, 0)]
            repeated |= part != (origin if first[0] >= 0 else np.where(first >= 0, origin, last[1][i]))
        yield out(batch.filter(pa.array(repeated)), True)
        origin = first[-1]
        last = (group[-1], content[-1]), tuple(p[origin] for p in place) if origin >= 0 else last[1]

        firsts = batch.filter(pa.array(new))
        if not len(firsts):
            continue
        if held is not None:
            firsts = pa.Table.from_batches([held, firsts]).combine_chunks().to_batches()[0]
        same = firsts["group"].to_numpy()[1:] == firsts["group"].to_numpy()[:-1]
        shared = np.append(linked, same) | np.append(same, False)
        yield out(firsts[:-1].filter(pa.array(shared[:-1])), False)
        held, linked = firsts[-1:], bool(shared[-1])
    if held is not None:
        yield out(held, False)


def _judged(stretches: DataFrame) -> DataFrame:
    """Sort stretches over the cluster, place included, so that one common passage fills many partitions; then tell
    repeated ones from first ones."""
    keys = ["group", "content", "doc", "tie", "at"]
    ordered = stretches.repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = ordered.mapInArrow(_judge_sorted, _STRETCH_TYPE + ", repeated boolean")
    return write_parquet(found, fresh_path(stretches.sparkSession, "passages"))


_CUT = T.StructType([
    T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
])


@F.arrow_udf(_CUT)
def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Text without the spans (first byte, end), which may overlap; and without the characters that a cut splits,
    if only ``whole`` ones are wanted."""
    for texts, spans, whole in batches:
        kept, removed, runs = [], [], []
        only_whole = len(whole) > 0 and whole[0].as_py()
        for text, own in zip(texts.cast(pa.binary()), spans):
            data, own = text.as_py() or b"", own.values
            if own is None or not len(own):
                kept.append(data), removed.append(0), runs.append(0)
                continue
            start, stop = own.field("at").to_numpy(), own.field("stop").to_numpy()
            order = np.argsort(start, kind="stable")
            start, stop = start[order], np.maximum.accumulate(stop[order])
            head = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
            start, stop = start[head], stop[np.append(head[1:], len(stop)) - 1]
            pieces = [data[a:b] for a, b in zip([0, *stop], [*start, len(data)])]
            if only_whole:
                pieces = [piece.decode("utf-8", "ignore").encode() for piece in pieces]
            kept.append(b"".join(pieces))
            removed.append(int((stop - start).sum())), runs.append(len(start))
        yield pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], fields=list(to_arrow_type(_CUT))
        )


# Marked so that a filter on the result runs after it; moved ahead of it, the filter would cut every text twice.
_cut_once = _cut.asNondeterministic()


def remove_repeated_passages(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``documents`` with kept (bytes), n_removed and n_spans: every byte goes that a 100-byte passage covers which
    also starts earlier, in a document of smaller doc_id or further up in the same one.

    The texts are parsed into phrases at triggers of a rolling hash, so that equal
    passages have equal phrases wherever they stand.  Sorting puts the distinct
    phrases, the dictionary, into one order with all places where the parse has
    them: a phrase that came before is repeated as a whole.  Only the first
    place of a phrase needs a closer look, and only if other phrases share its
    trigger; there, blocks of windows and at last single windows are sorted the
    same way.  Passages are judged on the input, not on what is left of it.

    A null text is empty.  Rows that repeat a doc_id are ordered by their text's
    hash; equal ones count as one document.  Null ids come first.  All rows and
    other columns stay.  With ``whole_characters``, kept also lacks the characters
    that a cut has split, and so is valid UTF-8.
    """
    repeats = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tie = F.lit(0).cast("long") if repeats.isEmpty() else F.coalesce(F.xxhash64("text"), F.lit(0))
    doc = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    texts = documents.select(doc.alias("doc"), tie.alias("tie"), "text").where(F.octet_length("text") >= PASSAGE)

    phrase = _judged(texts.mapInArrow(_phrase_stretches, _STRETCH_TYPE))
    closer = phrase.where("not repeated").groupBy("doc", "tie").agg(F.collect_list(F.struct("at", "n", "lead")).alias("phrases"))
    block = _judged(texts.join(closer, ["doc", "tie"]).mapInArrow(_block_stretches, _STRETCH_TYPE))
    window = _judged(_window_stretches(block.where("not repeated")))
    # Left over are the first and last windows of the partitions, two for each at most.
    order = Window.partitionBy("group", "content").orderBy("doc", "tie", "at")
    edges = window.where("not repeated").withColumn("nth", F.dense_rank().over(order)).where("nth > 1")

    places = ("doc", "tie", "at", "n")
    repeated = reduce(DataFrame.unionByName, (found.where("repeated").select(*places) for found in (phrase, block, window)))
    spans = (
        repeated.unionByName(edges.select(*places))
        .groupBy(F.col("doc").alias("_doc"), F.col("tie").alias("_tie"))
        .agg(F.collect_list(F.struct("at", (F.col("at") + F.col("n") - 1 + PASSAGE).alias("stop"))).alias("_spans"))
    )
    return (
        documents.join(spans, (doc == F.col("_doc")) & (tie == F.col("_tie")), "left")
        .withColumn("_cut", _cut_once("text", "_spans", F.lit(whole_characters)))
        .withColumns({name: F.col(f"_cut.{name}") for name in ("kept", "n_removed", "n_spans")})
        .drop("_doc", "_tie", "_spans", "_cut")
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of every document: counts, and a digest of the bytes that stay."""
    cut = remove_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
