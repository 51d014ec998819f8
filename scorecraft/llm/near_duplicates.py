"""Near-duplicate documents by weighted MinHash, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.llm.components import connected_components, gather_small
from scorecraft.llm.tables import read_documents
from scorecraft.llm.text_arrays import mix, slices, utf8, word_hashes
from scorecraft.session import work_dir

SHINGLE_WORDS = 5
BANDS = 30
BAND_SIZE = 6  # at a similarity of 0.8, all 30 bands of 6 differ once in 9,000 pairs
_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash, count) of every distinct five-word shingle; a shorter text is one shingle of all its words."""
    hashes, starts = word_hashes(*utf8(texts))
    size = np.diff(starts)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    at = np.flatnonzero(np.arange(len(hashes)) + SHINGLE_WORDS <= np.repeat(starts[1:], size))
    document = np.repeat(np.arange(len(size)), size)[at]
    value = sum(padded[at + k] * _ODD[k] for k in range(SHINGLE_WORDS))
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    whole = sum(np.where(k < size[short], padded[starts[short] + k], np.uint64(0)) * _ODD[k] for k in range(SHINGLE_WORDS))
    document, value = np.concatenate([document, short]), mix(np.concatenate([value, whole]).astype(np.uint64))
    _, first, count = np.unique(mix(value + document.astype(np.uint64) * _ODD[9]), return_index=True, return_counts=True)
    return document[first], value[first], count


def weighted_minhash(document: np.ndarray, value: np.ndarray, weight: np.ndarray, documents: int, registers: int) -> np.ndarray:
    """A signature of ``registers`` shingles for each document.

    Every shingle sends arrivals at random times, at a rate of its weight, each to
    a random register; a register keeps the shingle that arrived first.  Two
    documents agree in a register with a chance of their probability Jaccard
    similarity.  A shingle stops once its next arrival is later than the first
    ones of all registers.  The arrivals follow from the shingle's hash alone.
    """
    out = np.zeros((documents, registers), np.uint64)
    rows, document = np.unique(document, return_inverse=True)
    time = np.full(len(rows) * registers, np.inf)
    owner = np.zeros(len(rows) * registers, np.uint64)
    now, step = np.zeros(len(value)), 0
    while len(value):
        bits = mix(value + np.uint64(step * int(_ODD[10]) % 2**64))
        now = now - np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / weight
        slot = document * registers + (mix(bits) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(time, slot, now)
        first = time[slot] == now
        owner[slot[first]] = value[first]
        going = now < time.reshape(-1, registers).max(axis=1)[document]
        document, value, weight, now = document[going], value[going], weight[going], now[going]
        step += 1
        if step % 8 == 0 or not len(value):  # documents that are done leave the work arrays
            out[rows] = owner.reshape(-1, registers)
            left, document = np.unique(document, return_inverse=True)
            rows = rows[left]
            time = time.reshape(-1, registers)[left].ravel()
            owner = owner.reshape(-1, registers)[left].ravel()
    return out


def _lists(document: np.ndarray, values: np.ndarray, documents: int) -> pa.Array:
    """A list of the values of each document."""
    order = np.argsort(document, kind="stable")
    ends = np.searchsorted(document[order], np.arange(documents + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order].view(np.int64)))


def _banded(signature: np.ndarray, bands: int) -> np.ndarray:
    keys = (signature.reshape(len(signature), bands, -1) * _ODD[: signature.shape[1] // bands]).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(bands, dtype=np.uint64) * _ODD[20])


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Keys of a text's bands; texts that share one are candidates.  None for a text without words.

    A text that repeats shingles has a second set of bands, in which each shingle
    weighs the same.  So texts whose sets are alike meet, however often each repeats
    its shingles.  For other texts both sets are equal.
    """
    for texts in batches:
        parts = []
        for start, stop in slices(texts):
            document, value, count = shingles(texts[start:stop])
            signature = weighted_minhash(document, value, 1 + np.log(count), stop - start, BANDS * BAND_SIZE)
            keys, filled = _banded(signature, BANDS), np.unique(document)
            again = np.unique(document[count > 1])
            own = np.isin(document, again)
            signature = weighted_minhash(document[own], value[own], np.ones(own.sum()), stop - start, BANDS * BAND_SIZE)
            even = _banded(signature, BANDS)[again]
            other = even != keys[again]
            parts.append(_lists(
                np.concatenate([np.repeat(filled, BANDS), np.repeat(again, other.sum(axis=1))]),
                np.concatenate([keys[filled].ravel(), even[other]]), stop - start,
            ))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for start, stop in slices(texts):
            document, value, _ = shingles(texts[start:stop])
            parts.append(_lists(document, value, stop - start))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _text_key() -> Column:
    """Equal for equal texts; a null text is like no other document's."""
    return F.coalesce(F.md5(F.col("text").cast("binary")), F.concat(F.lit("null "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))


SIZE_STEP = 1.02  # texts whose sets differ by less in size are in one size class


def _rare_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """(key, node, small): buckets in which every pair of the sets' texts with that similarity meets.

    Order each set from its rarest shingle on.  Two sets that share k shingles share
    one of the first |x| - k + 1 of either.  A pair x, y with |x| <= |y| needs
    k = s / (1 + s) (|x| + |y|), so x is filed by few shingles (``small``), and y is
    looked up by as many as the size class of its partner asks for.  Shingles that
    only one set has lead the order and need no bucket: texts that are alike in a
    common passage only, or are edited copies of one text just below the limit,
    hardly ever meet.
    """
    share = similarity / (1 + similarity)
    tokens = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    in_text = Window.partitionBy("node")
    placed = tokens.join(common, "shingle").select(
        "node", "size", "shingle",
        (F.col("size") - F.count(F.lit(1)).over(in_text) + F.row_number().over(in_text.orderBy("n", "shingle"))).alias("place"),
    )

    def reach(partner: Column) -> Column:
        """How many of the rarest shingles must be looked at for partners of at least this size."""
        return F.col("size") - F.ceil(share * (F.col("size") + partner) - 1e-6) + 1

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP) + 1e-9)

    least = similarity * F.col("size")
    near = placed.where(F.col("place") <= reach(least))
    own = size_class(F.col("size"))
    small = near.where(F.col("place") <= reach(F.col("size"))).select("shingle", own.alias("c"), "node", F.lit(True).alias("small"))
    others = near.select("*", F.explode(F.sequence(size_class(least), own)).alias("c"))
    others = others.where(F.col("place") <= reach(F.greatest(least, F.pow(F.lit(SIZE_STEP), "c") - 1e-6)))
    both = small.unionByName(others.select("shingle", "c", "node", F.lit(False).alias("small")))
    return both.groupBy(F.xxhash64("shingle", "c").alias("key"), "node").agg(F.max("small").alias("small"))


def _links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """Class roots (node, root) of the texts that verified links join; null if there is none.

    A bucket's texts are not compared each with each.  In every round some of
    them, the pivots, are compared with those of the bucket that belong to other
    classes so far, and leave the bucket; a bucket whose texts are all in one class
    is done.  A group of copies is done after its first pivot, however large it is.

    What is left after the first round are mostly unlike texts that share a common
    passage, or copies edited too much.  They get new buckets by their rare
    shingles, in which such texts hardly meet but all linked ones do.  From there on
    pivots grow eightfold each round, and in the end every pair that a bucket has to
    settle is in one class or was compared.
    """
    roots, refused, pivots, rare = None, None, 1, False
    buckets = buckets.withColumn("small", F.lit(True))
    while True:
        placed = buckets if roots is None else buckets.join(roots, "node", "left")
        placed = placed.withColumn("class", F.coalesce(F.col("root"), F.col("node")) if roots is not None else F.col("node"))
        mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max("small").alias("open"))
        placed = placed.join(mixed.where("open and low < high").select("key"), "key", "left_semi")
        placed = gather_small(placed.select("key", "node", "small", "class").checkpoint())
        if placed.isEmpty():
            return roots
        if pivots > 1 and not rare:
            left = sets.join(placed.select("node").distinct(), "node", "left_semi")
            buckets, rare = gather_small(_rare_keys(left, similarity).checkpoint()), True
            continue
        part = F.pmod(F.xxhash64("node"), F.lit(pivots))
        chosen = placed.where("small").groupBy("key", part.alias("part")).agg(F.min(F.struct("node", "class")).alias("p"))
        chosen = chosen.select("key", F.col("p.node").alias("pivot"), F.col("p.class").alias("pivot_class"))
        pairs = placed.join(chosen, "key").where("class <> pivot_class").select(
            F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")
        ).distinct()
        if refused is not None:
            pairs = pairs.join(refused, ["a", "b"], "left_anti")
        pairs = gather_small(pairs.checkpoint())
        shared = F.size(F.array_intersect("set_a", "set_b"))
        compared = (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", (shared >= similarity * (F.size("set_a") + F.size("set_b") - shared)).alias("linked"))
        )
        compared = gather_small(compared.checkpoint())
        linked, failed = compared.where("linked").select("a", "b"), compared.where("not linked").select("a", "b")
        refused = failed if refused is None else gather_small(refused.unionByName(failed).checkpoint())
        if not linked.isEmpty():
            known = linked if roots is None else linked.unionByName(roots.select(F.col("root").alias("a"), F.col("node").alias("b")))
            roots = connected_components(known)
        buckets = placed.select("key", "node", "small").join(
            chosen.select("key", F.col("pivot").alias("node")), ["key", "node"], "left_anti"
        )
        buckets = gather_small(buckets.checkpoint())
        pivots *= 8 if rare else 4


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id, class_text_key, class_size) for each document row.

    Documents are in one class if a chain of links joins them.  A link is an equal
    text, or a Jaccard similarity of at least ``similarity`` between the sets of
    five-word shingles.  ``class_id`` is the smallest doc_id of the class.

    Signatures find the candidates, exact shingle sets decide.  Equal texts are one
    candidate.  Null texts are alone, empty ones equal; a text of under five words
    is like those with the same words.  Rows that repeat a doc_id are judged by
    their own text.  An empty table gives no rows.
    """
    work_dir(documents.sparkSession)
    keyed = documents.select("doc_id", "text", _text_key().alias("text_key"))
    nodes = (  # one row for each distinct text, numbered once and for all
        keyed.select("text_key", band_keys("text").alias("keys"))
        .groupBy("text_key").agg(F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    members = nodes.select("node", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    buckets = members.join(shared, "key", "left_semi").checkpoint()
    candidates = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "text_key")
    sets = (
        keyed.join(candidates, "text_key").select("node", shingle_set("text").alias("shingles"))
        .groupBy("node").agg(F.first("shingles").alias("shingles")).checkpoint()
    )
    roots = _links(buckets, sets, similarity)
    named = nodes.select("text_key", "node")
    named = named.withColumn("root", F.col("node")) if roots is None else named.join(roots, "node", "left")
    named = named.select("text_key", F.coalesce("root", "node").alias("root"))
    placed = keyed.select("doc_id", "text_key").join(named, "text_key")
    classes = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("class_size")
    )
    return placed.join(classes, "root").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("class_text_key"), "class_size"
    )


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the one with the smallest doc_id, null ids last.
    All columns stay."""
    classes = near_duplicate_classes(documents, similarity)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_text_key")))
    first = first.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    keys = first.select(F.col("doc_id").alias("_first_id"), F.col("text_key").alias("_first_key"))
    kept = documents.join(keys, F.col("doc_id").eqNullSafe(F.col("_first_id")) & (_text_key() == F.col("_first_key")), "left_semi")
    if first.where("n > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])  # whole rows are repeated


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, folder)).select("doc_id", "class_id", "class_size")
