"""Benchmark passages in documents: places that have enough of an item's words, then a word-by-word check."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_benchmark, read_documents
from scorecraft.llm.text_arrays import RollingHash, slices, utf8, words

BLOCK_ITEMS = 5_000  # items that are searched in one pass over the documents
TEXT_BYTES = 1 << 18  # text that is searched at once
LOOKUPS = 1 << 20  # item words looked up in windows at once

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, without case and punctuation, and where each text's words start."""
    data, offsets = utf8(pc.utf8_lower(texts))
    start, stop = words(data, offsets, _BREAKS)
    return RollingHash(data).of(start, stop), np.searchsorted(start, offsets)


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence; a bit of one number stands for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        kept = row & places.get(word, 0)
        row = ((row + kept) | (row - kept)) & full
    return len(item) - row.bit_count()


class Item(NamedTuple):
    item_id: int
    words: list[int]
    answer: list[int]  # words of the answer, or of the last sentence


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of every range, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class _Index:
    """The words of all items, and the windows of a text that have enough of them.

    An item of n words is looked for in windows of 3 n words that begin every n
    words of a text, so any stretch of up to 2 n words lies whole in one of them.
    """

    def __init__(self, items: list[Item], overlap: float):
        self.size = np.array([len(item.words) for item in items])
        self.starts = np.cumsum(self.size) - self.size
        self.needed = np.maximum(1, np.ceil(overlap * self.size - 1e-9).astype(np.int64))
        self.own = np.repeat(np.arange(len(items)), self.size)
        self.vocabulary, self.word = np.unique(np.concatenate([np.array(i.words, np.uint64) for i in items]), return_inverse=True)
        order = np.lexsort((self.word, self.own))
        same = np.append(False, (np.diff(self.word[order]) == 0) & (np.diff(self.own[order]) == 0))
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        self.earlier = np.empty(len(order), np.int64)  # how often the item has the word before
        self.earlier[order] = np.arange(len(order)) - first

    def windows(self, values: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, last word + 1) of the windows that have as many of an item's words as it needs.

        If an item needs m of n words, a window with m of them has one of any
        n - m + 1.  Those that are rarest in ``values`` lead to the few windows
        whose words are counted.
        """
        word = np.minimum(np.searchsorted(self.vocabulary, values), len(self.vocabulary) - 1)
        place = np.flatnonzero(self.vocabulary[word] == values)
        place = place[np.argsort(word[place], kind="stable")]
        count = np.bincount(word[place], minlength=len(self.vocabulary))
        first = np.cumsum(count) - count

        matched = np.bincount(self.own, count[self.word] > self.earlier, len(self.size))
        entries = np.flatnonzero((matched >= self.needed)[self.own])
        if not len(entries):
            return
        entries = entries[np.lexsort((count[self.word[entries]], self.own[entries]))]
        own = self.own[entries]
        rank = np.arange(len(entries)) - np.searchsorted(own, own)
        rare = entries[rank <= self.size[own] - self.needed[own]]

        hits = count[self.word[rare]]
        at, item = place[_ranges(first[self.word[rare]], hits)], np.repeat(self.own[rare], hits)
        begins = starts[np.searchsorted(starts, at, "right") - 1]
        number = (at - begins) // self.size[item]
        span = len(values) + 1
        found = [(item * span + begins + (number - k) * self.size[item])[number >= k] for k in range(3)]
        item, begin = np.divmod(np.unique(np.concatenate(found)), span)
        text = np.searchsorted(starts, begin, "right") - 1
        end = np.minimum(begin + 3 * self.size[item], starts[text + 1])

        places = word[place] * span + place
        done = np.cumsum(self.size[item])
        cuts = np.unique(np.searchsorted(done, np.arange(0, done[-1] + LOOKUPS, LOOKUPS) if len(done) else []))
        for low, high in zip(cuts, cuts[1:]):
            size = self.size[item[low:high]]
            entry = _ranges(self.starts[item[low:high]], size)
            base = self.word[entry] * span
            nth = np.searchsorted(places, base + np.repeat(begin[low:high], size)) + self.earlier[entry]
            inside = np.append(places, np.iinfo(np.int64).max)[np.minimum(nth, len(places))] < base + np.repeat(end[low:high], size)
            enough = np.add.reduceat(inside, np.cumsum(size) - size, dtype=np.int64) >= self.needed[item[low:high]]
            for i in low + np.flatnonzero(enough):
                yield int(text[i]), int(item[i]), int(begin[i]), int(end[i])


def _search(items: list[Item], overlap: float):
    """A function that finds the items in batches of documents."""
    index = _Index(items, overlap)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], float] = {}
            for start, stop in slices(batch["text"], TEXT_BYTES):
                values, starts = _word_values(batch["text"][start:stop])
                for text, item_at, begin, end in index.windows(values, starts):
                    item, around = items[item_at], values[begin:end].tolist()
                    share = common_words(item.words, around) / len(item.words)
                    if share >= overlap and common_words(item.answer, around) >= 0.5 * len(item.answer):
                        key = (start + text, item_at)
                        best[key] = max(best.get(key, 0.0), share)
            rows, ids = [row for row, _ in best], [items[i].item_id for _, i in best]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(best.values(), pa.float64())],
                names=["doc_id", "item_id", "overlap"],
            )

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, overlap: float = 0.7) -> DataFrame:
    """(doc_id, item_id, overlap) for every document that holds a benchmark item or a close paraphrase of it.

    A document holds an item if ``overlap`` of the item's words follow in order
    within a stretch of up to twice its length, and half of its answer (column
    ``answer`` if the benchmark has one, else its last sentence) beside them.  Items
    of any length and number are found: only places that have too few of an item's
    words are passed over.

    Case and punctuation don't count.  Null and empty texts and items have no
    leaks; a repeated item or document row is found as often as it stands there.
    Items are searched in blocks of a fixed size, each in one pass over the documents.
    """
    texts = documents.select("doc_id", "text").where(F.length("text") > 0)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    sentence = F.regexp_extract(F.rtrim("text"), r"([^.!?\n]+)[.!?]*$", 1)
    asked = benchmark.where(F.length("text") > 0).select(
        F.col("item_id").cast("long").alias("item_id"), "text", F.coalesce(answer.cast("string"), sentence).alias("answer")
    )
    blocks = -(-asked.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        values, starts = _word_values(pa.array(part["text"], pa.string()))
        answers, answer_starts = _word_values(pa.array(part["answer"], pa.string()))
        items = [
            Item(int(item_id), values[a:b].tolist(), answers[c:d].tolist())
            for item_id, a, b, c, d in zip(part["item_id"], starts, starts[1:], answer_starts, answer_starts[1:]) if b > a
        ]
        if not items:
            continue
        found.append(texts.mapInArrow(_search(items, overlap), "doc_id long, item_id long, overlap double"))
    if not found:
        return texts.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap")).limit(0)
    return reduce(DataFrame.unionByName, found)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read_documents(spark, folder), read_benchmark(spark, folder))
