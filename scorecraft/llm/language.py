"""Language identification with bit-sliced Bloom filters of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents
from scorecraft.llm.text_arrays import mix, slices

UNKNOWN = "und"
HASHES = 4
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every text's trigrams, and where each text's trigrams start (one offset more than texts).

    Texts are lower-cased and each run of other characters than letters is one
    blank; a trigram has a letter in the middle, so it lies in one word and shows
    the word's edges.
    """
    lowered = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0, *map(len, lowered)])
    letter = _letters()[codes]
    codes = np.where(letter, codes, _SPACE).astype(np.uint64)
    at = np.flatnonzero(letter)
    grams = (codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]
    return grams, np.searchsorted(at, ends)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language and trigram of a partition."""
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
            for start, stop in slices(texts):
                grams, counts = np.unique(trigrams(texts[start:stop].to_pylist())[0], return_counts=True)
                if lang in found:
                    both, place = np.unique(np.concatenate([found[lang][0], grams]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([found[lang][1], counts])).astype(np.int64)
                    grams = both
                found[lang] = grams, counts
    for lang, (grams, counts) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
            names=["lang", "gram", "n"],
        )


class LanguageFilters(NamedTuple):
    """``slices`` has a row of language bits for each hash value; ``false_share`` the share of trigrams that a
    language's filter wrongly reports."""

    languages: list[str]
    slices: np.ndarray
    false_share: np.ndarray

    def counts(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of each text's trigrams, how many each language has, less the expected false reports."""
        own = np.bitwise_and.reduce([self.slices[h] for h in _positions(grams, len(self.slices))])
        bits = np.unpackbits(own, axis=1, count=len(self.languages), bitorder="little")
        sums = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(bits, axis=0, out=sums[1:])
        total = np.diff(starts)[:, None]
        return (sums[starts[1:]] - sums[starts[:-1]] - total * self.false_share) / (1 - self.false_share)


def _positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
    first, second = mix(grams), mix(grams + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return [((first + np.uint64(i) * second) % np.uint64(size)).astype(np.int64) for i in range(HASHES)]


def learn_languages(labelled: DataFrame, min_share: float = 2e-5, contrast: float = 0.2) -> LanguageFilters:
    """Learn which trigrams each language has from ``labelled`` (text, lang); rows without a lang are left out.

    A trigram belongs to a language if it makes up ``min_share`` of the
    language's trigrams and is there at least ``contrast`` times as common as in
    the language that has it most.  So a language has 1 / ``min_share`` trigrams
    at most, whatever the corpus, and the filters have a fixed bound too.
    """
    counted = (
        labelled.where("lang is not null").select("lang", "text")
        .mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    kept = (
        shares.where(F.col("share") >= min_share)
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= contrast * F.col("most"))
        .select("lang", "gram")
        .toPandas()
    )
    languages = sorted(kept["lang"].unique())
    size = 1 << max(10, int(np.ceil(np.log2(HASHES * 4 * max(len(kept), 1)))))
    table = np.zeros((size, max(1, -(-len(languages) // 8))), np.uint8)
    for i, lang in enumerate(languages):
        grams = kept.loc[kept["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for places in _positions(grams, size):
            table[places, i // 8] |= np.uint8(1 << i % 8)
    filled = np.unpackbits(table, axis=1, count=len(languages), bitorder="little").mean(axis=0)
    return LanguageFilters(languages, table, filled**HASHES)


def predict(text: Column, filters: Broadcast) -> Column:
    """Struct (lang, score) for a text column: the language that has most of the text's trigrams, and what share
    of them it has.  A null text, one without letters, or any text when no language was learned gives ``und`` and
    0; of languages that tie, the first by name."""

    @F.arrow_udf("lang string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: LanguageFilters = filters.value
        for texts in batches:
            names, scores = [], []
            for start, stop in slices(texts):
                grams, starts = trigrams(texts[start:stop].to_pylist())
                n = np.diff(starts)
                if not known.languages:
                    names += [UNKNOWN] * len(n)
                    scores.append(np.zeros(len(n)))
                    continue
                counts = known.counts(grams, starts)
                best = counts.argmax(axis=1)
                names += [known.languages[b] if size else UNKNOWN for b, size in zip(best, n)]
                scores.append(np.clip(counts.max(axis=1) / np.maximum(n, 1), 0, 1))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return of(text)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, predicted from the text alone; all rows and other
    columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    return (
        documents.withColumn("_found", predict(F.col("text"), shared))
        .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")})
        .drop("_found")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter (by a checksum of doc_id) that nothing is
    learned from, for measuring accuracy.
    """
    documents = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    filters = learn_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
