"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
its result is written as Parquet and read again as the next one's input, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.byte_bpe import encode_documents, shared_ranks
from scorecraft.llm.decontamination import find_leaks
from scorecraft.llm.language import UNKNOWN, identify_languages, learn_languages
from scorecraft.llm.near_duplicates import drop_near_duplicates
from scorecraft.llm.passages import remove_repeated_passages
from scorecraft.llm.tables import read_benchmark, read_documents
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet


DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def leaves_other_columns(stage: Stage) -> Stage:
    """Let a stage see columns beyond the documents' own under neutral names only, so that none of its helper columns
    overwrites or clashes with them.  A column that the stage adds replaces one of its name."""

    @wraps(stage)
    def guarded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        hidden = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        out = stage(spark, docs.select(*[F.col(f"`{c}`").alias(hidden.get(c, c)) for c in docs.columns]), folder)
        added = [c for c in out.columns if c not in hidden.values() and c not in DOCUMENT_COLUMNS]
        kept = [F.col(hidden.get(c, c)).alias(c) for c in docs.columns if c not in added]
        return out.select(*kept, *added)

    return guarded


@leaves_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and those of which no learned language has a fifth of the trigrams.

    Languages are learned from the documents that name theirs.  Where none does,
    every text with a letter stays.  Null and empty texts go; repeated rows are
    judged alike.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, filters)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= 0.2)).select(*docs.columns)


@leaves_other_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Of repeated rows one stays.  Empty texts are one class, every null text is one
    of its own.
    """
    return drop_near_duplicates(docs)


@leaves_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stood earlier in the corpus; a document of which nothing is left goes.

    Null, empty and short texts hold no passage and stay as they are.  Of repeated
    rows with a long text the first one keeps it.
    """
    cut = remove_repeated_passages(docs, whole_characters=True)
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    left = cut.where((F.col("n_removed") == 0) | (F.col("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@leaves_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none, repeated rows go or stay together."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), read_benchmark(spark, folder))
    return docs.join(leaks.select(F.col("doc_id").alias("_leak")).distinct(), key == F.col("_leak"), "left_anti")


@leaves_other_columns
def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids as ``token_ids``; a null or empty text has none.  Every row stays."""
    return encode_documents(docs, shared_ranks(spark))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = write_parquet(stage(spark, docs, folder), fresh_path(spark, "corpus"))
    return docs
