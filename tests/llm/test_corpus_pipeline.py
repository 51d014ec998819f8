"""Every pipeline stage on awkward documents: nulls, repeats, no labels, no rows, one very long text, other columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OTHERS = ["n_spans", "_doc", "kept", "n_removed", "lang_pred", "lang_score", "_leak", "_found", "key", "a.b"]


def _words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["an", "the", "or", "in", "ba", "ko", "mi"], k=3)) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    leaked = _words(900, 30)
    texts = [*[_words(i, 80) for i in range(12)], _words(1, 80), None, "", "123 !", f"{_words(50, 40)} {leaked} {_words(51, 40)}",
             _words(60, 60_000)]
    rows = [(i, t, "en" if i % 2 else None, "s", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_other_columns_and_takes_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    marked = docs.select("*", *[F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias(c) for c in OTHERS])
    out = stage(spark, marked, folder)
    assert out.columns[: len(marked.columns)] == marked.columns
    rows = out.collect()
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in OTHERS)
    plain = sorted((r["doc_id"], r["text"] or "") for r in stage(spark, docs, folder).collect())
    assert plain == sorted((r["doc_id"], r["text"] or "") for r in rows)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_documents_without_labels_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()}
    assert kept == set(range(18)) - {13, 14, 15}


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(12), 17]  # the copy, the leak and texts without letters are gone
    assert all(r["token_ids"] for r in rows)
