"""Readers of the corpus tables, and the helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecraft.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pages"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "benchmark"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))
