"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents
from scorecraft.session import work_dir


def contiguous_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Cut ``documents``, ordered by doc_id, into ``shards`` contiguous runs of nearly equal bytes.

    Rows are range-partitioned by doc_id into blocks.  A running sum over the
    blocks' totals gives each block its first byte and row; a running sum inside
    the block places every row.  A row goes to the shard in which its first byte
    falls, so shard sizes differ from the mean by less than one document.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot
    (position in the shard from 0).  A null text has size 1 and the checksum of
    no bytes.  Rows that repeat a doc_id keep their table order; null ids come
    first.  An empty table gives no rows.  Other columns are ignored.
    """
    work_dir(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    # The checkpoint fixes which rows a block holds: sampled range bounds may differ in a second run.
    blocks = sized.repartitionByRange("doc_id", "row").withColumn("block", F.spark_partition_id()).checkpoint()

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    totals = (  # one row for each partition
        blocks.groupBy("block")
        .agg(F.sum("size").alias("block_bytes"), F.count(F.lit(1)).alias("block_rows"))
        .select(
            "block",
            F.coalesce(F.sum("block_bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("block_bytes").over(whole).alias("total"),
        )
    )
    inside = Window.partitionBy("block").orderBy(F.col("doc_id").asc_nulls_first(), "row")
    placed = (
        blocks.withColumn("first_byte", F.sum("size").over(inside) - F.col("size"))
        .withColumn("position", F.row_number().over(inside) - 1)
        .join(totals, "block")
        .withColumn("shard", F.expr(f"((bytes_before + first_byte) * {int(shards)}) div total").cast("int"))
        .withColumn("position", F.col("rows_before") + F.col("position"))
    )
    heads = placed.groupBy("shard").agg(F.min("position").alias("head"))  # one row for each shard
    return placed.join(F.broadcast(heads), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("head")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight contiguous shards of equal bytes."""
    return contiguous_shards(read_documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
