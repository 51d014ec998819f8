"""A table kept as whole committed snapshots, one folder per version.

Structured Streaming hands ``foreachBatch`` each micro-batch with a batch id
and may hand the same batch again after a failure.  A merge that writes the
new state under that batch id, computed only from versions older than it,
gives the same snapshot on every replay: a restart neither loses nor doubles
input.  A snapshot counts once its commit record is written, which happens
only after the snapshot's own write has finished, so a half-written attempt
is never read.  Nothing is deleted; superseded snapshots stay until an
operator prunes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotTable:
    """Versioned Parquet snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> dict[int, str]:
        """Committed versions and the folder holding each."""
        try:
            rows = (
                self.spark.read.schema("version BIGINT, path STRING")
                .json(f"{self.root}/commits/*")
                .collect()
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        out: dict[int, str] = {}
        for row in rows:
            out.setdefault(int(row["version"]), row["path"])
        return out

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return max(vs) if vs else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (older than ``before`` if given);
        an empty table when there is none."""
        versions = self.versions()
        candidates = [v for v in versions if before is None or v < before]
        if not candidates:
            return self.spark.createDataFrame([], self.schema)
        path = versions[max(candidates)]
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def commit(self, df: DataFrame, version: int) -> None:
        token = f"{version:020d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/snapshot-{token}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(version, path)], "version BIGINT, path STRING")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{token}")

