"""A current table (latest version per key) that each micro-batch changes only where it must.

The table is partitioned by a hash of its key.  A batch is merged with the
partitions its keys fall in, and those are replaced by Spark's dynamic partition
overwrite; all others stay as they are.

Structured Streaming may hand over the same batch again after a failure.  Rows
merged with stored ones are therefore written aside first.  If the run dies while
they replace the old partitions, the repeated batch finds the finished copy and puts
it in place again; if it dies before, nothing has changed yet, and after it merging
the batch once more changes nothing.  The first batch of a table needs no copy: all
that a failed write could lose comes again with the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.relational import latest_per_key
from scorecraft.sources.files import write_partitions_replacing

PART = "key_part"


class CurrentTable:
    """The latest row per ``key`` under ``path``, by ``order``; unfinished merges lie under ``pending``.

    ``pending`` belongs to one stream's checkpoint, as batch ids do.  ``parts`` says
    into how many partitions keys are spread and must not change over a table's
    life; choose it so that one holds some hundred megabytes.  Rows lie sorted by
    ``cluster_by`` in their files, so filters on those columns skip most of them.
    """

    def __init__(self, spark: SparkSession, path: str, pending: str, schema: T.StructType, key: str, order: str,
                 parts: int = 32, cluster_by: tuple[str, ...] = ()):
        self.spark, self.path, self.pending = spark, path, pending
        self.schema, self.key, self.order = schema, key, order
        self.parts, self.cluster_by = parts, cluster_by
        self.stored_schema = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])

    def _found(self, pattern: str) -> list[str]:
        """Paths that match a pattern, on whatever file system they lie."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        status = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(s.getPath().toString() for s in status or [])

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def has_rows(self) -> bool:
        return bool(self._found(f"{self.path}/{PART}=*"))

    def _rows(self) -> DataFrame:
        if not self.has_rows():  # the limit shows the optimizer that no rows can come, so it drops joins and unions with them
            return self.spark.createDataFrame([], self.stored_schema).limit(0)
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._rows().select(*self.schema.fieldNames())

    def _with_part(self, rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        return rows.select(*self.schema.fieldNames(), part.alias(PART))

    def _touched(self, batch: DataFrame) -> DataFrame:
        """The stored partitions that the batch's keys fall in."""
        if not self.has_rows():
            return self._rows()
        parts = [r[0] for r in self._with_part(batch).select(PART).distinct().collect()]
        return self._rows().filter(F.col(PART).isin(parts))

    def stored_versions(self, batch: DataFrame) -> DataFrame:
        """The rows now stored under the batch's keys."""
        return self._touched(batch).join(batch.select(self.key).distinct(), self.key, "left_semi").select(
            *self.schema.fieldNames()
        )

    def prepare(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, str | None]:
        """The batch merged with the partitions it touches, and the folder it was written aside to, if it had to be."""
        names = self.schema.fieldNames()
        both = self._touched(batch).select(*names).unionByName(batch.select(*names))
        merged = self._with_part(latest_per_key(both, [self.key], self.order, names))
        if not self.has_rows():
            return merged, None
        aside = f"{self.pending}/{batch_id}/{uuid.uuid4().hex}"
        merged.write.parquet(aside)  # in any order, as its rows are dealt out to their partitions when they are put in place
        return self._read_aside(aside), aside

    def _read_aside(self, aside: str) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(aside)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the table up to the batch; doing so again changes nothing."""
        finished = self._found(f"{self.pending}/{batch_id}/*/_SUCCESS")
        if finished:
            merged, made = self._read_aside(finished[0].removesuffix("/_SUCCESS")), None
        else:
            merged, made = self.prepare(batch, batch_id)
        write_partitions_replacing(merged.repartition(PART).sortWithinPartitions(PART, *self.cluster_by), self.path, [PART])
        if made:  # in this run; the mark goes first, so half a copy never counts as finished
            self._delete(f"{made}/_SUCCESS")
            self._delete(made)
