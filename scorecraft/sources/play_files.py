"""The play log delivered as files whose columns changed over the years."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.checks import DataCheckError
from scorecraft.sources.files import write_partitions_replacing
from scorecraft.sources.tables import PLAYS

REQUIRED_PLAY_COLUMNS = ["season", "game_id", "play_type", "posteam", "defteam", "epa"]
# Counts that a file without the column never saw, as opposed to values it did not record.
PLAY_DEFAULTS = dict.fromkeys([
    "no_play", "qb_kneel", "qb_spike", "sack", "qb_hit", "interception", "fumble_lost", "touchdown", "first_down",
    "penalty", "penalty_yards",
], 0)


def ensure_columns(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """``df`` in the columns of ``schema``: an absent one holds its default, or null without one.

    Nulls in a column that is there stay.
    """
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in schema
    ])


def read_changing_files(
    spark: SparkSession, folder: str, schema: T.StructType, required: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """All Parquet files under ``folder`` as one table, values following their column's name.

    Files are grouped by the columns they have and read in one scan for each group.
    A file that lacks a required column stops the job, which names the file and the
    column.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    files = reader.schema(schema).parquet(folder).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:  # reads the files' footers only
        found = list(pool.map(lambda f: frozenset(spark.read.parquet(f).columns), files))
    lacking = [f"{f} lacks {', '.join(sorted(set(required) - names))}" for f, names in zip(files, found) if set(required) - names]
    if lacking:
        raise DataCheckError("; ".join(lacking))
    out = spark.createDataFrame([], schema)
    for names in sorted(set(found), key=sorted):
        own = [f for f, has in zip(files, found) if has == names]
        present = T.StructType([f for f in schema if f.name in names])
        out = out.unionByName(ensure_columns(spark.read.schema(present).parquet(*own), schema, defaults))
    return out


def import_play_files(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """Bring delivered play files into the log at ``log``, stored by season, and return the log.

    Seasons that the files hold are replaced, others stay: importing the same files
    again changes nothing.  A filter on ``season`` reads only its folders.
    """
    plays = read_changing_files(spark, folder, PLAYS, REQUIRED_PLAY_COLUMNS, PLAY_DEFAULTS)
    write_partitions_replacing(plays, log, ["season"])
    return spark.read.schema(PLAYS).parquet(log).select(*PLAYS.fieldNames())
