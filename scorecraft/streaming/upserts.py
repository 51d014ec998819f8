"""Incremental jobs on Structured Streaming.

* ``upsert_stream``: keep a current table (latest version per key) up to date
  from an append-only log read as a stream.
* ``panel_stream``: keep the team-season panel up to date while plays and games
  arrive; each micro-batch merges both current tables and recomputes only the
  seasons the batch touched.
* ``rebuild_panel_seasons``: recompute a listed set of seasons from the landed
  tables and replace just those seasons in the stored panel.
* ``snapshot_ingest_stream``: fold newly arriving reply files into the combined
  snapshot table (a stateless append with an exactly-once file sink).

Progress lives in the checkpoint folder; every merge is keyed by the batch id
(see ``CurrentTable`` and ``SnapshotTable``), so stopping and restarting at any
point neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.checks import check_unique_key
from scorecraft.plans import football
from scorecraft.plans.audience import build_daily_snapshots
from scorecraft.sources.tables import SCHEMAS
from scorecraft.streaming.current import CurrentTable
from scorecraft.streaming.snapshots import SnapshotTable


def _subschema(schema: T.StructType, columns: Sequence[str]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])


def read_log_stream(spark: SparkSession, source: str, table: str, file_glob: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_stream(
    spark: SparkSession,
    stream: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    target_root: str,
    checkpoint: str,
) -> CurrentTable:
    """Merge every micro-batch of ``stream`` into the current table by ``key``.

    A row replaces the stored one only when its ``order`` value is later; an
    exact repeat or an older late row changes nothing.  Runs until all input
    available now is processed.
    """
    cols = list(columns)
    table = CurrentTable(spark, target_root, f"{checkpoint}-pending", _subschema(stream.schema, cols), key, order)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has_rows():  # then the batch is read twice: for the partitions it touches and for its rows
            batch = batch.persist()
        try:
            table.merge(batch, batch_id)
        finally:
            batch.unpersist()

    _run(stream.select(*cols).writeStream.foreachBatch(merge), checkpoint)
    return table


PANEL_STREAM_COLUMNS = ["season", "team", "offensive_plays", "defensive_plays", "epa_per_play_off",
                        "def_epa_per_play", "close_game_win_pct", "qb_epa_per_play"]


def panel_schema(spark: SparkSession) -> T.StructType:
    plays = spark.createDataFrame([], SCHEMAS["plays"])
    games = spark.createDataFrame([], SCHEMAS["games"])
    return football.join_team_rates(football.measure_plays(plays), football.build_close_games(games)).schema


def rebuild_panel_seasons(
    panel: SnapshotTable,
    plays: DataFrame,
    games: DataFrame,
    seasons: Sequence[int],
    version: int,
) -> None:
    """Recompute the listed seasons and replace exactly those in the stored panel.

    ``plays`` and ``games`` are filtered to the listed seasons before anything
    else, so a partitioned or filter-capable source reads only those seasons.
    Team-seasons that no longer appear are removed; other seasons are copied
    from the previous version unchanged.
    """
    seasons = sorted({int(s) for s in seasons})
    keep = ~F.col("season").isin(seasons)
    rebuilt = football.build_team_season_panel(
        plays.filter(F.col("season").isin(seasons)), games.filter(F.col("season").isin(seasons))
    )
    previous = panel.read(before=version).filter(keep)
    panel.commit(previous.unionByName(rebuilt), version)


def panel_stream(
    spark: SparkSession,
    plays_stream: DataFrame,
    games_stream: DataFrame,
    root: str,
    checkpoint: str,
) -> SnapshotTable:
    """Team-season panel maintained from play and game streams.

    Both streams feed one query, so their batches are merged in one order.
    Each batch folds its plays and games into the current tables (later
    versions replace earlier ones, repeats add nothing) and rebuilds only the
    seasons of its rows and of the versions they replace.
    """
    pending = f"{checkpoint}-pending"
    tables = {
        "plays": CurrentTable(spark, f"{root}/plays_current", f"{pending}/plays", SCHEMAS["plays"], "play_id",
                              "loaded_at", cluster_by=("season",)),
        "games": CurrentTable(spark, f"{root}/games_current", f"{pending}/games", SCHEMAS["games"], "game_id",
                              "updated_at", cluster_by=("season",)),
    }
    panel_tbl = SnapshotTable(spark, f"{root}/panel", panel_schema(spark))
    both = plays_stream.select(*football.PLAY_COLUMNS).withColumn("_src", F.lit("plays")).unionByName(
        games_stream.select(*football.GAME_COLUMNS).withColumn("_src", F.lit("games")), allowMissingColumns=True
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = {name: batch.filter(F.col("_src") == name).select(*t.schema.fieldNames()) for name, t in tables.items()}
            # Noted before any row is replaced: if this run dies, the repeated batch no longer sees the old versions.
            noted = f"{pending}/seasons/{batch_id}"
            touched = batch.select("season")
            for name, table in tables.items():
                touched = touched.unionByName(table.stored_versions(new[name]).select("season"))
            touched.distinct().coalesce(1).write.mode("append").parquet(noted)
            seasons = [r["season"] for r in spark.read.schema("season int").parquet(noted).distinct().collect()]
            for name, table in tables.items():
                table.merge(new[name], batch_id)
            rebuild_panel_seasons(panel_tbl, tables["plays"].read(), tables["games"].read(),
                                  [s for s in seasons if s is not None], batch_id)
        finally:
            batch.unpersist()

    _run(both.writeStream.foreachBatch(merge), checkpoint)
    return panel_tbl


SNAPSHOT_STREAM_COLUMNS = ["reply_id", "artist_name", "followers", "popularity", "avg_top_track_popularity",
                           "estimated_revenue", "snapshot_date"]


def snapshot_ingest_stream(spark: SparkSession, replies_stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append each new reply's snapshot row to the combined table.

    The Parquet file sink records committed files in its own log, so a
    restart resumes from the checkpoint and never writes a reply twice.
    """
    rows = build_daily_snapshots(replies_stream).select(*SNAPSHOT_STREAM_COLUMNS)
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target).select(*SNAPSHOT_STREAM_COLUMNS)


def checked(table: SnapshotTable, keys: Sequence[str], name: str) -> DataFrame:
    return check_unique_key(table.read(), keys, name)
