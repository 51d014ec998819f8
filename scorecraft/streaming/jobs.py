"""Streaming and incremental jobs over the landed tables under ``folder``.

Each job reads its table as a stream of Parquet files (``<table>.parquet``
under the folder), processes everything available now, and returns the
resulting table.  State lives in fresh folders under the session's work
folder; the lower-level functions in ``upserts`` take explicit folders so a
stream can be stopped and resumed on the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.operators.checks import check_unique_key
from scorecraft.plans import football
from scorecraft.session import fresh_path
from scorecraft.sources.tables import read_table, table_path
from scorecraft.streaming.snapshots import SnapshotTable
from scorecraft.streaming.upserts import (
    PANEL_STREAM_COLUMNS,
    panel_schema,
    panel_stream,
    read_log_stream,
    rebuild_panel_seasons,
    snapshot_ingest_stream,
    upsert_stream,
)

PLAYS_UPSERT_COLUMNS = ["play_id", "game_id", "season", "epa", "play_type", "posteam", "defteam", "loaded_at"]
GAMES_UPSERT_COLUMNS = ["game_id", "season", "game_type", "home_team", "away_team", "home_score", "away_score",
                        "updated_at"]


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landed table as a stream, be it one file or a folder of part files; fails when there is none."""
    path = table_path(folder, table)
    spark.read.parquet(path)
    # As a pattern the path may name a single file; a plain path must be a folder.
    return read_log_stream(spark, path.removesuffix(".parquet") + "[.]parquet", table)


def plays_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "plays_stream_upsert")
    table = upsert_stream(spark, _stream(spark, folder, "plays"), "play_id", "loaded_at", PLAYS_UPSERT_COLUMNS,
                          f"{root}/current", f"{root}/checkpoint")
    return check_unique_key(table.read(), ["play_id"], "plays_stream_upsert")


def games_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "games_stream_upsert")
    table = upsert_stream(spark, _stream(spark, folder, "games"), "game_id", "updated_at", GAMES_UPSERT_COLUMNS,
                          f"{root}/current", f"{root}/checkpoint")
    return check_unique_key(table.read(), ["game_id"], "games_stream_upsert")


def team_season_panel_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "team_season_panel_stream")
    panel = panel_stream(spark, _stream(spark, folder, "plays"), _stream(spark, folder, "games"),
                         f"{root}/tables", f"{root}/checkpoint")
    out = check_unique_key(panel.read(), ["season", "team"], "team_season_panel_stream")
    return out.select(*PANEL_STREAM_COLUMNS)


def team_season_panel_rebuild_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only the seasons that changed since an earlier build.

    The stored panel is first built from the log as it stood at the median
    arrival time; the seasons that received rows after that moment are then
    rebuilt from the landed tables, reading only those seasons.  The result
    equals a full rebuild.
    """
    plays = read_table(spark, folder, "plays")
    games = read_table(spark, folder, "games")
    cutoff = plays.agg(F.percentile_approx(F.col("loaded_at").cast("double"), 0.5).alias("c")).first()["c"]
    at_cutoff = F.col("loaded_at").cast("double") <= F.lit(cutoff)
    panel = SnapshotTable(spark, fresh_path(spark, "team_season_panel"), panel_schema(spark))
    panel.commit(
        football.build_team_season_panel(plays.filter(at_cutoff),
                                         games.filter(F.col("updated_at").cast("double") <= F.lit(cutoff))),
        0,
    )
    changed = (
        plays.filter(~at_cutoff).select("season")
        .unionByName(games.filter(F.col("updated_at").cast("double") > F.lit(cutoff)).select("season"))
        .distinct().collect()
    )
    seasons = [r["season"] for r in changed if r["season"] is not None]
    rebuild_panel_seasons(panel, read_table(spark, folder, "plays"), read_table(spark, folder, "games"), seasons, 1)
    out = check_unique_key(panel.read(), ["season", "team"], "team_season_panel_rebuild_seasons")
    return out.select(*PANEL_STREAM_COLUMNS)


def audience_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "audience_stream_ingest")
    return snapshot_ingest_stream(spark, _stream(spark, folder, "audience_replies"), f"{root}/table",
                                  f"{root}/checkpoint")
