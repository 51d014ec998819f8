"""Daily artist snapshots from stored search and top-track replies: the
snapshot table with an estimated stream revenue, its date-partitioned
history, deduplicated polls, and relations among the audience metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.expressions import parse_date_any
from scorecraft.operators.relational import first_per_key
from scorecraft.operators.stats import correlation_matrix, kernel_density, linear_trends, student_t_two_sided_p
from scorecraft.operators.reshape import to_long
from scorecraft.session import fresh_path
from scorecraft.sources.csv import read_csv_folder
from scorecraft.sources.files import write_parquet, write_partitions_replacing
from scorecraft.sources.replies import first_search_hit, mean_track_popularity
from scorecraft.sources.tables import read_table

PAYOUT_PER_STREAM = 0.004
METRICS = ["followers", "popularity", "avg_top_track_popularity", "estimated_revenue"]
SNAPSHOT_COLUMNS = ["reply_id", "requested_name", "artist_name", "artist_id", "followers", "popularity",
                    "avg_top_track_popularity", "estimated_revenue", "snapshot_date"]


def revenue_estimate(followers, popularity, payout: float = PAYOUT_PER_STREAM):
    """followers * (popularity / 100) * 2 * payout."""
    return F.col(followers) * (F.col(popularity) / F.lit(100.0)) * F.lit(2.0) * F.lit(payout)


def build_daily_snapshots(replies: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    hit = first_search_hit(F.col("search_json"))
    out = replies.select(
        "reply_id", "requested_name", hit.alias("_hit"),
        mean_track_popularity(F.col("tracks_json")).alias("avg_top_track_popularity"),
        parse_date_any("snapshot_date").alias("snapshot_date"), "fetched_at",
    ).filter(F.col("_hit").isNotNull())
    out = out.select(
        "reply_id", "requested_name",
        F.col("_hit.name").alias("artist_name"), F.col("_hit.id").alias("artist_id"),
        F.col("_hit.followers.total").alias("followers"), F.col("_hit.popularity").alias("popularity"),
        "avg_top_track_popularity", "snapshot_date", "fetched_at",
    ).withColumn("estimated_revenue", revenue_estimate("followers", "avg_top_track_popularity"))
    cols = SNAPSHOT_COLUMNS + (["fetched_at"] if keep_fetched_at else [])
    return out.select(*cols)


@dataclass(frozen=True)
class RoutedReplies:
    """Replies written apart by whether they give a snapshot."""

    accepted: DataFrame  # with artist_name and avg_top_track_popularity
    quarantine: DataFrame  # as they came


def route_replies(replies: DataFrame, path: str) -> RoutedReplies:
    """Write every reply under ``path``, those without an artist into a partition of their own.

    Each search reply is parsed once, and both parts come from the same pass, so
    every reply is in exactly one of them.
    """
    hit = first_search_hit(F.col("search_json"))
    tracks = mean_track_popularity(F.col("tracks_json"))
    marked = replies.withColumn("_hit", hit).select(
        "*", F.col("_hit.name").alias("artist_name"), tracks.alias("avg_top_track_popularity"),
        F.col("_hit").isNotNull().alias("usable"),
    ).drop("_hit")
    stored = write_parquet(marked, path, ["usable"])
    return RoutedReplies(
        accepted=stored.filter(F.col("usable")).drop("usable"),
        quarantine=stored.filter(~F.col("usable")).select(*replies.columns),
    )


def build_reply_audit(routed: RoutedReplies) -> DataFrame:
    """Per polled day: replies, those that gave a snapshot and those set aside, snapshots of an artist of another
    name or without tracks, and polls beyond the first of a name.  Names are compared without case and outer spaces."""
    def plain(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    other = F.coalesce(plain("artist_name") != plain("requested_name"), F.lit(False))
    no = F.lit(False)
    accepted = routed.accepted.select(
        "snapshot_date", "requested_name", F.lit(True).alias("usable"), other.alias("other_artist"),
        (F.col("avg_top_track_popularity") == 0).alias("no_tracks"),
    )
    aside = routed.quarantine.select(
        "snapshot_date", "requested_name", no.alias("usable"), no.alias("other_artist"), no.alias("no_tracks")
    )
    counts = ["replies", "snapshots", "unusable", "other_artist", "no_tracks"]
    by_name = accepted.unionByName(aside).groupBy(
        parse_date_any("snapshot_date").alias("snapshot_date"), plain("requested_name").alias("name")
    ).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("usable").alias("snapshots"),
        F.count_if(~F.col("usable")).alias("unusable"), F.count_if("other_artist").alias("other_artist"),
        F.count_if("no_tracks").alias("no_tracks"),
    )
    return by_name.groupBy("snapshot_date").agg(
        *[F.sum(c).alias(c) for c in counts], (F.sum("replies") - F.count("name")).alias("repeated_polls")
    )


def build_audience_growth(daily: DataFrame) -> DataFrame:
    """Per artist: followers on the first and last polled day, their growth, and the day of the largest daily gain.

    ``daily`` has one snapshot per artist and day.  A gain is spread over the days
    since the previous snapshot, so a missing day doesn't inflate it.
    """
    known = daily.filter(F.col("followers").isNotNull())
    before = Window.partitionBy("artist_id").orderBy("snapshot_date")
    days = F.date_diff("snapshot_date", F.lag("snapshot_date").over(before))
    gains = known.withColumn("gain", (F.col("followers") - F.lag("followers").over(before)).cast("double") / days)
    # of equal gains the earliest day: the one furthest before any fixed date
    best = F.struct("gain", (-F.unix_date("snapshot_date")).alias("early"), "snapshot_date")
    out = gains.groupBy("artist_id").agg(
        F.max_by("artist_name", "snapshot_date").alias("artist_name"), F.count(F.lit(1)).alias("snapshots"),
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.min_by("followers", "snapshot_date").alias("followers_first"),
        F.max_by("followers", "snapshot_date").alias("followers_last"),
        F.max(F.when(F.col("gain").isNotNull(), best)).alias("_best"),
    ).withColumn("followers_gained", F.col("followers_last") - F.col("followers_first"))
    return out.select(
        "artist_id", "artist_name", "snapshots", "first_date", "last_date", "followers_first", "followers_last",
        "followers_gained",
        F.try_divide(100.0 * F.col("followers_gained"), F.col("followers_first").cast("double")).alias("growth_pct"),
        F.col("_best.gain").alias("best_daily_gain"), F.col("_best.snapshot_date").alias("best_day"),
    )


def write_snapshot_history(snapshots: DataFrame, path: str) -> None:
    """Write snapshots partitioned by date; rewriting a date replaces only that date."""
    rows = snapshots.filter(F.col("snapshot_date").isNotNull()).drop("requested_name")
    write_partitions_replacing(rows, path, ["snapshot_date"])


HISTORY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("artist_name", T.StringType()),
    T.StructField("artist_id", T.StringType()), T.StructField("followers", T.LongType()),
    T.StructField("popularity", T.IntegerType()), T.StructField("avg_top_track_popularity", T.DoubleType()),
    T.StructField("estimated_revenue", T.DoubleType()), T.StructField("snapshot_date", T.DateType()),
])


def read_snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*[f.name for f in HISTORY_SCHEMA])


def build_snapshot_dedup(snapshots_with_fetch: DataFrame) -> DataFrame:
    rows = snapshots_with_fetch.filter(F.col("snapshot_date").isNotNull() & F.col("artist_id").isNotNull())
    first = first_per_key(rows.drop("requested_name"), ["artist_id", "snapshot_date"],
                          [F.col("fetched_at"), F.col("reply_id")])
    return first.select("artist_id", "snapshot_date", "reply_id", "artist_name", "followers", "popularity",
                        "avg_top_track_popularity", "estimated_revenue")


def build_linear_trends(snapshots: DataFrame) -> DataFrame:
    trends = linear_trends(snapshots, METRICS)
    return trends.withColumn("p_value", _t_p_value(F.col("t_value"), (F.col("n") - 2).cast("double")))


@F.pandas_udf(T.DoubleType())
def _t_p_value_udf(t, dof):
    import pandas as pd

    return pd.Series([student_t_two_sided_p(None if pd.isna(a) else float(a), float(b)) for a, b in zip(t, dof)],
                     dtype="float64")


def _t_p_value(t, dof):
    return F.when(t.isNotNull(), _t_p_value_udf(t, dof))


def build_metric_density(snapshots: DataFrame, points: int = 512) -> DataFrame:
    clean = snapshots.dropna(subset=METRICS)
    long = to_long(clean, [], METRICS)
    return kernel_density(long, "metric", "value", points)


def _snapshots(spark: SparkSession, folder: str, keep_fetched_at: bool = False) -> DataFrame:
    return build_daily_snapshots(read_table(spark, folder, "audience_replies"), keep_fetched_at)


def audience_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshots(spark, folder)


def audience_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "audience_snapshot_history")
    write_snapshot_history(_snapshots(spark, folder), path)
    return read_snapshot_history(spark, path)


def audience_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return build_snapshot_dedup(_snapshots(spark, folder, keep_fetched_at=True))


def audience_metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(_snapshots(spark, folder), METRICS)


def audience_linear_trends(spark: SparkSession, folder: str) -> DataFrame:
    return build_linear_trends(_snapshots(spark, folder))


def audience_metric_density(spark: SparkSession, folder: str) -> DataFrame:
    return build_metric_density(_snapshots(spark, folder))


FOLDER_SCHEMA = T.StructType([
    T.StructField("artist_name", T.StringType()), T.StructField("artist_id", T.StringType()),
    T.StructField("followers", T.LongType()), T.StructField("popularity", T.IntegerType()),
    T.StructField("avg_top_track_popularity", T.DoubleType()), T.StructField("estimated_revenue", T.DoubleType()),
    T.StructField("snapshot_date", T.StringType()),
])


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshot CSV files stacked by column name, dates in either written form."""
    rows = read_csv_folder(spark, folder, FOLDER_SCHEMA)
    return rows.withColumn("snapshot_date", parse_date_any("snapshot_date"))


def audience_reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The written audit table; unusable replies stay in a quarantine table beside it."""
    root = fresh_path(spark, "reply_audit")
    routed = route_replies(read_table(spark, folder, "audience_replies"), f"{root}/replies")
    return write_parquet(build_reply_audit(routed), f"{root}/audit")


def artist_audience_growth(spark: SparkSession, folder: str) -> DataFrame:
    return build_audience_growth(audience_snapshot_dedup(spark, folder))
