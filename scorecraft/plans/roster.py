"""Tournament skater statistics to country profiles: per-game rates, country
summaries, z-score indices, strongest and weakest metrics, and quadrants.

The country table is bounded by the number of countries, so the z-scores and
ranks on it are cheap; the only pass over players is one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.expressions import ranked_names_nulls_last, relabel_list, row_mean, safe_rate, weighted_sum
from scorecraft.operators.ranking import row_number_desc
from scorecraft.operators.relational import attach
from scorecraft.operators.reshape import to_long
from scorecraft.session import fresh_path
from scorecraft.sources.csv import read_csv, write_csv
from scorecraft.sources.tables import read_table

OFFENSE_METRICS = ["ppg", "gpg", "apg", "sog_pg", "sht_pct"]
DEFENSE_METRICS = ["blocks_pg", "hits_pg", "net_puck_diff", "possession", "pm_pg", "pim_pg"]
OFFENSE_SHARE, DEFENSE_SHARE = 0.55, 0.45

# How reports name the metrics.
METRIC_LABELS = {
    "ppg": "Points / Game (PPG)",
    "gpg": "Goals / Game (GPG)",
    "apg": "Assists / Game (APG)",
    "sog_pg": "Shots / Game",
    "sht_pct": "Shooting %",
    "blocks_pg": "Blocks / Game",
    "hits_pg": "Hits / Game",
    "net_puck_diff": "Net Puck Diff",
    "possession": "Possession (TA/(TA+GA))",
    "pm_pg": "+/- per Game",
    "pim_pg": "PIM / Game (lower=better)",
}


def build_player_rates(skaters: DataFrame) -> DataFrame:
    return skaters.withColumns({
        "sog_pg": safe_rate("sog", "gp"),
        "hits_pg": safe_rate("hits", "gp"),
        "blocks_pg": safe_rate("blocked_shots", "gp"),
        "pm_pg": safe_rate("plus_minus", "gp"),
        "pim_pg": safe_rate("pim", "gp"),
    })


def build_country_summary(skaters: DataFrame) -> DataFrame:
    p = build_player_rates(skaters)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return p.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"),
        total("gp").alias("gp_total"), total("g").alias("g_total"), total("a").alias("a_total"),
        total("pts").alias("pts_total"), total("sog").alias("sog_total"),
        F.avg("ppg").alias("avg_ppg"), F.avg("gpg").alias("avg_gpg"), F.avg("apg").alias("avg_apg"),
        F.avg("sog_pg").alias("avg_sog_pg"), F.avg("sht_pct").alias("avg_sht_pct"),
        F.avg("blocks_pg").alias("avg_blocks_pg"), F.avg("hits_pg").alias("avg_hits_pg"),
        F.avg("net_puck_diff").alias("avg_net_puck_diff"), F.avg("possession").alias("avg_possession"),
        F.avg("pm_pg").alias("avg_pm_pg"), F.avg("pim_pg").alias("avg_pim_pg"),
    )


def build_country_zscores(summary: DataFrame) -> DataFrame:
    """z-score of each country mean across countries; penalty minutes negated first."""
    metrics = OFFENSE_METRICS + DEFENSE_METRICS
    base = summary.withColumn("avg_pim_pg", -F.col("avg_pim_pg"))
    stats = base.agg(*[x for m in metrics for x in (F.avg(f"avg_{m}").alias(f"_m_{m}"), F.stddev_samp(f"avg_{m}").alias(f"_s_{m}"))])
    j = attach(base, stats)
    return j.select(
        "country", "players", "gp_total", "pts_total",
        *[F.try_divide(F.col(f"avg_{m}") - F.col(f"_m_{m}"), F.col(f"_s_{m}")).alias(f"z_{m}") for m in metrics],
    )


def build_two_way_index(summary: DataFrame) -> DataFrame:
    z = build_country_zscores(summary)
    scored = z.select(
        "country", "players", "gp_total", "pts_total",
        row_mean([f"z_{m}" for m in OFFENSE_METRICS]).alias("offense_score"),
        row_mean([f"z_{m}" for m in DEFENSE_METRICS]).alias("defense_score"),
    ).withColumn("two_way_score", weighted_sum([(OFFENSE_SHARE, "offense_score"), (DEFENSE_SHARE, "defense_score")]))
    tie = [F.col("country").asc()]
    return scored.select(
        "country", "offense_score", "defense_score", "two_way_score",
        row_number_desc(F.col("offense_score"), tie).alias("offense_rank"),
        row_number_desc(F.col("defense_score"), tie).alias("defense_rank"),
        row_number_desc(F.col("two_way_score"), tie).alias("two_way_rank"),
        "players", "gp_total", "pts_total",
    )


def build_top_bottom(summary: DataFrame) -> DataFrame:
    z = build_country_zscores(summary)
    sides = []
    for side, metrics in (("Offense", OFFENSE_METRICS), ("Defense", DEFENSE_METRICS)):
        named = [(m, F.col(f"z_{m}")) for m in metrics]
        sides.append(z.select(
            "country", F.lit(side).alias("side"),
            ranked_names_nulls_last(named, 2, descending=True).alias("top2"),
            ranked_names_nulls_last(named, 2, descending=False).alias("bot2"),
        ))
    return sides[0].unionByName(sides[1])


def build_mean_quadrants(summary: DataFrame) -> DataFrame:
    means = summary.agg(F.avg("avg_hits_pg").alias("mean_hits"), F.avg("avg_blocks_pg").alias("mean_blocks"))
    j = attach(summary.select("country", "avg_hits_pg", "avg_blocks_pg"), means)

    def side(v, m):
        return F.when(F.col(v).isNull() | F.col(m).isNull(), F.lit(None).cast("string")).when(
            F.col(v) >= F.col(m), F.lit("above")).otherwise(F.lit("below"))

    return j.select(
        "country", "avg_hits_pg", "avg_blocks_pg", "mean_hits", "mean_blocks",
        side("avg_hits_pg", "mean_hits").alias("hits_side"),
        side("avg_blocks_pg", "mean_blocks").alias("blocks_side"),
    )


def build_metric_long(summary: DataFrame) -> DataFrame:
    """Country z-scores in long form with their side, for heat maps."""
    z = build_country_zscores(summary)
    off = to_long(z, ["country"], [(m, F.col(f"z_{m}")) for m in OFFENSE_METRICS], "metric", "z").withColumn("side", F.lit("Offense"))
    de = to_long(z, ["country"], [(m, F.col(f"z_{m}")) for m in DEFENSE_METRICS], "metric", "z").withColumn("side", F.lit("Defense"))
    return off.unionByName(de)


def build_scouting_report(summary: DataFrame) -> DataFrame:
    """One readable row per country: its ranks, and its best and worst metrics of each side by their display labels."""
    sides = build_top_bottom(summary).groupBy("country").agg(*[
        F.max(F.when(F.col("side") == side, relabel_list(names, METRIC_LABELS))).alias(f"{side.lower()}_{end}")
        for side in ("Offense", "Defense") for names, end in (("top2", "best"), ("bot2", "worst"))
    ])
    ranks = build_two_way_index(summary).select("country", "two_way_rank", "offense_rank", "defense_rank")
    return attach(ranks, sides, ["country"])


REPORT_SCHEMA = ("country string, two_way_rank int, offense_rank int, defense_rank int, offense_best string, "
                 "offense_worst string, defense_best string, defense_worst string")


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return build_country_summary(read_table(spark, folder, "skaters"))


def country_roster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def country_two_way_index(spark: SparkSession, folder: str) -> DataFrame:
    return build_two_way_index(_summary(spark, folder))


def country_top_bottom_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return build_top_bottom(_summary(spark, folder))


def country_mean_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    return build_mean_quadrants(_summary(spark, folder))


def country_metric_zscores_long(spark: SparkSession, folder: str) -> DataFrame:
    return build_metric_long(_summary(spark, folder))


def country_scouting_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as published: a CSV file with a header, read back."""
    path = fresh_path(spark, "country_scouting_report")
    write_csv(build_scouting_report(_summary(spark, folder)), path)
    return read_csv(spark, path, T.StructType.fromDDL(REPORT_SCHEMA))
