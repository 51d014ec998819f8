"""Team-season statistics to the drivers of making the playoffs: metric
correlations, distribution summaries by outcome, a logistic model and the
distribution of its fitted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.expressions import row_mean
from scorecraft.operators.models import fit_logistic
from scorecraft.operators.ranking import dense_rank_desc, percentile_rank
from scorecraft.operators.reshape import to_long
from scorecraft.operators.stats import box_summary, centred_histogram, correlation_matrix
from scorecraft.sources.tables import TEAM_SEASON_METRICS, read_table

CORRELATED_METRICS = ["GFPG", "GAPG", "PP_PCT", "PK_PCT", "S_PCT", "SV_PCT", "PDO", "CF_PCT", "XGF", "XGA",
                      "SCF_PCT", "HDF_PCT"]
BOX_METRICS = ["PTS_PCT", *CORRELATED_METRICS]
MODEL_FEATURES = ["GFPG", "PDO", "SV_PCT"]
FITTED_BIN_WIDTH = 0.05
# Metrics of each pillar, and whether a high value speaks for the team.
HOCKEY_PILLARS = {
    "offense": {"GFPG": True, "XGF": True, "PP_PCT": True, "SCF_PCT": True},
    "defense": {"XGA": False, "SCA": False, "HDA": False, "PK_PCT": True},
    "goaltending": {"SV_PCT": True, "GAPG": False, "HDCO_PCT": False},
    "grit": {"HDF_PCT": True, "OPIMPG": True, "PIMPG": True, "SH": True},  # the slot, penalties drawn and taken, short-handed goals
}


def playoff_label() -> F.Column:
    return F.when(F.col("PLAYOFF") == 1, F.lit("Yes")).when(F.col("PLAYOFF") == 0, F.lit("No"))


def build_box_summary(stats: DataFrame) -> DataFrame:
    long = to_long(stats.withColumn("playoff", playoff_label()).filter(F.col("playoff").isNotNull()),
                   ["playoff"], BOX_METRICS)
    out = box_summary(long, ["metric", "playoff"])
    return out.select("metric", "playoff", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "n_outliers", "mean")


def build_metric_long(stats: DataFrame) -> DataFrame:
    long = to_long(stats.withColumn("playoff", F.when(F.col("PLAYOFF") == 1, F.lit("Yes")).otherwise(F.lit("No"))),
                   ["SEASON", "TEAM", "playoff"], [name for name, _ in TEAM_SEASON_METRICS])
    return long.select(F.col("SEASON").alias("season"), F.col("TEAM").alias("team"), "playoff", "metric", "value")


def build_fitted_histogram(stats: DataFrame) -> DataFrame:
    data = stats.dropna(subset=["PLAYOFF", *MODEL_FEATURES])
    fit = fit_logistic(data, "PLAYOFF", MODEL_FEATURES)
    fitted = data.select(playoff_label().alias("playoff"), fit.probability().alias("p"))
    hist = centred_histogram(fitted, "p", FITTED_BIN_WIDTH, ["playoff"])
    return hist.select("playoff", "k", "bin_center", "count")


def build_hockey_pillars(stats: DataFrame) -> DataFrame:
    """Four pillar scores from 0 to 100 for every team-season, their mean as its balance, and the rank of that.

    A score is the mean of the team's percentiles among the teams of its season, so
    shortened seasons compare.  Missing metrics are passed over; a pillar without any
    is null and doesn't count in the balance.
    """
    metrics = {c: up for pillar in HOCKEY_PILLARS.values() for c, up in pillar.items()}
    seasons = stats.select("SEASON", "TEAM", *metrics).dropDuplicates(["SEASON", "TEAM"])
    placed = seasons.select(F.col("SEASON").alias("season"), F.col("TEAM").alias("team"), *[
        (percentile_rank(c, ["SEASON"]) if up else 1 - percentile_rank(c, ["SEASON"])).alias(c) for c, up in metrics.items()
    ])
    scored = placed.select("season", "team", *[(100 * row_mean(list(cols))).alias(name) for name, cols in HOCKEY_PILLARS.items()])
    scored = scored.withColumn("balance", row_mean(list(HOCKEY_PILLARS)))
    return scored.withColumn("balance_rank", dense_rank_desc(F.round("balance", 10), ["season"]))


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_seasons")


def qualification_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(_stats(spark, folder), CORRELATED_METRICS)


def qualification_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return build_box_summary(_stats(spark, folder))


def qualification_model(spark: SparkSession, folder: str) -> DataFrame:
    fit = fit_logistic(_stats(spark, folder), "PLAYOFF", MODEL_FEATURES)
    return fit.coefficient_table(spark)


def qualification_fitted_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return build_fitted_histogram(_stats(spark, folder))


def team_metric_long(spark: SparkSession, folder: str) -> DataFrame:
    return build_metric_long(_stats(spark, folder))


def hockey_team_pillars(spark: SparkSession, folder: str) -> DataFrame:
    return build_hockey_pillars(_stats(spark, folder))
