"""Single plays in the light of all seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecraft.operators.ranking import number_rows
from scorecraft.plans.football import build_current_plays, valid_play_rule
from scorecraft.sources.tables import read_table

RANKED_COLUMNS = ["play_id", "season", "posteam", "epa", "description"]


def build_play_ranking(valid: DataFrame) -> DataFrame:
    """Every play's place by expected points added, over all seasons and within its own.

    Places follow ``play_id`` among equal plays; ``percentile``, the share of the
    other plays that added less, is the same for them.
    """
    places = {"all_time_place": [], "season_place": ["season"]}
    return number_rows(valid, "epa", ["play_id"], places, percentile="percentile")


def all_time_play_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid play numbered by the expected points it added."""
    plays = build_current_plays(read_table(spark, folder, "plays"), [
        *RANKED_COLUMNS, "defteam", "play_type", "no_play", "qb_kneel", "qb_spike", "loaded_at",
    ])
    return build_play_ranking(plays.filter(valid_play_rule()).select(*RANKED_COLUMNS))
