"""The schedule beside the play log, team ratings by margin, and odds of the postseason games.

Plays meet the schedule as counts per game and pair of teams, so only the search for
plays to set aside joins single plays.  Ratings and odds work on schedule-sized tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.expressions import pythagorean
from scorecraft.operators.checks import check_unique_key
from scorecraft.operators.relational import enrich_lookup
from scorecraft.operators.reshape import contest_to_sides
from scorecraft.plans.football import build_current_games, build_current_plays, build_game_sides
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet
from scorecraft.sources.tables import read_table

REGULAR_GAME_TYPE = "REG"
POSTSEASON_GAME_TYPES = ("WC", "DIV", "CON", "SB")


# ---------------------------------------------------------------- plays against the schedule


def _schedule(games: DataFrame) -> DataFrame:
    """What the schedule says of a game, under names that no play column has."""
    return games.select(
        "game_id", F.col("season").alias("game_season"), "home_team", "away_team",
        (F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("has_result"),
    )


def _other_team() -> Column:
    """Whether a team of the play is neither of the game's; an unknown team says nothing."""
    strange = [F.coalesce(~F.col(c).isin(F.col("home_team"), F.col("away_team")), F.lit(False)) for c in ("posteam", "defteam")]
    return strange[0] | strange[1]


def _other_season() -> Column:
    return F.coalesce(F.col("season") != F.col("game_season"), F.lit(False))


def build_reconciliation(plays: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game of the current ``plays`` or ``games``: whether both know it, and how many plays contradict it.

    A game without plays has 0 of them; plays without a game have a null season and
    null contradictions, as there is nothing to compare with.
    """
    counts = plays.groupBy("game_id", "season", "posteam", "defteam").agg(F.count(F.lit(1)).alias("n"))
    both = counts.join(_schedule(games).withColumn("scheduled", F.lit(True)), "game_id", "full")
    n = F.coalesce("n", F.lit(0))
    per_game = both.groupBy("game_id").agg(
        F.max("game_season").alias("game_season"), F.max("scheduled").alias("scheduled"), F.max("has_result").alias("has_result"),
        F.sum(n).alias("plays"), F.sum(F.when(_other_team(), n).otherwise(0)).alias("other_team"),
        F.sum(F.when(_other_season(), n).otherwise(0)).alias("other_season"),
    )
    played = F.col("plays") > 0
    status = (
        F.when(F.col("scheduled").isNull(), "no game").when(played & F.col("has_result"), "ok")
        .when(played, "no result").when(F.col("has_result"), "no plays").otherwise("not played")
    )
    return per_game.select(
        "game_id", F.col("game_season").alias("season"), status.alias("status"), "plays",
        F.when(F.col("scheduled"), F.col("other_team")).alias("other_team_plays"),
        F.when(F.col("scheduled"), F.col("other_season")).alias("other_season_plays"),
    )


def build_contradicting_plays(plays: DataFrame, games: DataFrame) -> DataFrame:
    """The current plays, unchanged, that have no game or name another team or season than their game."""
    known = enrich_lookup(plays, _schedule(games), ["game_id"])
    return known.filter(F.col("has_result").isNull() | _other_team() | _other_season()).select(*plays.columns)


def reconcile_plays(plays: DataFrame, games: DataFrame, quarantine: str) -> DataFrame:
    """Write the plays that contradict the schedule to the new table ``quarantine``; return the report by game.

    Both logs are reduced to their current rows once and written, as the report and
    the quarantine read them.
    """
    spark = plays.sparkSession
    current_plays = write_parquet(build_current_plays(plays), fresh_path(spark, "reconciled_plays"))
    current_games = write_parquet(build_current_games(games), fresh_path(spark, "reconciled_games"))
    write_parquet(build_contradicting_plays(current_plays, current_games), quarantine)
    return build_reconciliation(current_plays, current_games)


# ---------------------------------------------------------------- ratings


RATINGS = "season int, team string, games long, mean_margin double, schedule_strength double, rating double"


def _season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of teams (team, opponent, n, margin), each pair in both directions.

    games * rating - sum of the opponents' ratings = summed margin, for every team.
    The shortest solution averages 0 in each group of linked teams.
    """
    own, teams = pd.factorize(pairs["team"], sort=True)
    other = teams.get_indexer(pairs["opponent"])
    games = np.bincount(own, pairs["n"])
    margin = np.bincount(own, pairs["margin"])
    system = np.diag(games)
    np.subtract.at(system, (own, other), pairs["n"])
    rating = np.linalg.lstsq(system, margin, rcond=None)[0]
    return pd.DataFrame({
        "season": pairs["season"].iloc[0], "team": teams, "games": games.astype(np.int64), "mean_margin": margin / games,
        "schedule_strength": rating - margin / games, "rating": rating,
    })


def build_schedule_ratings(games: DataFrame) -> DataFrame:
    """Every team's mean margin in a season's regular games plus the mean rating of the opponents it met.

    Games are summed by pair of teams before a season's equations are solved in one
    task, so that task holds the square of the season's teams, however many games.
    Games without both scores or with one team on both sides don't count.
    """
    played = games.filter(
        (F.col("game_type") == REGULAR_GAME_TYPE) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    )
    margin = F.col("home_score") - F.col("away_score")
    sides = contest_to_sides(
        played, ["season"],
        {"team": F.col("home_team"), "opponent": F.col("away_team"), "margin": margin},
        {"team": F.col("away_team"), "opponent": F.col("home_team"), "margin": -margin},
    )
    pairs = sides.groupBy("season", "team", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin"))
    return pairs.groupBy("season").applyInPandas(_season_ratings, RATINGS)


# ---------------------------------------------------------------- postseason odds


def build_matchup_odds(games: DataFrame) -> DataFrame:
    """Each postseason game with both teams' strength in the regular season, their chances, and whether the favourite won.

    A team without regular games that have a result has no strength; its games stay,
    without chances.
    """
    regular = build_game_sides(games.filter(F.col("game_type") == REGULAR_GAME_TYPE)).dropna(subset=["points_for", "points_against"])
    strength = regular.groupBy("season", "team").agg(pythagorean(F.sum("points_for"), F.sum("points_against")).alias("strength"))

    def of(side: str) -> DataFrame:
        return strength.select("season", F.col("team").alias(f"{side}_team"), F.col("strength").alias(f"strength_{side}"))

    pairings = games.filter(F.col("game_type").isin(*POSTSEASON_GAME_TYPES))
    rated = pairings.join(of("home"), ["season", "home_team"], "left").join(of("away"), ["season", "away_team"], "left")
    p_home = F.try_divide(F.col("strength_home"), F.col("strength_home") + F.col("strength_away"))
    lead, edge = F.col("home_score") - F.col("away_score"), F.col("strength_home") - F.col("strength_away")
    return rated.select(
        "game_id", "season", "game_type", "home_team", "away_team", "strength_home", "strength_away",
        p_home.alias("p_home"), (1 - p_home).alias("p_away"),
        F.when(lead > 0, F.col("home_team")).when(lead < 0, F.col("away_team")).alias("winner"),
        F.when((lead != 0) & (edge != 0), (lead > 0) == (edge > 0)).alias("favourite_won"),
    )


# ---------------------------------------------------------------- jobs


def play_game_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The play log checked against the schedule, game by game; contradicting plays go to a table of their own."""
    report = reconcile_plays(
        read_table(spark, folder, "plays"), read_table(spark, folder, "games"), fresh_path(spark, "play_quarantine")
    )
    return check_unique_key(write_parquet(report, fresh_path(spark, "reconciliation")), ["game_id"], "play_game_reconciliation")


def team_schedule_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return build_schedule_ratings(build_current_games(read_table(spark, folder, "games")))


def postseason_matchup_odds(spark: SparkSession, folder: str) -> DataFrame:
    return build_matchup_odds(build_current_games(read_table(spark, folder, "games")))
