"""Team form through a season: what was known before each game, and weekly rankings.

Plays are reduced to one row per game and pair of teams first; every later step
works on schedule-sized tables, whose windows hold one team's games of a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.expressions import logistic, safe_rate
from scorecraft.operators.checks import check_unique_key
from scorecraft.operators.models import fit_logistic_by_group
from scorecraft.operators.ranking import dense_rank_desc
from scorecraft.operators.reshape import contest_to_sides
from scorecraft.plans.football import build_current_games, build_valid_plays
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet
from scorecraft.sources.tables import read_table


def build_game_epa(valid: DataFrame) -> DataFrame:
    """Per game and team: plays and summed expected points with the ball (off) and against it (def)."""
    pairs = valid.groupBy("game_id", "posteam", "defteam").agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("epa"))
    none = F.lit(0)
    sides = contest_to_sides(
        pairs, ["game_id"],
        {"team": F.col("posteam"), "off_n": F.col("n"), "off_epa": F.col("epa"), "def_n": none.cast("long"),
         "def_epa": none.cast("double")},
        {"team": F.col("defteam"), "off_n": none.cast("long"), "off_epa": none.cast("double"), "def_n": F.col("n"),
         "def_epa": F.col("epa")},
    )
    return sides.groupBy("game_id", "team").agg(*[F.sum(c).alias(c) for c in ("off_n", "off_epa", "def_n", "def_epa")])


def build_form_before_games(games: DataFrame, valid: DataFrame) -> DataFrame:
    """Two rows per current game: each team's record and expected points in its earlier games of the season.

    Earlier means an earlier ``gameday``: games of the same day know nothing of
    each other, so a row never depends on its own game.  A team without such games
    has 0 ``prior_games`` and null means.
    """
    sides = contest_to_sides(
        games, ["game_id", "season", "gameday"],
        {"venue": F.lit("HOME"), "team": F.col("home_team"), "opponent": F.col("away_team"),
         "margin": F.col("home_score") - F.col("away_score")},
        {"venue": F.lit("AWAY"), "team": F.col("away_team"), "opponent": F.col("home_team"),
         "margin": F.col("away_score") - F.col("home_score")},
    )
    known = sides.join(build_game_epa(valid), ["game_id", "team"], "left")
    earlier = (
        Window.partitionBy("season", "team").orderBy(F.unix_date("gameday"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # A game listed with one team on both sides counts once.
    counted = (F.col("venue") == "HOME") | (F.col("team") != F.col("opponent"))

    def over_earlier(total, column):
        return total(F.when(counted, column)).over(earlier)

    won = F.when(F.col("margin").isNotNull(), (F.col("margin") > 0).cast("double"))
    return known.select(
        "game_id", "venue", "season", "gameday", "team", "opponent",
        over_earlier(F.count, F.lit(1)).alias("prior_games"),
        safe_rate(over_earlier(F.sum, F.col("off_epa")), over_earlier(F.sum, F.col("off_n"))).alias("prior_epa_off"),
        safe_rate(over_earlier(F.sum, F.col("def_epa")), over_earlier(F.sum, F.col("def_n"))).alias("prior_epa_def"),
        over_earlier(F.avg, won).alias("prior_win_pct"),
        over_earlier(F.avg, F.col("margin")).alias("prior_margin"),
    )


def build_game_forecast(games: DataFrame, form: DataFrame) -> DataFrame:
    """The home team's chance in every game, from a model of its season that knows earlier seasons only.

    The model is a logistic regression of home wins on the difference of both
    teams' form (expected points per play with the ball minus against it).
    """
    edge = F.col("prior_epa_off") - F.col("prior_epa_def")
    diff = form.groupBy("game_id").agg(
        (F.max(F.when(F.col("venue") == "HOME", edge)) - F.max(F.when(F.col("venue") == "AWAY", edge))).alias("form_diff")
    )
    rows = games.select("game_id", "season", "home_team", "away_team",
                        (F.col("home_score") > F.col("away_score")).alias("home_won")).join(diff, "game_id")
    rows = write_parquet(rows, fresh_path(games.sparkSession, "game_forms"))
    seasons = [r["season"] for r in rows.select("season").distinct().collect()]
    later = F.filter(F.array(*map(F.lit, seasons)), lambda s: s > F.col("season"))
    played = rows.select(F.col("home_won").cast("int").alias("won"), "form_diff", later.alias("later")).dropna()
    training = played.select("won", "form_diff", F.explode("later").alias("model"))
    models = fit_logistic_by_group(training, "model", "won", "form_diff")
    return rows.join(F.broadcast(models), F.col("season") == F.col("model"), "left").select(
        "game_id", "season", "home_team", "away_team", "form_diff", F.coalesce("n", F.lit(0)).alias("n_train"),
        logistic(F.col("intercept") + F.col("slope") * F.col("form_diff")).alias("p_home"), "home_won",
    )


def build_weekly_rankings(games: DataFrame, valid: DataFrame) -> DataFrame:
    """Every team's net expected points per play after each week of a season, its rank, and its rise since the week
    before.  A team appears from its first play on, also in weeks in which it rests."""
    dated = build_game_epa(valid).join(games.select("game_id", "season", "week"), "game_id")
    totals = ["games", "off_n", "off_epa", "def_n", "def_epa"]
    weekly = dated.groupBy("season", "week", "team").agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for c in totals[1:]]
    )
    first = weekly.groupBy("season", "team").agg(F.min("week").alias("first_week"))
    weeks = weekly.select("season", "week").distinct()
    every = first.join(weeks, "season").filter(F.col("week") >= F.col("first_week")).drop("first_week")
    so_far = Window.partitionBy("season", "team").orderBy("week")
    running = every.join(weekly, ["season", "week", "team"], "left").select(
        "season", "week", "team", *[F.sum(c).over(so_far).alias(c) for c in totals]
    )
    rated = running.select(
        "season", "week", "team", "games",
        safe_rate("off_epa", "off_n").alias("epa_off"), safe_rate("def_epa", "def_n").alias("epa_def"),
    ).withColumn("net_epa", F.col("epa_off") - F.col("epa_def"))
    ranked = rated.withColumn("power_rank", dense_rank_desc(F.round("net_epa", 10), ["season", "week"]))
    return ranked.withColumn("rank_change", F.lag("power_rank").over(so_far) - F.col("power_rank"))


# ---------------------------------------------------------------- jobs


def _games_and_plays(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    valid = build_valid_plays(read_table(spark, folder, "plays"), ["game_id", "posteam", "defteam", "epa"])
    return build_current_games(read_table(spark, folder, "games")), valid


def team_form_before_game(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's season form going into every game."""
    return build_form_before_games(*_games_and_plays(spark, folder))


def game_win_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every game from both teams' form, written and checked for one row per game."""
    games, valid = _games_and_plays(spark, folder)
    forecast = build_game_forecast(games, build_form_before_games(games, valid))
    out = write_parquet(forecast, fresh_path(spark, "game_win_forecast"))
    return check_unique_key(out, ["game_id"], "game_win_forecast")


def weekly_power_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The written table of weekly rankings."""
    return write_parquet(build_weekly_rankings(*_games_and_plays(spark, folder)), fresh_path(spark, "power_rankings"))
