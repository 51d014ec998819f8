"""Play-by-play log to team-season rates, percentile index and champion reports.

Data flow (the raw log is reduced once, then only small aggregates follow):

  plays --latest per play_id--> current plays --rule--> valid plays
        valid plays --measures summed by drive and passer--> play counts
  play counts --> offense, situational and defense rates, red-zone drives, top passer
  games --latest per game_id--> current games --two sides--> close-game record

Every aggregation over plays is a hash aggregate with map-side partial
aggregation, so a team holding a large share of all plays only adds rows to
the partial step, never to one task's buffer.  The team-season panel that
follows is bounded by teams x seasons, whatever the size of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.expressions import flag, is_one, safe_rate, top_names, weighted_sum
from scorecraft.operators.checks import check_unique_key
from scorecraft.operators.ranking import dense_rank_desc, percentile_rank, row_number_desc
from scorecraft.operators.relational import attach, latest_per_key
from scorecraft.operators.reshape import contest_to_sides, to_long
from scorecraft.operators.stats import approx_quantiles, exact_quantiles, median_abs_deviation
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet
from scorecraft.sources.tables import read_table

PLAY_COLUMNS = [
    "play_id", "game_id", "season", "drive", "posteam", "defteam", "play_type", "epa",
    "passer_player_id", "yardline_100", "down", "no_play", "qb_kneel", "qb_spike", "sack",
    "qb_hit", "interception", "fumble_lost", "touchdown", "first_down", "penalty",
    "penalty_yards", "description", "loaded_at",
]
VALID_PLAY_COLUMNS = [
    "play_id", "game_id", "season", "drive", "posteam", "defteam", "play_type", "epa",
    "passer_player_id", "yardline_100", "down", "sack", "qb_hit", "interception",
    "fumble_lost", "touchdown", "first_down", "penalty", "penalty_yards",
]
GAME_COLUMNS = [
    "game_id", "season", "game_type", "week", "gameday", "home_team", "away_team",
    "home_score", "away_score", "updated_at",
]
SCRIMMAGE_TYPES = ("pass", "run")
RED_ZONE_YARDS = 20
CLOSE_MARGIN = 8
FINAL_GAME_TYPE = "SB"

# The 14 team-season rates, in panel order.
RATES = [
    "epa_per_play_off", "success_rate_off", "turnover_rate_off", "redzone_td_pct_off",
    "def_epa_per_play", "pressure_rate_def", "takeaway_rate_def", "third_down_stop_rate_def",
    "third_down_conv_pct", "close_game_win_pct", "penalty_yards_per_game",
    "qb_epa_per_play", "qb_turnover_rate", "pressure_to_sack_rate",
]

# Index weights: (weight, rate, inverted) per pillar, then the pillar shares.
OFFENSE_WEIGHTS = [(0.40, "epa_per_play_off", False), (0.30, "success_rate_off", False),
                   (0.20, "turnover_rate_off", True), (0.10, "redzone_td_pct_off", False)]
DEFENSE_WEIGHTS = [(0.30, "pressure_rate_def", False), (0.30, "takeaway_rate_def", False),
                   (0.25, "def_epa_per_play", True), (0.15, "third_down_stop_rate_def", False)]
SITUATIONAL_WEIGHTS = [(0.40, "third_down_conv_pct", False), (0.30, "close_game_win_pct", False),
                       (0.30, "penalty_yards_per_game", True)]
QB_WEIGHTS = [(0.5294118, "qb_epa_per_play", False), (0.2941176, "qb_turnover_rate", True),
              (0.1764706, "pressure_to_sack_rate", True)]
PILLAR_SHARES = [(0.30, "offensive_score"), (0.30, "defensive_score"),
                 (0.20, "situational_score"), (0.20, "qb_score")]
PILLAR_NAMES = [("Offense", "offensive_score"), ("Defense", "defensive_score"),
                ("Situational", "situational_score"), ("QB", "qb_score")]


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


# ---------------------------------------------------------------- landing


def build_current_plays(plays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per play_id: the version with the latest loaded_at."""
    cols = list(columns or PLAY_COLUMNS)
    return latest_per_key(plays, ["play_id"], "loaded_at", [c for c in cols if c != "play_id"]).select(*cols)


def build_current_games(games: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per game_id: the version with the latest updated_at, scores as that version has them."""
    cols = list(columns or GAME_COLUMNS)
    return latest_per_key(games, ["game_id"], "updated_at", [c for c in cols if c != "game_id"]).select(*cols)


def valid_play_rule() -> Column:
    """Scrimmage plays the team metrics use.

    A null no_play drops the play; a null kneel or spike flag keeps it.
    """
    return (
        F.col("play_type").isin(*SCRIMMAGE_TYPES)
        & (F.col("no_play") == 0)
        & ~is_one("qb_kneel")
        & ~is_one("qb_spike")
        & F.col("epa").isNotNull()
        & F.col("posteam").isNotNull()
        & F.col("defteam").isNotNull()
    )


RULE_COLUMNS = ["play_id", "play_type", "no_play", "qb_kneel", "qb_spike", "epa", "posteam", "defteam"]


def build_valid_plays(plays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current plays kept by the scrimmage rule.

    ``columns`` limits the output (and so the columns read from the log) to
    what the caller uses; by default every column the team metrics need.
    """
    out_cols = list(columns or VALID_PLAY_COLUMNS)
    cols = sorted(set(out_cols) | set(RULE_COLUMNS) | {"loaded_at"}, key=PLAY_COLUMNS.index)
    current = build_current_plays(plays, [c for c in cols if c != "loaded_at"] + ["loaded_at"])
    return current.filter(valid_play_rule()).select(*out_cols)


# ---------------------------------------------------------------- team rates


def measure_plays(valid: DataFrame) -> DataFrame:
    """Each valid play as keys and numbers that can be summed at any grain.

    Every team rate is a ratio of such sums, so the builders below take these rows
    as well as ``build_play_counts``, their sums by drive and passer.
    """
    third, touchdown = F.col("down") == 3, is_one("touchdown")
    dropback = (F.col("play_type") == "pass") | is_one("sack")
    turnovers, pressure = _zero("interception") + _zero("fumble_lost"), is_one("sack") | is_one("qb_hit")
    return valid.select(
        *PLAY_COUNT_KEYS,
        F.lit(1).alias("plays"), F.col("epa"), flag(F.col("epa") > 0).alias("successes"), turnovers.alias("turnovers"),
        flag(third).alias("third_downs"), flag(third & (is_one("first_down") | touchdown)).alias("third_down_conversions"),
        _zero("penalty").alias("penalties"), _zero("penalty_yards").alias("penalty_yards"),
        flag(F.col("yardline_100") <= RED_ZONE_YARDS).alias("red_zone_plays"), flag(touchdown).alias("touchdowns"),
        flag(dropback).alias("dropbacks"), flag(pressure).alias("pressures"),
        F.when(dropback, F.col("epa")).otherwise(0.0).alias("dropback_epa"),
        F.when(dropback, turnovers).otherwise(0).alias("dropback_turnovers"),
        F.when(dropback, _zero("sack")).otherwise(0).alias("dropback_sacks"),
        flag(dropback & pressure).alias("dropback_pressures"),
    )


PLAY_COUNT_KEYS = ["season", "game_id", "drive", "posteam", "defteam", "passer_player_id"]


def build_play_counts(measured: DataFrame) -> DataFrame:
    """The measures summed by drive and passer: the one reduction of the play log that all team rates roll up."""
    return measured.groupBy(*PLAY_COUNT_KEYS).agg(
        *[F.sum(c).alias(c) for c in measured.columns if c not in PLAY_COUNT_KEYS]
    )


def _offense_counts(measured: DataFrame) -> DataFrame:
    """Offense and situational counts share one aggregation per (season, posteam)."""
    return measured.groupBy("season", F.col("posteam").alias("team")).agg(
        F.sum("plays").alias("offensive_plays"),
        F.sum("epa").alias("offensive_epa"),
        F.sum("successes").alias("successful_plays"),
        F.sum("turnovers").alias("offensive_turnovers"),
        F.sum("third_downs").alias("third_down_attempts"),
        F.sum("third_down_conversions").alias("third_down_conversions"),
        F.sum("penalties").alias("penalties"),
        F.sum("penalty_yards").alias("penalty_yards"),
    )


def _red_zone(measured: DataFrame) -> DataFrame:
    """Drives with a play inside the 20, and those that also scored a touchdown."""
    drives = measured.filter(F.col("drive").isNotNull()).groupBy(
        "season", "game_id", "drive", F.col("posteam").alias("team")
    ).agg((F.max("red_zone_plays") > 0).alias("trip"), (F.max("touchdowns") > 0).alias("td"))
    return drives.groupBy("season", "team").agg(
        F.count_if("trip").alias("red_zone_trips"), F.count_if(F.col("trip") & F.col("td")).alias("red_zone_td")
    )


def build_team_offense(measured: DataFrame) -> DataFrame:
    j = _offense_counts(measured).join(_red_zone(measured), ["season", "team"], "left")
    return j.select(
        "season", "team", "offensive_plays", "offensive_epa", "successful_plays", "offensive_turnovers",
        _zero("red_zone_trips").cast("bigint").alias("red_zone_trips"),
        _zero("red_zone_td").cast("bigint").alias("red_zone_td"),
        safe_rate("offensive_epa", "offensive_plays").alias("epa_per_play_off"),
        safe_rate("successful_plays", "offensive_plays").alias("success_rate_off"),
        safe_rate("offensive_turnovers", "offensive_plays").alias("turnover_rate_off"),
        safe_rate(_zero("red_zone_td"), _zero("red_zone_trips")).alias("redzone_td_pct_off"),
    )


def build_team_defense(measured: DataFrame) -> DataFrame:
    agg = measured.groupBy("season", F.col("defteam").alias("team")).agg(
        F.sum("plays").alias("defensive_plays"),
        F.sum("epa").alias("defensive_epa_allowed"),
        F.sum("dropbacks").alias("dropbacks_faced"),
        F.sum("pressures").alias("pressures"),
        F.sum("turnovers").alias("takeaways"),
        F.sum("third_downs").alias("third_down_plays"),
        F.sum(F.col("third_downs") - F.col("third_down_conversions")).alias("third_down_stops"),
    )
    return agg.select(
        "*",
        safe_rate("defensive_epa_allowed", "defensive_plays").alias("def_epa_per_play"),
        safe_rate("pressures", "dropbacks_faced").alias("pressure_rate_def"),
        safe_rate("takeaways", "defensive_plays").alias("takeaway_rate_def"),
        safe_rate("third_down_stops", "third_down_plays").alias("third_down_stop_rate_def"),
    )


def build_game_sides(current_games: DataFrame) -> DataFrame:
    """Two rows per game, one per team, with points for and against."""
    return contest_to_sides(
        current_games,
        ["game_id", "season", "game_type"],
        {"team": F.col("home_team"), "points_for": F.col("home_score"), "points_against": F.col("away_score")},
        {"team": F.col("away_team"), "points_for": F.col("away_score"), "points_against": F.col("home_score")},
    )


def build_close_games(current_games: DataFrame, margin: int = CLOSE_MARGIN) -> DataFrame:
    sides = build_game_sides(current_games).filter(
        F.col("points_for").isNotNull() & F.col("points_against").isNotNull()
    )
    close = F.abs(F.col("points_for") - F.col("points_against")) <= margin
    agg = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(close).alias("close_games"),
        F.count_if(close & (F.col("points_for") > F.col("points_against"))).alias("close_game_wins"),
    )
    return agg.withColumn("close_game_win_pct", safe_rate("close_game_wins", "close_games"))


def build_situational(measured: DataFrame, close_games: DataFrame) -> DataFrame:
    counts = _offense_counts(measured).select(
        "season", "team", "third_down_attempts", "third_down_conversions", "penalties", "penalty_yards"
    )
    j = counts.join(close_games, ["season", "team"], "left")
    return j.select(
        "season", "team", "third_down_attempts", "third_down_conversions", "penalties", "penalty_yards",
        safe_rate("third_down_conversions", "third_down_attempts").alias("third_down_conv_pct"),
        "games_played", "close_games", "close_game_wins", "close_game_win_pct",
        safe_rate("penalty_yards", "games_played").alias("penalty_yards_per_game"),
    )


def build_primary_passer(measured: DataFrame) -> DataFrame:
    """The passer with most dropbacks per season and offense, with their rates.

    Every passer is aggregated once; the top one per team-season is picked on
    that small table, so plays are never joined back.
    """
    passers = measured.filter((F.col("dropbacks") > 0) & F.col("passer_player_id").isNotNull())
    per = passers.groupBy("season", F.col("posteam").alias("team"), F.col("passer_player_id").alias("primary_qb_id")).agg(
        F.sum("dropbacks").alias("qb_dropbacks"),
        F.sum("dropback_epa").alias("qb_epa"),
        F.sum("dropback_turnovers").alias("qb_turnovers"),
        F.sum("dropback_sacks").alias("sacks_taken"),
        F.sum("dropback_pressures").alias("pressures_faced"),
    )
    top = per.withColumn(
        "_rn", row_number_desc(F.col("qb_dropbacks"), [F.col("primary_qb_id").asc()], ["season", "team"])
    ).filter(F.col("_rn") == 1)
    return top.select(
        "season", "team", "primary_qb_id", "qb_dropbacks", "qb_epa", "qb_turnovers", "sacks_taken",
        "pressures_faced",
        safe_rate("qb_epa", "qb_dropbacks").alias("qb_epa_per_play"),
        safe_rate("qb_turnovers", "qb_dropbacks").alias("qb_turnover_rate"),
        safe_rate("sacks_taken", "pressures_faced").alias("pressure_to_sack_rate"),
    )


PANEL_COLUMNS = ["season", "team", "offensive_plays", "defensive_plays", "games_played", "qb_dropbacks", *RATES]


def join_team_rates(measured: DataFrame, close_games: DataFrame) -> DataFrame:
    """Offense inner-joined to defense, then situational and passer parts left-joined."""
    keys = ["season", "team"]
    panel = (
        build_team_offense(measured).join(build_team_defense(measured), keys, "inner")
        .join(build_situational(measured, close_games).drop("penalties", "penalty_yards"), keys, "left")
        .join(build_primary_passer(measured), keys, "left")
    )
    return panel.select(*PANEL_COLUMNS)


def build_team_season_panel(plays: DataFrame, games: DataFrame) -> DataFrame:
    """The team rates of every season, from one reduction of the plays.

    The plays' sums by drive and passer are written once; what follows reads that
    small table, so the log is deduplicated and aggregated once however many rates
    use it.
    """
    counts = build_play_counts(measure_plays(build_valid_plays(plays)))
    stored = write_parquet(counts, fresh_path(plays.sparkSession, "play_counts"))
    return join_team_rates(stored, build_close_games(build_current_games(games)))


# ---------------------------------------------------------------- index


def _pillar(weights) -> Column:
    return weighted_sum([(w, (F.lit(1.0) - F.col(f"_p_{c}")) if inv else F.col(f"_p_{c}")) for w, c, inv in weights])


def build_team_season_index(panel: DataFrame) -> DataFrame:
    """Within-season percentiles of the 14 rates blended into four pillars and one index."""
    pct = panel.select("season", "team", *[percentile_rank(c, ["season"]).alias(f"_p_{c}") for c in RATES])
    scored = pct.select(
        "season", "team",
        _pillar(OFFENSE_WEIGHTS).alias("offensive_score"),
        _pillar(DEFENSE_WEIGHTS).alias("defensive_score"),
        _pillar(SITUATIONAL_WEIGHTS).alias("situational_score"),
        _pillar(QB_WEIGHTS).alias("qb_score"),
    )
    scored = scored.withColumn("sbwi", weighted_sum(PILLAR_SHARES))
    return scored.withColumn("season_rank", dense_rank_desc(F.round("sbwi", 10), ["season"]))


def build_season_champions(current_games: DataFrame) -> DataFrame:
    finals = current_games.filter(F.col("game_type") == FINAL_GAME_TYPE)
    winner = (
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
        .when(F.col("away_score") > F.col("home_score"), F.col("away_team"))
    )
    return finals.select("season", winner.alias("champion")).filter(F.col("champion").isNotNull()).distinct()


def build_champion_profiles(index: DataFrame, champions: DataFrame) -> DataFrame:
    j = index.join(
        champions.withColumnRenamed("champion", "team"), ["season", "team"], "inner"
    )
    return j.select("season", "team", "sbwi", "offensive_score", "defensive_score", "situational_score",
                    "qb_score", "season_rank")


def build_champion_vs_average(profiles: DataFrame) -> DataFrame:
    j = attach(profiles, profiles.agg(F.avg("sbwi").alias("avg_sbwi")))
    diff = F.col("sbwi") - F.col("avg_sbwi")
    return j.select(
        "season", "team", "sbwi", "avg_sbwi", diff.alias("sbwi_minus_avg"),
        F.when(F.col("sbwi").isNull(), F.lit(None).cast("string"))
        .when(F.col("sbwi") >= F.col("avg_sbwi"), F.lit("Above avg"))
        .otherwise(F.lit("Below avg")).alias("above_avg"),
    )


def build_top_champion_decomposition(profiles: DataFrame, panel: DataFrame, k: int = 5) -> DataFrame:
    means = profiles.agg(
        F.avg("sbwi").alias("_m_sbwi"), F.avg("offensive_score").alias("_m_off"),
        F.avg("defensive_score").alias("_m_def"), F.avg("situational_score").alias("_m_sit"),
        F.avg("qb_score").alias("_m_qb"),
    )
    order = [F.col("sbwi").desc_nulls_last(), F.col("season").asc(), F.col("team").asc()]
    top = profiles.orderBy(*order).limit(k)
    top = attach(top, means)
    top = top.join(panel.select("season", "team", *RATES), ["season", "team"], "left")
    top = top.withColumn("rank_in_top", row_number_desc(F.col("sbwi"), [F.col("season"), F.col("team")]))
    return top.select(
        "rank_in_top", "season", "team", "sbwi",
        (F.col("sbwi") - F.col("_m_sbwi")).alias("sbwi_vs_champ_avg"),
        (F.col("offensive_score") - F.col("_m_off")).alias("off_vs_champ_avg"),
        (F.col("defensive_score") - F.col("_m_def")).alias("def_vs_champ_avg"),
        (F.col("situational_score") - F.col("_m_sit")).alias("sit_vs_champ_avg"),
        (F.col("qb_score") - F.col("_m_qb")).alias("qb_vs_champ_avg"),
        *RATES,
    )


def build_top_pillars(index: DataFrame) -> DataFrame:
    return index.select("season", "team", top_names(PILLAR_NAMES, 2).alias("top_pillars"))


def build_champion_best_pillars(profiles: DataFrame) -> DataFrame:
    """The two strongest pillars of each season's champion, named as in the
    top-pillar report, beside its index and season rank: what kind of team
    wins the final."""
    return profiles.select(
        "season", "team", top_names(PILLAR_NAMES, 2).alias("top_pillars"), "sbwi", "season_rank",
    )


def build_champion_lookalikes(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every team-season with the champion of an earlier season whose four pillars lie closest, and the place that
    closeness has in its season.

    The champions, one or two for each season played, are put beside every row as
    one list.  Distances that are equal in ten decimals go to the latest season,
    then to the first team by name.  Without all four pillars or an earlier champion
    the row has nulls.
    """
    pillars = [c for _, c in PILLAR_NAMES]
    champions = profiles.dropna(subset=pillars).agg(F.collect_list(F.struct("season", "team", *pillars)).alias("champions"))

    def compared(champion: Column) -> Column:
        distance = F.sqrt(sum((F.pow(F.col(c) - champion[c], F.lit(2)) for c in pillars), F.lit(0.0)))
        return F.struct(
            F.round(distance, 10).alias("rounded"), (-champion["season"]).alias("age"), champion["team"].alias("team"),
            distance.alias("distance"),
        )

    earlier = F.filter("champions", lambda c: c["season"] < F.col("season"))
    nearest = F.array_min(F.filter(F.transform(earlier, compared), lambda c: c["distance"].isNotNull()))
    found = attach(index.select("season", "team", *pillars), champions).select("season", "team", nearest.alias("near"))
    return found.select(
        "season", "team", (-F.col("near.age")).alias("champion_season"), F.col("near.team").alias("champion"),
        F.col("near.distance").alias("distance"),
        dense_rank_desc(-F.col("near.rounded"), ["season"]).alias("closeness_rank"),
    )


TREND_SCORES = ["sbwi", "offensive_score", "defensive_score", "situational_score", "qb_score"]


def build_index_trend(index: DataFrame) -> DataFrame:
    """Each team's index, pillars and season rank by season, with the change
    from the team's previous season.  A change needs the season right before:
    after a gap, or in a team's first season, it is null.

    The window is partitioned by team and holds one row per season of that
    team, so no group grows with the play log.
    """
    w = Window.partitionBy("team").orderBy("season")
    follows = F.lag("season").over(w) == F.col("season") - 1
    changes = [
        F.when(follows, F.col(c) - F.lag(c).over(w)).alias(f"{c}_change") for c in [*TREND_SCORES, "season_rank"]
    ]
    return index.select("team", "season", *TREND_SCORES, "season_rank", *changes)


def build_pillars_long(index: DataFrame) -> DataFrame:
    long = to_long(index, ["season", "team"], [*PILLAR_NAMES, ("Index", F.col("sbwi"))], "pillar", "score")
    return long.select(
        "season", "team", F.concat_ws(" ", F.col("team"), F.col("season").cast("string")).alias("label"),
        "pillar", "score",
    )


def build_percentile_ranks_long(panel: DataFrame) -> DataFrame:
    """The 14 rates in long form with their within-season percentile.

    One window partitioned by (season, metric) replaces 14 separate sorts.
    """
    long = to_long(panel, ["season", "team"], RATES)
    pct = percentile_rank("value", ["season", "metric"])
    return long.select("season", "team", "metric", "value", pct.alias("percentile")).withColumn(
        "inverted", F.lit(1.0) - F.col("percentile")
    )


def build_rate_summary(panel: DataFrame) -> DataFrame:
    long = to_long(panel, ["season"], RATES)
    return long.groupBy("season", "metric").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"),
    )


def build_pillar_balance(index: DataFrame) -> DataFrame:
    from scorecraft.functions.expressions import row_count_present, row_mean

    cols = [c for _, c in PILLAR_NAMES]
    return index.select("season", "team", row_mean(cols).alias("balance"),
                        row_count_present(cols).cast("int").alias("pillars_present"))


def build_play_type_counts(plays: DataFrame) -> DataFrame:
    current = build_current_plays(plays, ["play_id", "season", "play_type", "loaded_at"])
    return current.groupBy("season", "play_type").agg(F.count(F.lit(1)).alias("n"))


def build_load_audit(plays: DataFrame) -> DataFrame:
    """Per season: raw rows, exact repeats, corrected plays, current, valid and null counts.

    The log is shuffled once by play_id; both the per-version and the per-play
    aggregation run on that partitioning without another exchange.
    """
    cols = ["season", "play_type", "no_play", "qb_kneel", "qb_spike", "epa", "posteam", "defteam"]
    by_play = plays.select("play_id", "loaded_at", *cols).repartition("play_id")
    versions = by_play.groupBy("play_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*cols)).alias("row")
    )
    per_play = versions.groupBy("play_id").agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("row", "loaded_at").alias("cur"),
    )
    cur = per_play.select("raw", "versions", "cur.*")
    return cur.groupBy("season").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.sum(F.col("raw") - F.col("versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("corrected_plays"),
        F.count(F.lit(1)).alias("current_plays"),
        F.count_if(valid_play_rule()).alias("valid_plays"),
        F.count_if(F.col("play_type").isNull()).alias("null_type_plays"),
        F.count_if(F.col("epa").isNull()).alias("null_epa_plays"),
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Plays and games; a file that lacks a column the panel reads stops the job."""
    plays = read_table(spark, folder, "plays", needed=[*VALID_PLAY_COLUMNS, *RULE_COLUMNS, "loaded_at"])
    return plays, read_table(spark, folder, "games", needed=GAME_COLUMNS)


def plays_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current play table, written and checked for a unique play_id."""
    cur = build_current_plays(read_table(spark, folder, "plays"))
    out = write_parquet(cur, fresh_path(spark, "plays_current"))
    return check_unique_key(out, ["play_id"], "plays_current")


def games_current(spark: SparkSession, folder: str) -> DataFrame:
    cur = build_current_games(read_table(spark, folder, "games"))
    out = write_parquet(cur, fresh_path(spark, "games_current"))
    return check_unique_key(out, ["game_id"], "games_current")


def plays_valid(spark: SparkSession, folder: str) -> DataFrame:
    return build_valid_plays(read_table(spark, folder, "plays"))


def team_offense_rates(spark: SparkSession, folder: str) -> DataFrame:
    return build_team_offense(measure_plays(build_valid_plays(read_table(spark, folder, "plays"))))


def team_defense_rates(spark: SparkSession, folder: str) -> DataFrame:
    return build_team_defense(measure_plays(build_valid_plays(read_table(spark, folder, "plays"))))


def team_close_games(spark: SparkSession, folder: str) -> DataFrame:
    return build_close_games(build_current_games(read_table(spark, folder, "games")))


def team_situational_rates(spark: SparkSession, folder: str) -> DataFrame:
    plays, games = _inputs(spark, folder)
    return build_situational(measure_plays(build_valid_plays(plays)), build_close_games(build_current_games(games)))


def primary_passer_rates(spark: SparkSession, folder: str) -> DataFrame:
    return build_primary_passer(measure_plays(build_valid_plays(read_table(spark, folder, "plays"))))


def team_season_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The whole event-log job: written panel, one row per season and team."""
    panel = build_team_season_panel(*_inputs(spark, folder))
    out = write_parquet(panel, fresh_path(spark, "team_season_panel"))
    return check_unique_key(out, ["season", "team"], "team_season_panel")


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return build_team_season_panel(*_inputs(spark, folder))


def team_season_index(spark: SparkSession, folder: str) -> DataFrame:
    return build_team_season_index(_panel(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    return build_season_champions(build_current_games(read_table(spark, folder, "games")))


def _profiles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    plays, games = _inputs(spark, folder)
    panel = build_team_season_panel(plays, games)
    index = build_team_season_index(panel)
    champs = build_season_champions(build_current_games(games))
    return build_champion_profiles(index, champs), panel


def champion_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """The index is written once, as both the team-seasons and the champions come from it."""
    plays, games = _inputs(spark, folder)
    index = write_parquet(build_team_season_index(build_team_season_panel(plays, games)), fresh_path(spark, "team_index"))
    champions = build_season_champions(build_current_games(games))
    return build_champion_lookalikes(index, build_champion_profiles(index, champions))


def champion_index_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder)[0]


def champion_vs_average(spark: SparkSession, folder: str) -> DataFrame:
    return build_champion_vs_average(_profiles(spark, folder)[0])


def top_champion_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    profiles, panel = _profiles(spark, folder)
    return build_top_champion_decomposition(profiles, panel)


def champion_best_pillars(spark: SparkSession, folder: str) -> DataFrame:
    return build_champion_best_pillars(_profiles(spark, folder)[0])


def team_index_trend(spark: SparkSession, folder: str) -> DataFrame:
    return build_index_trend(team_season_index(spark, folder))


def team_top_pillars(spark: SparkSession, folder: str) -> DataFrame:
    return build_top_pillars(team_season_index(spark, folder))


def team_pillars_long(spark: SparkSession, folder: str) -> DataFrame:
    return build_pillars_long(team_season_index(spark, folder))


def season_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return build_percentile_ranks_long(_panel(spark, folder))


def season_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return build_rate_summary(_panel(spark, folder))


def team_pillar_balance(spark: SparkSession, folder: str) -> DataFrame:
    return build_pillar_balance(team_season_index(spark, folder))


def play_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return build_play_type_counts(read_table(spark, folder, "plays"))


def season_epa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    valid = build_valid_plays(read_table(spark, folder, "plays"), ["season", "epa"])
    return exact_quantiles(valid, "epa", {"q25": 0.25, "median": 0.5, "q75": 0.75}, ["season"])


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def season_epa_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles from a mergeable sketch: rank error at most n / 10000 per season."""
    valid = build_valid_plays(read_table(spark, folder, "plays"), ["season", "epa"])
    return approx_quantiles(valid, "epa", DECILES, ["season"], accuracy=10000)


def team_epa_spread(spark: SparkSession, folder: str) -> DataFrame:
    valid = build_valid_plays(read_table(spark, folder, "plays"), ["season", "posteam", "epa"])
    valid = valid.withColumnRenamed("posteam", "team")
    out = median_abs_deviation(valid, "epa", ["season", "team"])
    return out.select("season", "team", "n", F.col("median").alias("median_epa"), F.col("mad").alias("mad_epa"))


def plays_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    audit = build_load_audit(read_table(spark, folder, "plays"))
    return write_parquet(audit, fresh_path(spark, "plays_load_audit"))
