"""Declared schemas of the landed tables and a reader that applies them.

Every job reads its inputs through ``read_table`` so types never depend on
inference, and so Catalyst sees a plain Parquet scan it can prune and filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorecraft.operators.checks import DataCheckError

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYS = _struct(
    ("play_id", _L), ("game_id", _S), ("season", _I), ("drive", _I), ("posteam", _S),
    ("defteam", _S), ("play_type", _S), ("epa", _D), ("passer_player_id", _S),
    ("yardline_100", _I), ("down", _I), ("no_play", _I), ("qb_kneel", _I), ("qb_spike", _I),
    ("sack", _I), ("qb_hit", _I), ("interception", _I), ("fumble_lost", _I),
    ("touchdown", _I), ("first_down", _I), ("penalty", _I), ("penalty_yards", _I),
    ("description", _S), ("loaded_at", _TS),
)

GAMES = _struct(
    ("game_id", _S), ("season", _I), ("game_type", _S), ("week", _I), ("gameday", _DATE),
    ("home_team", _S), ("away_team", _S), ("home_score", _I), ("away_score", _I),
    ("updated_at", _TS),
)

MATCH_RESULTS = _struct(
    ("match_id", _L), ("match_date", _DATE), ("home_team", _S), ("away_team", _S),
    ("xg_home", _D), ("xg_away", _D), ("score", _S),
)

FIXTURES = _struct(("fixture_id", _L), ("home", _S), ("away", _S), ("xg_home", _D), ("xg_away", _D))

PROSPECTS = _struct(
    ("prospect_id", _L), ("nationality", _S), ("name", _S), ("position", _S), ("team", _S),
    ("league", _S), ("nhle_score", _D), ("gp", _I), ("g", _S), ("a", _S), ("pts", _S),
    ("pim", _S), ("gpg", _D), ("apg", _D), ("ppg", _D), ("adj_ppg", _D), ("pimpg", _D),
    ("dob", _S), ("height", _S), ("weight", _I), ("shoots", _S),
)

SKATERS = _struct(
    ("player_id", _L), ("player", _S), ("country", _S), ("position", _S), ("gp", _I),
    ("g", _I), ("a", _I), ("pts", _I), ("sog", _I), ("hits", _I), ("blocked_shots", _I),
    ("plus_minus", _I), ("pim", _I), ("ppg", _D), ("gpg", _D), ("apg", _D), ("sht_pct", _D),
    ("net_puck_diff", _D), ("possession", _D),
)

# Team-season statistics in source order: the key columns, then the 52 metrics.
TEAM_SEASON_METRICS = [
    ("AVG_AGE", _D), ("GP", _I), ("W", _I), ("L", _I), ("OL", _I), ("PTS", _I),
    ("PTS_PCT", _D), ("GF", _I), ("GA", _I), ("SOW", _I), ("SOL", _I), ("SRS", _D),
    ("SOS", _D), ("GFPG", _D), ("GAPG", _D), ("PP", _I), ("PPO", _I), ("PP_PCT", _D),
    ("PPA", _I), ("PPOA", _I), ("PK_PCT", _D), ("SH", _I), ("SHA", _I), ("PIMPG", _D),
    ("OPIMPG", _D), ("S", _I), ("S_PCT", _D), ("SA", _I), ("SV_PCT", _D), ("SO", _I),
    ("PDO", _D), ("CF", _I), ("CA", _I), ("CF_PCT", _D), ("FF", _I), ("FA", _I),
    ("FF_PCT", _D), ("XGF", _D), ("XGA", _D), ("AGF", _I), ("AGA", _I), ("AX_DIFF", _I),
    ("SCF", _I), ("SCA", _I), ("SCF_PCT", _D), ("HDF", _I), ("HDA", _I), ("HDF_PCT", _D),
    ("HDGF", _I), ("HDC_PCT", _D), ("HDGA", _I), ("HDCO_PCT", _D),
]
TEAM_SEASONS = _struct(("SEASON", _S), ("RANK", _I), ("TEAM", _S), ("PLAYOFF", _I), *TEAM_SEASON_METRICS)

LEAGUE_PAGES = _struct(
    ("page_id", _L), ("season", _S), ("url", _S), ("fetched_at", _TS), ("http_status", _I),
    ("html", _S),
)

AUDIENCE_REPLIES = _struct(
    ("reply_id", _L), ("requested_name", _S), ("snapshot_date", _S), ("search_json", _S),
    ("tracks_json", _S), ("fetched_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "plays": PLAYS,
    "games": GAMES,
    "match_results": MATCH_RESULTS,
    "fixtures": FIXTURES,
    "prospects": PROSPECTS,
    "skaters": SKATERS,
    "team_seasons": TEAM_SEASONS,
    "league_pages": LEAGUE_PAGES,
    "audience_replies": AUDIENCE_REPLIES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, needed: Sequence[str] = ()) -> DataFrame:
    """Parquet table ``name`` under ``folder``, read with its declared schema.

    The declared schema would fill a column that the files lack with nulls, so the
    ``needed`` ones are looked up in the files' own schema first.
    """
    path = table_path(folder, name)
    if needed:
        absent = set(needed).difference(spark.read.parquet(path).columns)
        if absent:
            raise DataCheckError(f"the files of table {name} lack {', '.join(sorted(absent))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
