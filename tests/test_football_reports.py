"""Play-by-play reports against their reference SQL on the sf0.01 tables."""

import pytest

from scorecraft.plans import football
from scorecraft.plans import football_sql as sql
from scorecraft.streaming import jobs as streaming_jobs
from tests.conftest import assert_same_rows

CASES = [
    (football.plays_current, sql.CURRENT_PLAYS_SQL),
    (football.games_current, sql.CURRENT_GAMES_SQL),
    (football.plays_valid, sql.VALID_PLAYS_SQL),
    (football.team_offense_rates, sql.TEAM_OFFENSE_SQL),
    (football.team_defense_rates, sql.TEAM_DEFENSE_SQL),
    (football.team_close_games, sql.CLOSE_GAMES_SQL),
    (football.team_situational_rates, sql.SITUATIONAL_SQL),
    (football.primary_passer_rates, sql.PRIMARY_PASSER_SQL),
    (football.team_season_panel, sql.TEAM_SEASON_PANEL_SQL),
    (football.team_season_index, sql.TEAM_SEASON_INDEX_SQL),
    (football.season_champions, sql.SEASON_CHAMPIONS_SQL),
    (football.champion_index_profiles, sql.CHAMPION_PROFILES_SQL),
    (football.champion_vs_average, sql.CHAMPION_VS_AVERAGE_SQL),
    (football.top_champion_decomposition, sql.TOP_CHAMPION_DECOMPOSITION_SQL),
    (football.season_percentile_ranks, sql.PERCENTILE_RANKS_SQL),
    (football.season_rate_summary, sql.RATE_SUMMARY_SQL),
    (football.team_pillar_balance, sql.PILLAR_BALANCE_SQL),
    (football.play_type_counts, sql.PLAY_TYPE_COUNTS_SQL),
    (football.season_epa_quantiles, sql.SEASON_EPA_QUANTILES_SQL),
    (football.team_epa_spread, sql.TEAM_EPA_SPREAD_SQL),
    (football.plays_load_audit, sql.LOAD_AUDIT_SQL),
    (streaming_jobs.plays_stream_upsert, sql.PLAYS_UPSERT_SQL),
    (streaming_jobs.games_stream_upsert, sql.GAMES_UPSERT_SQL),
    (streaming_jobs.team_season_panel_stream, sql.PANEL_STREAM_SQL),
    (streaming_jobs.team_season_panel_rebuild_seasons, sql.PANEL_STREAM_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, small_dir, duck, job, reference):
    assert_same_rows(job(spark, small_dir), reference, duck)


def test_panel_reads_the_play_log_once(spark, tiny_dir):
    plays, games = football._inputs(spark, tiny_dir)
    files = football.build_team_season_panel(plays, games).inputFiles()
    assert not any("plays.parquet" in f for f in files) and any("play_counts" in f for f in files)
