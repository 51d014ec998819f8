"""Reference SQL (DuckDB dialect) for the play-by-play reports, over views
named ``plays`` and ``games``.  Tests run these next to the Spark jobs and
compare the results row by row."""

_CURRENT_PLAYS = """
current_plays AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY loaded_at DESC) = 1
)"""

_CURRENT_GAMES = """
current_games AS (
    SELECT * FROM games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
)"""

_VALID_PLAYS = _CURRENT_PLAYS + """,
valid_plays AS (
    SELECT play_id, game_id, season, drive, posteam, defteam, play_type, epa, passer_player_id,
           yardline_100, down, sack, qb_hit, interception, fumble_lost, touchdown, first_down,
           penalty, penalty_yards
    FROM current_plays
    WHERE play_type IN ('pass', 'run') AND no_play = 0
      AND coalesce(qb_kneel, 0) <> 1 AND coalesce(qb_spike, 0) <> 1
      AND epa IS NOT NULL AND posteam IS NOT NULL AND defteam IS NOT NULL
)"""

_OFFENSE = """
offense AS (
    SELECT o.season, o.team, o.offensive_plays, o.offensive_epa, o.successful_plays, o.offensive_turnovers,
           coalesce(r.red_zone_trips, 0) AS red_zone_trips, coalesce(r.red_zone_td, 0) AS red_zone_td,
           o.offensive_epa / o.offensive_plays AS epa_per_play_off,
           o.successful_plays / o.offensive_plays AS success_rate_off,
           o.offensive_turnovers / o.offensive_plays AS turnover_rate_off,
           CASE WHEN coalesce(r.red_zone_trips, 0) > 0 THEN r.red_zone_td / r.red_zone_trips END AS redzone_td_pct_off
    FROM (
        SELECT season, posteam AS team, count(*) AS offensive_plays, sum(epa) AS offensive_epa,
               count(*) FILTER (WHERE epa > 0) AS successful_plays,
               sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS offensive_turnovers
        FROM valid_plays GROUP BY 1, 2
    ) o
    LEFT JOIN (
        SELECT season, team, sum(trip) AS red_zone_trips, sum(trip * td) AS red_zone_td
        FROM (
            SELECT season, game_id, drive, posteam AS team,
                   max(CASE WHEN yardline_100 <= 20 THEN 1 ELSE 0 END) AS trip,
                   max(CASE WHEN touchdown = 1 THEN 1 ELSE 0 END) AS td
            FROM valid_plays WHERE drive IS NOT NULL GROUP BY 1, 2, 3, 4
        ) GROUP BY 1, 2
    ) r USING (season, team)
)"""

_DEFENSE = """
defense AS (
    SELECT *, defensive_epa_allowed / defensive_plays AS def_epa_per_play,
           CASE WHEN dropbacks_faced > 0 THEN pressures / dropbacks_faced END AS pressure_rate_def,
           takeaways / defensive_plays AS takeaway_rate_def,
           CASE WHEN third_down_plays > 0 THEN third_down_stops / third_down_plays END AS third_down_stop_rate_def
    FROM (
        SELECT season, defteam AS team, count(*) AS defensive_plays, sum(epa) AS defensive_epa_allowed,
               count(*) FILTER (WHERE play_type = 'pass' OR sack = 1) AS dropbacks_faced,
               count(*) FILTER (WHERE sack = 1 OR qb_hit = 1) AS pressures,
               sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS takeaways,
               count(*) FILTER (WHERE down = 3) AS third_down_plays,
               count(*) FILTER (WHERE down = 3 AND coalesce(first_down, 0) <> 1 AND coalesce(touchdown, 0) <> 1)
                   AS third_down_stops
        FROM valid_plays GROUP BY 1, 2
    )
)"""

_CLOSE_GAMES = _CURRENT_GAMES + """,
close_games AS (
    SELECT season, team, count(*) AS games_played,
           count(*) FILTER (WHERE abs(pf - pa) <= 8) AS close_games,
           count(*) FILTER (WHERE abs(pf - pa) <= 8 AND pf > pa) AS close_game_wins,
           CASE WHEN count(*) FILTER (WHERE abs(pf - pa) <= 8) > 0
                THEN (count(*) FILTER (WHERE abs(pf - pa) <= 8 AND pf > pa))
                     / (count(*) FILTER (WHERE abs(pf - pa) <= 8)) END AS close_game_win_pct
    FROM (
        SELECT season, home_team AS team, home_score AS pf, away_score AS pa FROM current_games
        UNION ALL
        SELECT season, away_team AS team, away_score AS pf, home_score AS pa FROM current_games
    )
    WHERE pf IS NOT NULL AND pa IS NOT NULL
    GROUP BY 1, 2
)"""

_SITUATIONAL = """
situational AS (
    SELECT s.*, CASE WHEN third_down_attempts > 0 THEN third_down_conversions / third_down_attempts END
               AS third_down_conv_pct,
           c.games_played, c.close_games, c.close_game_wins, c.close_game_win_pct,
           CASE WHEN c.games_played > 0 THEN s.penalty_yards / c.games_played END AS penalty_yards_per_game
    FROM (
        SELECT season, posteam AS team,
               count(*) FILTER (WHERE down = 3) AS third_down_attempts,
               count(*) FILTER (WHERE down = 3 AND (first_down = 1 OR touchdown = 1)) AS third_down_conversions,
               sum(coalesce(penalty, 0)) AS penalties, sum(coalesce(penalty_yards, 0)) AS penalty_yards
        FROM valid_plays GROUP BY 1, 2
    ) s LEFT JOIN close_games c USING (season, team)
)"""

_PASSER = """
passer AS (
    SELECT season, team, primary_qb_id, qb_dropbacks, qb_epa, qb_turnovers, sacks_taken, pressures_faced,
           qb_epa / qb_dropbacks AS qb_epa_per_play, qb_turnovers / qb_dropbacks AS qb_turnover_rate,
           CASE WHEN pressures_faced > 0 THEN sacks_taken / pressures_faced END AS pressure_to_sack_rate
    FROM (
        SELECT season, posteam AS team, passer_player_id AS primary_qb_id, count(*) AS qb_dropbacks,
               sum(epa) AS qb_epa, sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS qb_turnovers,
               sum(coalesce(sack, 0)) AS sacks_taken,
               count(*) FILTER (WHERE sack = 1 OR qb_hit = 1) AS pressures_faced
        FROM valid_plays
        WHERE (play_type = 'pass' OR sack = 1) AND passer_player_id IS NOT NULL
        GROUP BY 1, 2, 3
    )
    QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY qb_dropbacks DESC, primary_qb_id) = 1
)"""

_PANEL = (
    _VALID_PLAYS + "," + _OFFENSE + "," + _DEFENSE + "," + _CLOSE_GAMES + "," + _SITUATIONAL + "," + _PASSER + """,
panel AS (
    SELECT o.season, o.team, o.offensive_plays, d.defensive_plays, s.games_played, p.qb_dropbacks,
           o.epa_per_play_off, o.success_rate_off, o.turnover_rate_off, o.redzone_td_pct_off,
           d.def_epa_per_play, d.pressure_rate_def, d.takeaway_rate_def, d.third_down_stop_rate_def,
           s.third_down_conv_pct, s.close_game_win_pct, s.penalty_yards_per_game,
           p.qb_epa_per_play, p.qb_turnover_rate, p.pressure_to_sack_rate
    FROM offense o JOIN defense d USING (season, team)
    LEFT JOIN situational s USING (season, team)
    LEFT JOIN passer p USING (season, team)
)"""
)

_RATES = [
    "epa_per_play_off", "success_rate_off", "turnover_rate_off", "redzone_td_pct_off",
    "def_epa_per_play", "pressure_rate_def", "takeaway_rate_def", "third_down_stop_rate_def",
    "third_down_conv_pct", "close_game_win_pct", "penalty_yards_per_game",
    "qb_epa_per_play", "qb_turnover_rate", "pressure_to_sack_rate",
]


def _pct(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL AND count({c}) OVER (PARTITION BY season) > 1 THEN "
        f"(rank() OVER (PARTITION BY season ORDER BY {c} ASC NULLS LAST) - 1)::DOUBLE "
        f"/ (count({c}) OVER (PARTITION BY season) - 1) END AS p_{c}"
    )


_INDEX = _PANEL + """,
pct AS (SELECT season, team, """ + ",\n    ".join(_pct(c) for c in _RATES) + """ FROM panel),
pillars AS (
    SELECT season, team,
        0.40 * p_epa_per_play_off + 0.30 * p_success_rate_off + 0.20 * (1 - p_turnover_rate_off)
            + 0.10 * p_redzone_td_pct_off AS offensive_score,
        0.30 * p_pressure_rate_def + 0.30 * p_takeaway_rate_def + 0.25 * (1 - p_def_epa_per_play)
            + 0.15 * p_third_down_stop_rate_def AS defensive_score,
        0.40 * p_third_down_conv_pct + 0.30 * p_close_game_win_pct + 0.30 * (1 - p_penalty_yards_per_game)
            AS situational_score,
        0.5294118 * p_qb_epa_per_play + 0.2941176 * (1 - p_qb_turnover_rate)
            + 0.1764706 * (1 - p_pressure_to_sack_rate) AS qb_score
    FROM pct
),
team_index AS (
    SELECT *, 0.30 * offensive_score + 0.30 * defensive_score + 0.20 * situational_score + 0.20 * qb_score AS sbwi
    FROM pillars
),
ranked_index AS (
    SELECT *, CASE WHEN sbwi IS NOT NULL THEN
        dense_rank() OVER (PARTITION BY season ORDER BY round(sbwi, 10) DESC NULLS LAST) END AS season_rank
    FROM team_index
)"""

_CHAMPIONS = """
champions AS (
    SELECT DISTINCT season,
        CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team END AS champion
    FROM current_games
    WHERE game_type = 'SB'
      AND CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team END
          IS NOT NULL
),
profiles AS (
    SELECT i.season, i.team, i.sbwi, i.offensive_score, i.defensive_score, i.situational_score, i.qb_score,
           i.season_rank
    FROM ranked_index i JOIN champions c ON i.season = c.season AND i.team = c.champion
)"""

CURRENT_PLAYS_SQL = "WITH" + _CURRENT_PLAYS + " SELECT * FROM current_plays"
CURRENT_GAMES_SQL = "WITH" + _CURRENT_GAMES + " SELECT * FROM current_games"
VALID_PLAYS_SQL = "WITH" + _VALID_PLAYS + " SELECT * FROM valid_plays"
TEAM_OFFENSE_SQL = "WITH" + _VALID_PLAYS + "," + _OFFENSE + " SELECT * FROM offense"
TEAM_DEFENSE_SQL = "WITH" + _VALID_PLAYS + "," + _DEFENSE + " SELECT * FROM defense"
CLOSE_GAMES_SQL = "WITH" + _CLOSE_GAMES + " SELECT * FROM close_games"
SITUATIONAL_SQL = "WITH" + _VALID_PLAYS + "," + _CLOSE_GAMES + "," + _SITUATIONAL + " SELECT * FROM situational"
PRIMARY_PASSER_SQL = "WITH" + _VALID_PLAYS + "," + _PASSER + " SELECT * FROM passer"
TEAM_SEASON_PANEL_SQL = "WITH" + _PANEL + " SELECT * FROM panel"
PANEL_STREAM_SQL = "WITH" + _PANEL + """
SELECT season, team, offensive_plays, defensive_plays, epa_per_play_off, def_epa_per_play,
       close_game_win_pct, qb_epa_per_play FROM panel"""
TEAM_SEASON_INDEX_SQL = "WITH" + _INDEX + """
SELECT season, team, offensive_score, defensive_score, situational_score, qb_score, sbwi, season_rank
FROM ranked_index"""
SEASON_CHAMPIONS_SQL = "WITH" + _CURRENT_GAMES + """
SELECT DISTINCT season,
    CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team END AS champion
FROM current_games
WHERE game_type = 'SB' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score"""
CHAMPION_PROFILES_SQL = "WITH" + _INDEX + "," + _CHAMPIONS + " SELECT * FROM profiles"
CHAMPION_VS_AVERAGE_SQL = "WITH" + _INDEX + "," + _CHAMPIONS + """
SELECT season, team, sbwi, avg(sbwi) OVER () AS avg_sbwi, sbwi - avg(sbwi) OVER () AS sbwi_minus_avg,
    CASE WHEN sbwi IS NULL THEN NULL WHEN sbwi >= avg(sbwi) OVER () THEN 'Above avg' ELSE 'Below avg' END
        AS above_avg
FROM profiles"""
TOP_CHAMPION_DECOMPOSITION_SQL = "WITH" + _INDEX + "," + _CHAMPIONS + """,
means AS (SELECT avg(sbwi) ms, avg(offensive_score) mo, avg(defensive_score) md, avg(situational_score) mst,
                 avg(qb_score) mq FROM profiles),
top AS (SELECT * FROM profiles ORDER BY sbwi DESC NULLS LAST, season, team LIMIT 5)
SELECT row_number() OVER (ORDER BY t.sbwi DESC NULLS LAST, t.season, t.team) AS rank_in_top, t.season, t.team,
       t.sbwi, t.sbwi - ms AS sbwi_vs_champ_avg, t.offensive_score - mo AS off_vs_champ_avg,
       t.defensive_score - md AS def_vs_champ_avg, t.situational_score - mst AS sit_vs_champ_avg,
       t.qb_score - mq AS qb_vs_champ_avg, """ + ", ".join(f"p.{c}" for c in _RATES) + """
FROM top t CROSS JOIN means LEFT JOIN panel p USING (season, team)"""
PERCENTILE_RANKS_SQL = "WITH" + _PANEL + """
SELECT season, team, metric, value,
    CASE WHEN value IS NOT NULL AND count(value) OVER w > 1 THEN
        (rank() OVER (PARTITION BY season, metric ORDER BY value ASC NULLS LAST) - 1)::DOUBLE
        / (count(value) OVER w - 1) END AS percentile,
    1 - CASE WHEN value IS NOT NULL AND count(value) OVER w > 1 THEN
        (rank() OVER (PARTITION BY season, metric ORDER BY value ASC NULLS LAST) - 1)::DOUBLE
        / (count(value) OVER w - 1) END AS inverted
FROM (SELECT season, team, metric, value FROM (
        SELECT season, team, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _RATES) + """ FROM panel)
      UNPIVOT INCLUDE NULLS (value FOR metric IN (""" + ", ".join(_RATES) + """)))
WINDOW w AS (PARTITION BY season, metric)"""
RATE_SUMMARY_SQL = "WITH" + _PANEL + """
SELECT season, metric, count(value) AS n, sum(value) AS total, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min, max(value) AS max
FROM (SELECT season, team, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _RATES) + """ FROM panel)
UNPIVOT INCLUDE NULLS (value FOR metric IN (""" + ", ".join(_RATES) + """))
GROUP BY 1, 2"""
PILLAR_BALANCE_SQL = "WITH" + _INDEX + """
SELECT season, team,
    (coalesce(offensive_score, 0) + coalesce(defensive_score, 0) + coalesce(situational_score, 0)
        + coalesce(qb_score, 0))
    / nullif((offensive_score IS NOT NULL)::INT + (defensive_score IS NOT NULL)::INT
        + (situational_score IS NOT NULL)::INT + (qb_score IS NOT NULL)::INT, 0) AS balance,
    (offensive_score IS NOT NULL)::INT + (defensive_score IS NOT NULL)::INT
        + (situational_score IS NOT NULL)::INT + (qb_score IS NOT NULL)::INT AS pillars_present
FROM ranked_index"""
PLAY_TYPE_COUNTS_SQL = "WITH" + _CURRENT_PLAYS + """
SELECT season, play_type, count(*) AS n FROM current_plays GROUP BY 1, 2"""
SEASON_EPA_QUANTILES_SQL = "WITH" + _VALID_PLAYS + """
SELECT season, count(*) AS n, quantile_cont(epa, 0.25) AS q25, quantile_cont(epa, 0.5) AS median,
       quantile_cont(epa, 0.75) AS q75
FROM valid_plays GROUP BY 1"""
TEAM_EPA_SPREAD_SQL = "WITH" + _VALID_PLAYS + """,
med AS (SELECT season, posteam AS team, count(*) AS n, quantile_cont(epa, 0.5) AS median_epa
        FROM valid_plays GROUP BY 1, 2)
SELECT m.season, m.team, m.n, m.median_epa, quantile_cont(abs(v.epa - m.median_epa), 0.5) AS mad_epa
FROM valid_plays v JOIN med m ON v.season = m.season AND v.posteam = m.team
GROUP BY 1, 2, 3, 4"""
LOAD_AUDIT_SQL = "WITH" + _CURRENT_PLAYS + """,
raw AS (SELECT season, count(*) AS raw_rows, count(*) - count(DISTINCT (play_id, loaded_at)) AS exact_repeats
        FROM plays GROUP BY 1),
corr AS (SELECT season, count(*) AS corrected_plays FROM (
            SELECT play_id, any_value(season) AS season FROM plays GROUP BY play_id
            HAVING count(DISTINCT loaded_at) > 1) GROUP BY 1),
cur AS (SELECT season, count(*) AS current_plays,
            count(*) FILTER (WHERE play_type IN ('pass', 'run') AND no_play = 0
                AND coalesce(qb_kneel, 0) <> 1 AND coalesce(qb_spike, 0) <> 1
                AND epa IS NOT NULL AND posteam IS NOT NULL AND defteam IS NOT NULL) AS valid_plays,
            count(*) FILTER (WHERE play_type IS NULL) AS null_type_plays,
            count(*) FILTER (WHERE epa IS NULL) AS null_epa_plays
        FROM current_plays GROUP BY 1)
SELECT r.season, r.raw_rows, r.exact_repeats, coalesce(c.corrected_plays, 0) AS corrected_plays,
       u.current_plays, u.valid_plays, u.null_type_plays, u.null_epa_plays
FROM raw r LEFT JOIN corr c USING (season) LEFT JOIN cur u USING (season)"""
PLAYS_UPSERT_SQL = "WITH" + _CURRENT_PLAYS + """
SELECT play_id, game_id, season, epa, play_type, posteam, defteam, loaded_at FROM current_plays"""
GAMES_UPSERT_SQL = "WITH" + _CURRENT_GAMES + """
SELECT game_id, season, game_type, home_team, away_team, home_score, away_score, updated_at FROM current_games"""

PLAY_RANKING_SQL = "WITH" + _VALID_PLAYS + """
SELECT v.play_id, v.season, v.posteam, v.epa, c.description,
       row_number() OVER (ORDER BY v.epa DESC, v.play_id) AS all_time_place,
       row_number() OVER (PARTITION BY v.season ORDER BY v.epa DESC, v.play_id) AS season_place,
       CASE WHEN count(*) OVER () > 1
            THEN (rank() OVER (ORDER BY v.epa) - 1) / (count(*) OVER () - 1) END AS percentile
FROM valid_plays v JOIN current_plays c USING (play_id)"""

_GAMES_AND_PLAYS = "WITH" + _VALID_PLAYS + "," + _CURRENT_GAMES + """,
sides AS (
    SELECT game_id, 'HOME' AS venue, season, gameday, home_team AS team, away_team AS opponent,
           home_score - away_score AS margin FROM current_games
    UNION ALL
    SELECT game_id, 'AWAY', season, gameday, away_team, home_team, away_score - home_score FROM current_games
)"""

FORM_BEFORE_GAME_SQL = _GAMES_AND_PLAYS + """,
earlier AS (
    SELECT DISTINCT s.game_id, s.venue, s.team, p.game_id AS prior_id, p.margin
    FROM sides s JOIN sides p ON p.season = s.season AND p.team = s.team AND p.gameday < s.gameday
)
SELECT s.game_id, s.venue, s.season, s.gameday, s.team, s.opponent,
       (SELECT count(*) FROM earlier e WHERE e.game_id = s.game_id AND e.venue = s.venue) AS prior_games,
       (SELECT avg(v.epa) FROM earlier e JOIN valid_plays v ON v.game_id = e.prior_id AND v.posteam = e.team
        WHERE e.game_id = s.game_id AND e.venue = s.venue) AS prior_epa_off,
       (SELECT avg(v.epa) FROM earlier e JOIN valid_plays v ON v.game_id = e.prior_id AND v.defteam = e.team
        WHERE e.game_id = s.game_id AND e.venue = s.venue) AS prior_epa_def,
       (SELECT avg(CASE WHEN e.margin > 0 THEN 1.0 WHEN e.margin <= 0 THEN 0.0 END) FROM earlier e
        WHERE e.game_id = s.game_id AND e.venue = s.venue) AS prior_win_pct,
       (SELECT avg(e.margin) FROM earlier e WHERE e.game_id = s.game_id AND e.venue = s.venue) AS prior_margin
FROM sides s"""

WEEKLY_RANKINGS_SQL = "WITH" + _VALID_PLAYS + "," + _CURRENT_GAMES + """,
dated AS (
    SELECT g.season, g.week, v.game_id, v.posteam, v.defteam, v.epa
    FROM valid_plays v JOIN current_games g USING (game_id)
),
team_plays AS (
    SELECT season, week, game_id, posteam AS team, epa AS off_epa, NULL AS def_epa FROM dated
    UNION ALL
    SELECT season, week, game_id, defteam, NULL, epa FROM dated
),
team_weeks AS (
    SELECT w.season, w.week, t.team
    FROM (SELECT DISTINCT season, week FROM dated) w
    JOIN (SELECT season, team, min(week) AS first_week FROM team_plays GROUP BY 1, 2) t
      ON t.season = w.season AND t.first_week <= w.week
),
rated AS (
    SELECT w.season, w.week, w.team, count(DISTINCT p.game_id) AS games, avg(p.off_epa) AS epa_off,
           avg(p.def_epa) AS epa_def, avg(p.off_epa) - avg(p.def_epa) AS net_epa
    FROM team_weeks w JOIN team_plays p ON p.season = w.season AND p.team = w.team AND p.week <= w.week
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CASE WHEN net_epa IS NOT NULL THEN dense_rank() OVER (
        PARTITION BY season, week ORDER BY round(net_epa, 10) DESC NULLS LAST) END AS power_rank
    FROM rated
)
SELECT *, lag(power_rank) OVER (PARTITION BY season, team ORDER BY week) - power_rank AS rank_change FROM ranked"""
CHAMPION_LOOKALIKES_SQL = "WITH" + _INDEX + "," + _CHAMPIONS + """,
compared AS (
    SELECT i.season, i.team, p.season AS champion_season, p.team AS champion,
           sqrt((i.offensive_score - p.offensive_score) ** 2 + (i.defensive_score - p.defensive_score) ** 2
                + (i.situational_score - p.situational_score) ** 2 + (i.qb_score - p.qb_score) ** 2) AS distance
    FROM ranked_index i JOIN profiles p ON p.season < i.season
),
nearest AS (
    SELECT * FROM compared WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY round(distance, 10), champion_season DESC, champion) = 1
)
SELECT i.season, i.team, n.champion_season, n.champion, n.distance,
       CASE WHEN n.distance IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY i.season ORDER BY round(n.distance, 10) NULLS LAST) END AS closeness_rank
FROM ranked_index i LEFT JOIN nearest n USING (season, team)"""
_CHECKED_PLAYS = "WITH" + _CURRENT_PLAYS + "," + _CURRENT_GAMES + """,
checked AS (
    SELECT p.*, g.game_id IS NOT NULL AS has_game,
           coalesce(p.posteam NOT IN (g.home_team, g.away_team), false)
               OR coalesce(p.defteam NOT IN (g.home_team, g.away_team), false) AS other_team,
           coalesce(p.season <> g.season, false) AS other_season
    FROM current_plays p LEFT JOIN current_games g USING (game_id)
)"""
CONTRADICTING_PLAYS_SQL = _CHECKED_PLAYS + """
SELECT * EXCLUDE (has_game, other_team, other_season) FROM checked WHERE NOT has_game OR other_team OR other_season"""
RECONCILIATION_SQL = _CHECKED_PLAYS + """,
counted AS (
    SELECT game_id, count(*) AS plays, count(*) FILTER (WHERE other_team) AS other_team_plays,
           count(*) FILTER (WHERE other_season) AS other_season_plays
    FROM checked GROUP BY game_id
)
SELECT coalesce(g.game_id, c.game_id) AS game_id, g.season,
       CASE WHEN g.game_id IS NULL THEN 'no game'
            WHEN g.home_score IS NULL OR g.away_score IS NULL THEN if(c.plays > 0, 'no result', 'not played')
            ELSE if(c.plays > 0, 'ok', 'no plays') END AS status,
       coalesce(c.plays, 0) AS plays,
       CASE WHEN g.game_id IS NOT NULL THEN coalesce(c.other_team_plays, 0) END AS other_team_plays,
       CASE WHEN g.game_id IS NOT NULL THEN coalesce(c.other_season_plays, 0) END AS other_season_plays
FROM counted c FULL JOIN current_games g ON c.game_id = g.game_id"""
MATCHUP_ODDS_SQL = "WITH" + _CURRENT_GAMES + """,
strength AS (
    SELECT season, team, CASE WHEN sum(pf) + sum(pa) > 0 THEN sum(pf) ** 2 / (sum(pf) ** 2 + sum(pa) ** 2) END AS strength
    FROM (
        SELECT season, home_team AS team, home_score AS pf, away_score AS pa, game_type FROM current_games
        UNION ALL SELECT season, away_team, away_score, home_score, game_type FROM current_games
    ) WHERE game_type = 'REG' AND pf IS NOT NULL AND pa IS NOT NULL GROUP BY season, team
),
paired AS (
    SELECT g.*, h.strength AS strength_home, a.strength AS strength_away,
           CASE WHEN h.strength + a.strength > 0 THEN h.strength / (h.strength + a.strength) END AS p_home,
           CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team END AS winner
    FROM current_games g
    LEFT JOIN strength h ON h.season = g.season AND h.team = g.home_team
    LEFT JOIN strength a ON a.season = g.season AND a.team = g.away_team
    WHERE game_type IN ('WC', 'DIV', 'CON', 'SB')
)
SELECT game_id, season, game_type, home_team, away_team, strength_home, strength_away, p_home, 1 - p_home AS p_away, winner,
       CASE WHEN winner IS NOT NULL AND p_home IS NOT NULL AND strength_home <> strength_away
            THEN winner = if(strength_home > strength_away, home_team, away_team) END AS favourite_won
FROM paired"""
