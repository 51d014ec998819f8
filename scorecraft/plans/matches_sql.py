"""Reference SQL (DuckDB dialect) for the match reports, over a view named
``match_results``."""

_CLEAN = """
clean AS (
    SELECT DISTINCT match_id, match_date, home_team, away_team, xg_home, xg_away,
        TRY_CAST(regexp_extract_all(score, '[0-9]+')[1] AS INTEGER) AS goals_home,
        TRY_CAST(regexp_extract_all(score, '[0-9]+')[2] AS INTEGER) AS goals_away
    FROM match_results
    WHERE match_id IS NOT NULL AND match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND xg_home IS NOT NULL AND xg_away IS NOT NULL AND score IS NOT NULL
)"""

_SIDES = _CLEAN + """,
sides AS (
    SELECT match_id, match_date, team, opponent, venue, xg, xg_opp, goals, opp_goals,
        CASE WHEN goals > opp_goals THEN 1 ELSE 0 END AS win_flag,
        CASE WHEN goals = opp_goals THEN 1 ELSE 0 END AS draw_flag,
        xg - xg_opp AS xg_diff, home_flag
    FROM (
        SELECT match_id, match_date, home_team AS team, away_team AS opponent, 'HOME' AS venue, xg_home AS xg,
               xg_away AS xg_opp, goals_home AS goals, goals_away AS opp_goals, 1 AS home_flag FROM clean
        UNION ALL
        SELECT match_id, match_date, away_team, home_team, 'AWAY', xg_away, xg_home, goals_away, goals_home, 0
        FROM clean
    )
)"""

CLEAN_MATCHES_SQL = "WITH" + _CLEAN + " SELECT * FROM clean"

TEAM_SIDES_SQL = "WITH" + _SIDES + """
SELECT match_id, team, opponent, venue, xg, xg_opp, goals, opp_goals, win_flag, draw_flag, xg_diff, home_flag
FROM sides"""

OUTCOME_CORRELATIONS_SQL = "WITH" + _SIDES + """
SELECT 'xg_goals' AS pair,
    CASE WHEN stddev_samp(xg) > 0 AND stddev_samp(goals) > 0 THEN corr(xg, goals) END AS r, count(*) AS n
FROM sides WHERE xg IS NOT NULL AND goals IS NOT NULL
UNION ALL
SELECT 'xg_diff_win',
    CASE WHEN stddev_samp(xg_diff) > 0 AND stddev_samp(win_flag) > 0 THEN corr(xg_diff, win_flag) END, count(*)
FROM sides WHERE xg_diff IS NOT NULL AND win_flag IS NOT NULL"""

CLUB_STRENGTH_SQL = "WITH" + _SIDES + """
SELECT team, year(match_date) AS year, count(*) AS matches, sum(win_flag) AS wins, sum(draw_flag) AS draws,
    sum(goals) AS goals_for, sum(opp_goals) AS goals_against, sum(xg) AS xg_for, sum(xg_opp) AS xg_against,
    CASE WHEN sum(goals) * sum(goals) + sum(opp_goals) * sum(opp_goals) > 0
         THEN (sum(goals) * sum(goals))::DOUBLE / (sum(goals) * sum(goals) + sum(opp_goals) * sum(opp_goals))
    END AS strength
FROM sides GROUP BY 1, 2"""
