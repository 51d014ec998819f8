"""Reference SQL (DuckDB dialect) for the qualification reports, over a view
named ``team_seasons``."""

from scorecraft.plans.qualification import BOX_METRICS, CORRELATED_METRICS
from scorecraft.sources.tables import TEAM_SEASON_METRICS


def _pairs() -> str:
    parts = []
    for x in CORRELATED_METRICS:
        for y in CORRELATED_METRICS:
            r = (f"CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END" if x == y else
                 f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END")
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r, count(*) AS n FROM kept")
    return "\nUNION ALL\n".join(parts)


CORRELATIONS_SQL = (
    "WITH kept AS (SELECT * FROM team_seasons WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CORRELATED_METRICS)
    + ")\n" + _pairs()
)

BOX_SUMMARY_SQL = """
WITH long AS (
    SELECT CASE WHEN PLAYOFF = 1 THEN 'Yes' ELSE 'No' END AS playoff, metric, value
    FROM (SELECT PLAYOFF, """ + ", ".join(f"{m}::DOUBLE AS {m}" for m in BOX_METRICS) + """ FROM team_seasons
          WHERE PLAYOFF IN (0, 1))
    UNPIVOT (value FOR metric IN (""" + ", ".join(BOX_METRICS) + """))
),
q AS (SELECT metric, playoff, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, avg(value) AS mean FROM long GROUP BY 1, 2)
SELECT q.metric, q.playoff, q.n, q.q1, q.median, q.q3,
    min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
    count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers,
    q.mean
FROM long JOIN q USING (metric, playoff)
GROUP BY q.metric, q.playoff, q.n, q.q1, q.median, q.q3, q.mean"""

METRIC_LONG_SQL = """
SELECT SEASON AS season, TEAM AS team, CASE WHEN PLAYOFF = 1 THEN 'Yes' ELSE 'No' END AS playoff, metric, value
FROM (SELECT SEASON, TEAM, PLAYOFF, """ + ", ".join(f"{m}::DOUBLE AS {m}" for m, _ in TEAM_SEASON_METRICS) + """
      FROM team_seasons)
UNPIVOT INCLUDE NULLS (value FOR metric IN (""" + ", ".join(m for m, _ in TEAM_SEASON_METRICS) + "))"
