"""Reference SQL (DuckDB dialect) for the country reports, over a view named
``skaters``."""

_SUMMARY = """
rates AS (
    SELECT *, CASE WHEN gp > 0 THEN sog / gp END AS sog_pg, CASE WHEN gp > 0 THEN hits / gp END AS hits_pg,
           CASE WHEN gp > 0 THEN blocked_shots / gp END AS blocks_pg,
           CASE WHEN gp > 0 THEN plus_minus / gp END AS pm_pg, CASE WHEN gp > 0 THEN pim / gp END AS pim_pg
    FROM skaters
),
summary AS (
    SELECT country, count(*) AS players, coalesce(sum(gp), 0) AS gp_total, coalesce(sum(g), 0) AS g_total,
           coalesce(sum(a), 0) AS a_total, coalesce(sum(pts), 0) AS pts_total, coalesce(sum(sog), 0) AS sog_total,
           avg(ppg) AS avg_ppg, avg(gpg) AS avg_gpg, avg(apg) AS avg_apg, avg(sog_pg) AS avg_sog_pg,
           avg(sht_pct) AS avg_sht_pct, avg(blocks_pg) AS avg_blocks_pg, avg(hits_pg) AS avg_hits_pg,
           avg(net_puck_diff) AS avg_net_puck_diff, avg(possession) AS avg_possession, avg(pm_pg) AS avg_pm_pg,
           avg(pim_pg) AS avg_pim_pg
    FROM rates GROUP BY country
)"""

_METRICS = ["ppg", "gpg", "apg", "sog_pg", "sht_pct", "blocks_pg", "hits_pg", "net_puck_diff", "possession",
            "pm_pg", "pim_pg"]
_OFF = _METRICS[:5]
_DEF = _METRICS[5:]


def _z(m: str) -> str:
    src = f"-avg_{m}" if m == "pim_pg" else f"avg_{m}"
    return (f"CASE WHEN stddev_samp({src}) OVER () <> 0 THEN ({src} - avg({src}) OVER ()) "
            f"/ stddev_samp({src}) OVER () END AS z_{m}")


def _mean(cols):
    num = " + ".join(f"coalesce(z_{c}, 0)" for c in cols)
    den = " + ".join(f"(z_{c} IS NOT NULL)::INT" for c in cols)
    return f"({num}) / nullif({den}, 0)"


COUNTRY_SUMMARY_SQL = "WITH" + _SUMMARY + " SELECT * FROM summary"

TWO_WAY_INDEX_SQL = "WITH" + _SUMMARY + """,
z AS (SELECT country, players, gp_total, pts_total, """ + ", ".join(_z(m) for m in _METRICS) + """ FROM summary),
s AS (SELECT country, players, gp_total, pts_total, """ + _mean(_OFF) + " AS offense_score, " + _mean(_DEF) + """
      AS defense_score FROM z)
SELECT country, offense_score, defense_score, 0.55 * offense_score + 0.45 * defense_score AS two_way_score,
    row_number() OVER (ORDER BY offense_score DESC NULLS LAST, country) AS offense_rank,
    row_number() OVER (ORDER BY defense_score DESC NULLS LAST, country) AS defense_rank,
    row_number() OVER (ORDER BY 0.55 * offense_score + 0.45 * defense_score DESC NULLS LAST, country)
        AS two_way_rank,
    players, gp_total, pts_total
FROM s"""

MEAN_QUADRANTS_SQL = "WITH" + _SUMMARY + """
SELECT country, avg_hits_pg, avg_blocks_pg, avg(avg_hits_pg) OVER () AS mean_hits,
    avg(avg_blocks_pg) OVER () AS mean_blocks,
    CASE WHEN avg_hits_pg IS NULL THEN NULL WHEN avg_hits_pg >= avg(avg_hits_pg) OVER () THEN 'above'
         ELSE 'below' END AS hits_side,
    CASE WHEN avg_blocks_pg IS NULL THEN NULL WHEN avg_blocks_pg >= avg(avg_blocks_pg) OVER () THEN 'above'
         ELSE 'below' END AS blocks_side
FROM summary"""
