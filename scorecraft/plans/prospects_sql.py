"""Reference SQL (DuckDB dialect) for the prospect reports, over a view named
``prospects``."""

_FORWARDS = """
forwards AS (SELECT * FROM prospects WHERE position = 'F' AND adj_ppg IS NOT NULL AND ppg IS NOT NULL)"""

_QUARTILES = _FORWARDS + """,
cuts AS (SELECT quantile_cont(adj_ppg, 0.25) q25, quantile_cont(adj_ppg, 0.5) q50,
                quantile_cont(adj_ppg, 0.75) q75 FROM forwards),
quartiles AS (
    SELECT prospect_id, adj_ppg, ppg,
        CASE WHEN adj_ppg <= q25 THEN 'Q1 (Lower)' WHEN adj_ppg <= q50 THEN 'Q2'
             WHEN adj_ppg <= q75 THEN 'Q3' ELSE 'Q4 (Elite)' END AS adj_ppg_quartile,
        CASE WHEN adj_ppg <= q25 THEN 1 WHEN adj_ppg <= q50 THEN 2 WHEN adj_ppg <= q75 THEN 3 ELSE 4 END
            AS quartile_order
    FROM forwards, cuts
)"""

CLEAN_PROSPECTS_SQL = """
SELECT prospect_id, nationality, name, position, team, league, nhle_score, gp,
    CASE WHEN regexp_full_match(trim(g), '[+-]?[0-9]+') THEN TRY_CAST(trim(g) AS INTEGER) END AS g,
    CASE WHEN regexp_full_match(trim(a), '[+-]?[0-9]+') THEN TRY_CAST(trim(a) AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(trim(pts), '[+-]?[0-9]+') THEN TRY_CAST(trim(pts) AS INTEGER) END AS pts,
    CASE WHEN regexp_full_match(trim(pim), '[+-]?[0-9]+') THEN TRY_CAST(trim(pim) AS INTEGER) END AS pim,
    gpg, apg, ppg, adj_ppg, pimpg, TRY_CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) AS dob, height, weight,
    CASE WHEN shoots IN ('L', 'R') THEN shoots END AS shoots
FROM prospects"""

FORWARD_QUARTILES_SQL = "WITH" + _QUARTILES + " SELECT * FROM quartiles"

QUARTILE_MEANS_SQL = "WITH" + _QUARTILES + """
SELECT adj_ppg_quartile, count(*) AS n, avg(ppg) AS avg_ppg, avg(adj_ppg) AS avg_adj_ppg
FROM quartiles GROUP BY 1"""

OUTLIERS_SQL = "WITH" + _FORWARDS + """,
s AS (SELECT avg(adj_ppg) m, stddev_samp(adj_ppg) sd, quantile_cont(adj_ppg, 0.5) med FROM forwards),
d AS (SELECT quantile_cont(abs(adj_ppg - med), 0.5) mad FROM forwards, s),
scored AS (
    SELECT prospect_id, adj_ppg, CASE WHEN sd <> 0 THEN (adj_ppg - m) / sd END AS z_adj_ppg,
           CASE WHEN mad <> 0 THEN (adj_ppg - med) / mad END AS rz_adj_ppg
    FROM forwards, s, d
)
SELECT *, rz_adj_ppg >= 2.5 AS is_outlier FROM scored WHERE rz_adj_ppg IS NOT NULL"""

TOP_DECILE_SQL = "WITH" + _FORWARDS + """,
c AS (SELECT quantile_cont(adj_ppg, 0.9) AS p90 FROM forwards)
SELECT prospect_id, adj_ppg, p90, adj_ppg >= p90 AS label_player FROM forwards, c"""

_FEATURES = ["adj_ppg", "ppg", "gp", "gpg", "apg", "nhle_score"]

FEATURE_IMPUTATION_SQL = "WITH" + _FORWARDS + """,
med AS (SELECT """ + ", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS m_{c}" for c in _FEATURES) + """ FROM forwards),
filled AS (SELECT prospect_id, """ + ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in _FEATURES) + """
           FROM forwards, med),
st AS (SELECT """ + ", ".join(f"avg({c}) AS a_{c}, stddev_samp({c}) AS s_{c}" for c in _FEATURES) + """ FROM filled)
SELECT prospect_id, """ + ", ".join(_FEATURES) + ", " + ", ".join(
    f"CASE WHEN s_{c} <> 0 THEN ({c} - a_{c}) / s_{c} END AS {c}_z" for c in _FEATURES) + """
FROM filled, st"""

ADJ_PPG_HISTOGRAM_SQL = "WITH" + _QUARTILES + """,
binned AS (SELECT CAST(ceil(adj_ppg / 0.05 - 0.5) AS INTEGER) AS k, adj_ppg_quartile FROM quartiles)
SELECT "group", k, k * 0.05 AS bin_center, count(*) AS count FROM (
    SELECT 'All' AS "group", k FROM binned UNION ALL SELECT adj_ppg_quartile AS "group", k FROM binned)
GROUP BY 1, 2"""

ADJUSTED_SCORING_SQL = """
WITH factors AS (
    SELECT league, sum(adj_ppg) / sum(ppg) AS league_factor
    FROM prospects WHERE adj_ppg IS NOT NULL AND ppg > 0 GROUP BY league
),
rated AS (
    SELECT prospect_id, p.league, f.league_factor, adj_ppg,
           CASE WHEN gp > 0 AND regexp_full_match(trim(pts), '[+-]?[0-9]+') THEN CAST(trim(pts) AS INTEGER) / gp END AS calc_ppg
    FROM prospects p LEFT JOIN factors f ON f.league = p.league
)
SELECT prospect_id, league, league_factor, calc_ppg, calc_ppg * league_factor AS calc_adj_ppg,
       coalesce(adj_ppg, calc_ppg * league_factor) AS full_adj_ppg,
       adj_ppg IS NULL AND calc_ppg * league_factor IS NOT NULL AS was_filled
FROM rated"""
