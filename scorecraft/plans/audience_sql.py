"""Reference SQL (DuckDB dialect) for the audience reports, over a view named
``audience_replies``."""

_SNAPSHOTS = """
parsed AS (
    SELECT reply_id, requested_name, fetched_at,
        CASE WHEN json_valid(search_json) THEN json_extract(search_json, '$.artists.items[0]') END AS hit,
        CASE WHEN json_valid(tracks_json) THEN
            list_filter(CAST(json_extract(tracks_json, '$.tracks[*].popularity') AS DOUBLE[]), lambda x: x IS NOT NULL)
        END AS pops,
        coalesce(TRY_CAST(try_strptime(trim(snapshot_date), '%Y-%m-%d') AS DATE),
                 TRY_CAST(try_strptime(trim(snapshot_date), '%m/%d/%Y') AS DATE)) AS snapshot_date
    FROM audience_replies
),
snapshots AS (
    SELECT reply_id, requested_name, hit->>'name' AS artist_name, hit->>'id' AS artist_id,
        CAST(hit->'followers'->>'total' AS BIGINT) AS followers, CAST(hit->>'popularity' AS INTEGER) AS popularity,
        CASE WHEN len(pops) > 0 THEN list_avg(pops) ELSE 0.0 END AS avg_top_track_popularity,
        snapshot_date, fetched_at
    FROM parsed WHERE hit IS NOT NULL AND json_type(hit) = 'OBJECT'
),
full_snapshots AS (
    SELECT *, followers * (avg_top_track_popularity / 100.0) * 2.0 * 0.004 AS estimated_revenue FROM snapshots
)"""

DAILY_SNAPSHOT_SQL = "WITH" + _SNAPSHOTS + """
SELECT reply_id, requested_name, artist_name, artist_id, followers, popularity, avg_top_track_popularity,
       estimated_revenue, snapshot_date FROM full_snapshots"""

SNAPSHOT_HISTORY_SQL = "WITH" + _SNAPSHOTS + """
SELECT reply_id, artist_name, artist_id, followers, popularity, avg_top_track_popularity, estimated_revenue,
       snapshot_date FROM full_snapshots WHERE snapshot_date IS NOT NULL"""

STREAM_INGEST_SQL = "WITH" + _SNAPSHOTS + """
SELECT reply_id, artist_name, followers, popularity, avg_top_track_popularity, estimated_revenue, snapshot_date
FROM full_snapshots"""

SNAPSHOT_DEDUP_SQL = "WITH" + _SNAPSHOTS + """
SELECT artist_id, snapshot_date, reply_id, artist_name, followers, popularity, avg_top_track_popularity,
       estimated_revenue
FROM full_snapshots WHERE snapshot_date IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id, snapshot_date ORDER BY fetched_at, reply_id) = 1"""

_METRICS = ["followers", "popularity", "avg_top_track_popularity", "estimated_revenue"]


def _corr_rows() -> str:
    rows = []
    for x in _METRICS:
        for y in _METRICS:
            r = (f"CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END" if x == y else
                 f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END")
            rows.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r, count(*) AS n FROM kept")
    return "\nUNION ALL\n".join(rows)


METRIC_CORRELATIONS_SQL = "WITH" + _SNAPSHOTS + """,
kept AS (SELECT * FROM full_snapshots WHERE """ + " AND ".join(f"{m} IS NOT NULL" for m in _METRICS) + """)
""" + _corr_rows()

REPLY_AUDIT_SQL = "WITH" + _SNAPSHOTS + """
SELECT p.snapshot_date, count(*) AS replies, count(s.reply_id) AS snapshots, count(*) - count(s.reply_id) AS unusable,
       count(*) FILTER (WHERE lower(trim(s.artist_name)) <> lower(trim(p.requested_name))) AS other_artist,
       count(*) FILTER (WHERE s.avg_top_track_popularity = 0) AS no_tracks,
       count(*) - count(DISTINCT lower(trim(p.requested_name))) AS repeated_polls
FROM parsed p LEFT JOIN snapshots s USING (reply_id)
GROUP BY 1"""

AUDIENCE_GROWTH_SQL = "WITH" + _SNAPSHOTS + """,
daily AS (
    SELECT * FROM snapshots WHERE snapshot_date IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id, snapshot_date ORDER BY fetched_at, reply_id) = 1
),
gains AS (
    SELECT *, (followers - lag(followers) OVER w) / (snapshot_date - lag(snapshot_date) OVER w) AS gain
    FROM daily WHERE followers IS NOT NULL
    WINDOW w AS (PARTITION BY artist_id ORDER BY snapshot_date)
)
SELECT artist_id, arg_max(artist_name, snapshot_date) AS artist_name, count(*) AS snapshots,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       arg_min(followers, snapshot_date) AS followers_first, arg_max(followers, snapshot_date) AS followers_last,
       arg_max(followers, snapshot_date) - arg_min(followers, snapshot_date) AS followers_gained,
       100 * (arg_max(followers, snapshot_date) - arg_min(followers, snapshot_date))
           / nullif(arg_min(followers, snapshot_date), 0) AS growth_pct,
       max(gain) AS best_daily_gain,
       (SELECT min(g.snapshot_date) FROM gains g WHERE g.artist_id = gains.artist_id
        AND g.gain = (SELECT max(h.gain) FROM gains h WHERE h.artist_id = gains.artist_id)) AS best_day
FROM gains GROUP BY artist_id"""
