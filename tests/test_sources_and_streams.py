"""Readers, writers and streams: round trips through fresh temporary folders,
and streams that stop and restart compared with the batch result."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.plans import audience, football
from scorecraft.sources.csv import read_csv_folder, read_windows1252_csv
from scorecraft.sources.tables import SCHEMAS, read_table
from scorecraft.streaming.current import CurrentTable
from scorecraft.streaming.upserts import panel_stream, read_log_stream, upsert_stream
from tests.conftest import data_dir


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="scorecraft-test-")


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_windows1252_csv_round_trip(spark):
    folder = _tmp()
    text = (
        'id,name,score\n'
        '1,"Zoë ""Z"" Club",2–1\n'
        '2,Café €,3—3 (4–2 pen)\n'
        '3,,1-0\n'
    )
    with open(os.path.join(folder, "history.csv"), "wb") as fh:
        fh.write(text.encode("cp1252"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.StringType())])
    got = _rows(read_windows1252_csv(spark, folder, schema))
    assert got == [(1, 'Zoë "Z" Club', "2–1"), (2, "Café €", "3—3 (4–2 pen)"), (3, None, "1-0")]


def test_csv_folder_aligns_columns_by_name(spark):
    folder = _tmp()
    os.makedirs(os.path.join(folder, "b"))
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('x,y,z\n1,"p, q",2025-06-01\n2,"say ""hi""",6/17/2025\n')
    with open(os.path.join(folder, "b", "c.csv"), "w") as fh:
        fh.write('z,x\n2025-07-01,3\n')
    with open(os.path.join(folder, "ignored.txt"), "w") as fh:
        fh.write("not,a,csv\n")
    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.StringType()),
                           T.StructField("z", T.StringType())])
    got = _rows(read_csv_folder(spark, folder, schema))
    assert got == [(1, "p, q", "2025-06-01"), (2, 'say "hi"', "6/17/2025"), (3, None, "2025-07-01")]


def _page(rows, stale=False):
    body = "".join(
        f'<tr><th scope="row">{i + 1}</th><td><a href="/t/{i}">{name}</a>{"*" if po else ""}</td>'
        f"<td>82</td><td>{w}</td><td>30</td><td></td><td>1</td><td>{ol}</td><td>.600</td>"
        f"<td>{gf}</td><td>{ga}</td><td>{gf - ga:+d}</td></tr>"
        for i, (name, po, w, ol, gf, ga) in enumerate(rows)
    )
    avg = '<tr class="avg"><th></th><td>League Average</td><td>82</td><td></td><td></td><td></td><td></td>' \
          "<td></td><td></td><td>200</td><td>200</td><td></td></tr>"
    head = "".join(f"<th>{h}</th>" for h in ["Rk", "Team", "GP", "W", "L", "T", "OW", "OL", "W-L%", "GF", "GA",
                                               "DIFF"])
    other = '<table id="misc"><tr><td>1</td><td>Nobody</td></tr></table>'
    stale_copy = '<!-- <table id="teams"><tr><td>stale</td></tr></table> -->'
    return (f"<html><body>{other}<table class=\"s\" id=\"teams\"><thead><tr>{head}</tr></thead>"
            f"<tbody>{body}{avg}</tbody></table>{stale_copy if stale else ''}</body></html>")


def test_daily_snapshots_handle_broken_replies(spark):
    import datetime as dt

    # made-up replies for the test, including broken and empty ones
    hit = '{"artists": {"items": [{"id": "A1", "name": "Band", "followers": {"total": 1000}, "popularity": 50}]}}'
    rows = [
        (1, "band", "2025-06-01", hit, '{"tracks": [{"popularity": 40}, {"popularity": 60}]}', dt.datetime(2025, 6, 1)),
        (2, "band", "6/17/2025", hit, '{"error": {"status": 429}}', dt.datetime(2025, 6, 17)),
        (3, "band", "2025-06-02", hit, '{"tracks": []}', dt.datetime(2025, 6, 2)),
        (4, "band", "2025-06-03", hit, None, dt.datetime(2025, 6, 3)),
        (5, "none", "2025-06-03", '{"artists": {"items": []}}', None, dt.datetime(2025, 6, 3)),
        (6, "none", "2025-06-03", None, None, dt.datetime(2025, 6, 3)),
        (7, "bad", "2025-06-03", "{not json", None, dt.datetime(2025, 6, 3)),
        (8, "band", "junk", hit, '{"tracks": [{"popularity": 10}]}', dt.datetime(2025, 6, 4)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["audience_replies"])
    got = {r["reply_id"]: r for r in audience.build_daily_snapshots(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 8]
    assert got[1]["avg_top_track_popularity"] == 50.0
    assert abs(got[1]["estimated_revenue"] - 1000 * 0.5 * 2 * 0.004) < 1e-12
    assert got[2]["avg_top_track_popularity"] == 0.0 and got[2]["snapshot_date"] == dt.date(2025, 6, 17)
    assert got[3]["avg_top_track_popularity"] == 0.0 and got[4]["avg_top_track_popularity"] == 0.0
    assert got[8]["snapshot_date"] is None


def test_snapshot_history_rerun_replaces_a_day(spark, tiny_dir):
    snaps = audience.build_daily_snapshots(read_table(spark, tiny_dir, "audience_replies"))
    path = os.path.join(_tmp(), "history")
    audience.write_snapshot_history(snaps, path)
    first_day = snaps.filter(F.col("snapshot_date").isNotNull()).agg(F.min("snapshot_date")).first()[0]
    audience.write_snapshot_history(snaps.filter(F.col("snapshot_date") == first_day), path)
    audience.write_snapshot_history(snaps.filter(F.col("snapshot_date") == first_day), path)
    back = audience.read_snapshot_history(spark, path)
    want = snaps.filter(F.col("snapshot_date").isNotNull()).drop("requested_name")
    assert _rows(back) == _rows(want.select(*back.columns))


def _odd_or_tiny() -> str:
    odd = data_dir("odd")
    return odd if os.path.exists(os.path.join(odd, "plays.parquet")) else data_dir("sf0.001")


def _split_into_files(spark, df, folder, parts):
    """Write the rows as several Parquet files, in a shuffled arrival order."""
    df = df.withColumn("_part", F.abs(F.hash("play_id" if "play_id" in df.columns else "game_id",
                                             df.columns[-1])) % parts)
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"batch{p}"))
    return [os.path.join(folder, f"batch{p}") for p in range(parts)]


def _deliver(part_folder, landing, name):
    """Copy a staged file into the landing folder the stream watches."""
    for i, f in enumerate(sorted(glob.glob(os.path.join(part_folder, "*.parquet")))):
        shutil.copy(f, os.path.join(landing, f"{name}-{i}.parquet"))


def test_play_upsert_survives_restart(spark):
    folder = _odd_or_tiny()
    plays = read_table(spark, folder, "plays")
    landing = _tmp()
    staged = _split_into_files(spark, plays, _tmp(), 3)
    root = _tmp()
    cols = ["play_id", "season", "epa", "loaded_at"]
    for i, part in enumerate(staged):
        # each run sees one more delivered file, then stops; the checkpoint carries progress
        _deliver(part, landing, f"delivery{i}")
        stream = read_log_stream(spark, landing, "plays", max_files=1)
        table = upsert_stream(spark, stream, "play_id", "loaded_at", cols, f"{root}/current", f"{root}/ck")
    want = football.build_current_plays(plays, cols)
    assert _rows(table.read()) == _rows(want.select(*cols))


def test_only_batches_read_twice_are_cached(spark, monkeypatch):
    cached, merge = [], CurrentTable.merge

    def noted(table, batch, batch_id):
        cached.append(batch.storageLevel.useMemory)
        merge(table, batch, batch_id)

    monkeypatch.setattr(CurrentTable, "merge", noted)
    plays = read_table(spark, data_dir("sf0.001"), "plays").limit(500).cache()
    landing, root, cols = _tmp(), _tmp(), ["play_id", "season", "epa", "loaded_at"]
    for rows in (plays, plays.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))):
        rows.coalesce(1).write.mode("append").parquet(landing)
        table = upsert_stream(spark, read_log_stream(spark, landing, "plays"), "play_id", "loaded_at", cols,
                              f"{root}/current", f"{root}/ck")
        assert _rows(table.read()) == _rows(football.build_current_plays(rows, cols))
    assert cached == [False, True]


def _current_table(spark, root):
    schema = T.StructType.fromDDL("id long, season int, v string, t int")
    return CurrentTable(spark, f"{root}/current", f"{root}/pending", schema, "id", "t", parts=8)


def _files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/current/key_part=*/*.parquet")}


def test_a_batch_of_one_row_rewrites_one_partition(spark):
    root = _tmp()
    table = _current_table(spark, root)
    assert table.read().count() == 0
    rows = spark.createDataFrame([(i, 2000, "old", 1) for i in range(200)], table.schema)
    table.merge(rows, 0)
    before = _files(root)
    table.merge(spark.createDataFrame([(7, 2001, "new", 2), (7, 2001, "late", 0)], table.schema), 1)
    changed = {os.path.dirname(f) for f in before.keys() ^ _files(root).keys()}
    assert len({os.path.dirname(f) for f in before}) == 8 and len(changed) == 1
    assert _rows(table.read()) == sorted((i, 2001, "new", 2) if i == 7 else (i, 2000, "old", 1) for i in range(200))
    table.merge(rows.limit(0), 2)
    assert table.read().count() == 200 and not glob.glob(f"{root}/pending/*/*")


def test_the_first_batch_is_written_once_and_can_be_repeated(spark):
    root = _tmp()
    table = _current_table(spark, root)
    rows = [(i, 2000, "new", 2) for i in range(50)] + [(i, 1999, None, 1) for i in range(20)]  # late, older versions
    rows += [(3, 2000, "new", 2), (None, 2000, "no key", 1), (None, None, "no key, later", 2), (60, None, "", 0)]
    batch = spark.createDataFrame(rows, table.schema)
    want = {(i, 2000, "new", 2) for i in range(50)} | {(None, None, "no key, later", 2), (60, None, "", 0)}
    table.merge(batch, 0)
    assert not os.path.exists(f"{root}/pending")  # no copy aside
    assert table.read().count() == len(want) and {tuple(r) for r in table.read().collect()} == want
    for lost in glob.glob(f"{root}/current/key_part=*")[:3]:  # as if the run had died before these were in place
        shutil.rmtree(lost)
    table.merge(batch, 0)
    assert table.read().count() == len(want) and {tuple(r) for r in table.read().collect()} == want


def test_a_copy_aside_is_not_dealt_out_to_partitions(spark):
    root = _tmp()
    table = _current_table(spark, root)
    table.merge(spark.createDataFrame([(i, 2000, "old", 1) for i in range(100)], table.schema), 0)
    merged, aside = table.prepare(spark.createDataFrame([(i, 2001, "new", 2) for i in range(100)], table.schema), 1)
    assert merged.count() == 100 and glob.glob(f"{aside}/*.parquet") and not glob.glob(f"{aside}/key_part=*")


def test_a_repeated_batch_restores_partitions_lost_half_way(spark):
    root = _tmp()
    table = _current_table(spark, root)
    table.merge(spark.createDataFrame([(i, 2000, "old", 1) for i in range(100)], table.schema), 0)
    batch = spark.createDataFrame([(i, 2001, "new", 2) for i in range(90, 110)], table.schema)
    table.prepare(batch, 1)
    for lost in glob.glob(f"{root}/current/key_part=*")[:3]:  # the run died while partitions were replaced
        shutil.rmtree(lost)
    assert table.read().count() < 100
    for _ in range(2):
        table.merge(batch, 1)
        assert _rows(table.read()) == [(i, 2000, "old", 1) for i in range(90)] + [(i, 2001, "new", 2) for i in range(90, 110)]


def test_panel_stream_rebuilds_the_season_a_play_left(spark):
    plays = read_table(spark, data_dir("sf0.001"), "plays")
    games = read_table(spark, data_dir("sf0.001"), "games")
    first = football.build_current_plays(football.build_current_plays(plays).filter(football.valid_play_rule())).cache()
    season = first.agg(F.min("season")).first()[0]
    moved = first.filter(F.col("season") == season).withColumns(
        {"season": F.lit(season + 50), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 1 DAY")})
    landing, games_landing, root = _tmp(), _tmp(), _tmp()
    games.coalesce(1).write.mode("append").parquet(games_landing)
    for rows in (first, moved):
        rows.coalesce(1).write.mode("append").parquet(landing)
        panel = panel_stream(spark, read_log_stream(spark, landing, "plays"), read_log_stream(spark, games_landing, "games"),
                             f"{root}/tables", f"{root}/ck")
    seasons = {r["season"] for r in panel.read().collect()}
    assert season not in seasons and season + 50 in seasons


def test_panel_stream_survives_restart_and_equals_batch(spark):
    folder = _odd_or_tiny()
    plays = read_table(spark, folder, "plays")
    games = read_table(spark, folder, "games")
    plays_landing, games_landing = _tmp(), _tmp()
    staged_plays = _split_into_files(spark, plays, _tmp(), 2)
    staged_games = _split_into_files(spark, games, _tmp(), 2)
    root = _tmp()
    for i in range(2):
        _deliver(staged_plays[i], plays_landing, f"d{i}")
        _deliver(staged_games[i], games_landing, f"d{i}")
        panel = panel_stream(spark, read_log_stream(spark, plays_landing, "plays"),
                             read_log_stream(spark, games_landing, "games"), f"{root}/tables", f"{root}/ck")
    got = panel.read()
    want = football.build_team_season_panel(plays, games)
    cols = want.columns
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            assert (x is None and y is None) or (isinstance(x, float) and abs(x - y) < 1e-9) or x == y
