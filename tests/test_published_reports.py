"""Reports for publication, routed replies, lookups and text helpers, on small rows and by their laws."""

import datetime as dt

import pytest

from scorecraft.functions.expressions import clean_name, percent_text, relabel_list
from scorecraft.operators.relational import enrich_lookup, select_available
from scorecraft.plans import audience, roster
from scorecraft.session import fresh_path
from scorecraft.sources.tables import AUDIENCE_REPLIES, read_table


def test_clean_names(spark):
    names = {"NHLe SCORE": "nh_le_score", " ADJ PPG ": "adj_ppg", "adj_ppg": "adj_ppg", "gamesPlayed": "games_played",
             "PROSPECT_ID": "prospect_id", "W-L%": "w_l", "Größe (cm)": "größe_cm", "": "", "--": "", "Top 10": "top_10", None: None}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in table.select("name", clean_name("name")).collect()} == names


def test_percent_text_keeps_its_zeros(spark):
    table = spark.createDataFrame([(7.1,), (0.004,), (100.0,), (-3.456,), (1234.5,), (None,)], "x double")
    assert [r[0] for r in table.select(percent_text("x")).collect()] == ["7.10%", "0.00%", "100.00%", "-3.46%", "1234.50%", None]


def test_relabelling_never_changes_a_label(spark):
    table = spark.createDataFrame([("a, b",), ("b",), ("ab, a",), (None,), ("",)], "names string")
    got = [r[0] for r in table.select(relabel_list("names", {"a": "b, c", "b": "a (x)"})).collect()]
    assert got == ["b, c, a (x)", "a (x)", "ab, b, c", None, ""]


@pytest.mark.parametrize("most_rows", [1, 100])
def test_lookup_keeps_rows_without_a_match(spark, most_rows):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "k string, n int")
    codes = spark.createDataFrame([("a", "A1"), ("c", "C1")], "k string, code string")
    joined = enrich_lookup(rows, codes, ["k"], most_rows)
    assert sorted((r["n"], r["code"]) for r in joined.collect()) == [(1, "A1"), (2, None), (3, "A1"), (4, None)]
    assert ("BROADCAST" in joined._jdf.queryExecution().analyzed().toString().upper()) == (most_rows == 100)


def test_select_available(spark):
    table = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_available(table, ["c", "x", "a"]).columns == ["c", "a"]


def test_replies_are_routed_once_and_unchanged(spark, small_dir):
    replies = read_table(spark, small_dir, "audience_replies")
    routed = audience.route_replies(replies, fresh_path(spark, "routed"))
    snapshots = {r["reply_id"] for r in audience.audience_daily_snapshot(spark, small_dir).collect()}
    assert {r["reply_id"] for r in routed.accepted.collect()} == snapshots
    want = {tuple(r) for r in replies.collect() if r["reply_id"] not in snapshots}
    aside = routed.quarantine.collect()
    assert {tuple(r) for r in aside} == want and len(aside) == len(want) > 0
    audit = audience.build_reply_audit(routed).collect()
    assert all(r["snapshots"] + r["unusable"] == r["replies"] for r in audit)
    assert sum(r["replies"] for r in audit) == replies.count()


def test_audit_of_made_up_replies(spark):
    found = '{"artists": {"items": [{"id": "1", "name": "Ann", "followers": {"total": 5}, "popularity": 3}]}}'
    nameless = '{"artists": {"items": [{"id": "1"}]}}'
    tracks = '{"tracks": [{"popularity": 7}]}'
    rows = [(1, " ann ", "2025-06-17", found, tracks), (2, "ANN", "6/17/2025", found, None), (3, "Bob", "2025-06-17", found, tracks),
            (4, "Bob", "2025-06-17", nameless, tracks), (5, "Cy", "soon", "{", tracks), (6, "Cy", "later", None, None)]
    table = spark.createDataFrame([(*r, None) for r in rows], AUDIENCE_REPLIES)
    got = audience.build_reply_audit(audience.route_replies(table, fresh_path(spark, "routed"))).collect()
    assert {tuple(r) for r in got} == {(dt.date(2025, 6, 17), 4, 4, 0, 1, 1, 2), (None, 2, 0, 2, 0, 0, 1)}
    none = audience.build_reply_audit(audience.route_replies(table.limit(0), fresh_path(spark, "routed")))
    assert none.collect() == []


def test_growth_spreads_a_gain_over_missing_days(spark):
    days = [("a", "old", 1, 100), ("a", "new", 2, 110), ("a", "new", 4, 140), ("a", "new", 5, 155), ("b", "b", 1, 0), ("b", "b", 3, None)]
    daily = spark.createDataFrame([(i, n, dt.date(2025, 6, d), f) for i, n, d, f in days],
                                  "artist_id string, artist_name string, snapshot_date date, followers long")
    got = {r["artist_id"]: tuple(r)[1:] for r in audience.build_audience_growth(daily).collect()}
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 5)
    assert got["a"] == ("new", 4, first, last, 100, 155, 55, 55.0, 15.0, dt.date(2025, 6, 4))
    assert got["b"] == ("b", 1, first, first, 0, 0, 0, None, None, None)


def test_scouting_report(spark, small_dir):
    got = {r["country"]: r for r in roster.country_scouting_report(spark, small_dir).collect()}
    ranks = {r["country"]: r for r in roster.country_two_way_index(spark, small_dir).collect()}
    assert got.keys() == ranks.keys()
    for r in roster.country_top_bottom_metrics(spark, small_dir).collect():
        for names, end in (("top2", "best"), ("bot2", "worst")):
            labels = ", ".join(roster.METRIC_LABELS[n] for n in r[names].split(", "))
            assert got[r["country"]][f"{r['side'].lower()}_{end}"] == labels
        assert got[r["country"]]["two_way_rank"] == ranks[r["country"]]["two_way_rank"]
