"""Zone form defaults on hand-written rows, and whole jobs against the queries that state their outputs."""

import json

from zonestream.operators.zonedefaults import apply_defaults
from zonestream.plans import delivery, ingest, positions, zones


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_zone_form_defaults(spark):
    creates = spark.sql("""
        select * from values
          (1, 'AB', 'Home', 12.345), (2, 'b', '  ', null), (3, 'c', null, 0.999), (4, 'd', 'x', 50000.001)
        as t(seq, geozone_id, name, radius_meters)""").selectExpr("*", "timestamp '2026-03-28 10:00:00' as at")
    got = {r["seq"]: r for r in apply_defaults(creates).collect()}
    assert (got[1]["geozone_id"], got[1]["name"], float(got[1]["radius_meters"])) == ("ab", "Home", 12.35)
    assert got[2]["name"].startswith("Zone 2026-03-28T10:00:00") and got[2]["radius_meters"] == 500
    assert [got[i]["radius_ok"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[3]["radius_meters"] is None and got[4]["radius_meters"] is None


def test_zone_point_has_longitude_first(spark, sf0001):
    where = {r["geozone_id"]: r for r in zones.zones_current(spark, sf0001).collect()}
    points = zones.zone_point(spark, sf0001).collect()
    assert len(points) == len(where) > 0
    for p in points:
        longitude, latitude = map(float, p["wkt"][p["wkt"].index("(") + 1:-1].split())
        assert (longitude, latitude) == (where[p["geozone_id"]]["longitude"], where[p["geozone_id"]]["latitude"])
        assert 6.35e6 < (p["x"] ** 2 + p["y"] ** 2 + p["z"] ** 2) ** 0.5 < 6.38e6


def test_zone_job_writes_the_current_table(spark, sf0001):
    current = zones.zones_current(spark, sf0001)
    assert rows(zones.zone_log_apply(spark, sf0001), *current.columns) == rows(current)


def test_session_job_writes_the_intervals(spark, sf0001):
    intervals = delivery.session_intervals(spark, sf0001)
    assert rows(delivery.session_log_to_intervals(spark, sf0001), *intervals.columns) == rows(intervals)


def test_position_job_writes_the_alerts_in_force(spark, sf0001):
    key = ["request_id", "pos", "geozone_id"]
    assert rows(positions.positions_to_alerts(spark, sf0001), *key) == rows(
        positions.geofence_match_asof(spark, sf0001), *key)


def test_distinct_reports_are_keyed(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/device_positions.parquet")
    reports = positions.distinct_reports(spark, sf0001)
    assert reports.count() == reports.select("request_id", "pos").distinct().count() \
        == landed.select("request_id", "pos").distinct().count() < landed.count()


def test_event_sinks_follow_the_message_counts(spark, sf0001):
    counts = {r["message_id"]: r for r in ingest.message_stats(spark, sf0001).collect()}
    sent: dict = {}
    for r in ingest.sink_events(spark, sf0001).collect():
        assert json.loads(r["body"])["type"] + "s" == r["channel"]
        sent.setdefault(r["message_id"], []).append((r["publish_order"], r["channel"]))
    for message, c in counts.items():
        events = sorted(sent.pop(message, []))
        assert [n for n, _ in events] == list(range(1, c["processed"] + c["alerts"] + 1))
        assert sum(channel == "alerts" for _, channel in events) == c["alerts"]
    assert not sent
