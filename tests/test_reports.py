"""Queries checked by brute force or by their laws: zone entries and dwell
time, message framing round trip, approximate reports, nested results."""

import json

import pandas as pd

from zonestream.plans import ingest, positions
from zonestream.sources import ingest as I


def _tracks(spark, data):
    fresh = positions.drop_stale(spark, data).toPandas()
    hits = positions.geofence_match(spark, data).toPandas()
    fresh = fresh.sort_values(["device_id", "ts", "received_at", "request_id", "pos"])
    fresh["prev_request_id"] = fresh.groupby("device_id")["request_id"].shift()
    fresh["prev_pos"] = fresh.groupby("device_id")["pos"].shift()
    fresh["prev_ts"] = fresh.groupby("device_id")["ts"].shift()
    inside = set(zip(hits["request_id"], hits["pos"], hits["geozone_id"]))
    h = hits.merge(fresh, on=["request_id", "pos"])
    h["prev_inside"] = [
        (pr, pp, z) in inside if pd.notna(pr) else False
        for pr, pp, z in zip(h["prev_request_id"], h["prev_pos"], h["geozone_id"])]
    return h


def test_zone_entries_equal_brute_force(spark, sf001):
    h = _tracks(spark, sf001)
    want = sorted(zip(h.loc[~h["prev_inside"], "request_id"], h.loc[~h["prev_inside"], "pos"],
                      h.loc[~h["prev_inside"], "geozone_id"]))
    got = sorted((r["request_id"], r["pos"], r["geozone_id"])
                 for r in positions.zone_entry_events(spark, sf001).collect())
    assert got == want


def test_zone_dwell_equal_brute_force(spark, sf001):
    h = _tracks(spark, sf001)
    h["step"] = [(t - p).total_seconds() if inside else 0.0
                 for t, p, inside in zip(h["ts"], h["prev_ts"], h["prev_inside"])]
    want = h.groupby(["device_id", "geozone_id"]).agg(hits=("step", "size"), dwell=("step", "sum"))
    got = {(r["device_id"], r["geozone_id"]): (r["hits"], r["dwell_seconds"])
           for r in positions.zone_dwell_time(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for key, row in want.iterrows():
        assert got[key][0] == row["hits"]
        assert abs(got[key][1] - row["dwell"]) < 1e-6


def test_dwell_is_split_at_midnight(spark):
    from zonestream.operators import events as E

    # One device: inside zone z from 23:00 over a whole day to 01:00, then outside, then inside once more.
    fresh = spark.sql("""
        select 'd' as device_id, timestamp_seconds(t) as ts, timestamp_seconds(t) as received_at, r as request_id, 0 as pos
        from values (1, 86400 - 3600), (2, 2 * 86400 + 3600), (3, 2 * 86400 + 7200), (4, 3 * 86400) as rows(r, t)""")
    hits = fresh.where("request_id != 3").selectExpr("*", "'z' as geozone_id")
    got = {str(r["day"]): (r["hits"], r["dwell_seconds"]) for r in E.zone_dwell_by_day(fresh, hits).collect()}
    assert got == {"1970-01-01": (1, 3600), "1970-01-02": (0, 86400), "1970-01-03": (1, 3600), "1970-01-04": (1, 0)}


def test_days_add_up_to_the_whole_dwell_time(spark, sf0001):
    total: dict = {}
    for r in positions.zone_dwell_by_day(spark, sf0001).collect():
        hits, seconds = total.get((r["device_id"], r["geozone_id"]), (0, 0))
        total[r["device_id"], r["geozone_id"]] = (hits + r["hits"], round(seconds + r["dwell_seconds"], 6))
    assert total == {(r["device_id"], r["geozone_id"]): (r["hits"], round(r["dwell_seconds"], 6))
                     for r in positions.zone_dwell_time(spark, sf0001).collect()}


def test_pack_messages_round_trip(spark, sf001):
    packed = ingest.pack_messages(spark, sf001)
    assert packed.where("n > 500").count() == 0
    bodies = packed.select(packed["minute"].alias("received_at"), "chunk", "n", "body").toPandas()
    assert all(("locations" in json.loads(b)) == (n > 1)
               for b, n in zip(bodies["body"], bodies["n"]))
    msgs = packed.selectExpr("cast(minute as long) * 1000 + chunk as message_id", "minute as received_at", "body")
    cols = ["device_id", "latitude", "longitude", "ts"]
    decoded = sorted(tuple(r) for r in I.decode_messages(msgs).select(*cols).collect())
    fresh = sorted(tuple(r) for r in positions.drop_stale(spark, sf001).select(*cols).collect())
    assert decoded == fresh


def test_approximate_reports_within_bounds(spark, sf001):
    exact = {r["geozone_id"]: r for r in positions.zone_hit_counts(spark, sf001).collect()}
    for r in positions.approx_devices_per_zone(spark, sf001).collect():
        assert abs(r["devices_est"] - exact[r["geozone_id"]]["devices"]) <= 0.1 * exact[r["geozone_id"]]["devices"]
    total = sum(r["hits"] for r in exact.values())
    top = {r["geozone_id"]: r["hits_est"] for r in positions.approx_zone_hits_top(spark, sf001).collect()}
    for z, r in exact.items():
        if r["hits"] >= 0.01 * total:
            assert z in top and abs(top[z] - r["hits"]) <= 0.001 * total
        if r["hits"] < 0.005 * total:
            assert z not in top


def test_lateness_quantiles_rank_error(spark, sf001):
    from pyspark.sql import functions as F

    from zonestream.functions.timefmt import utc_hour
    from zonestream.plans import common

    ages = (common.valid_reports(spark, sf001)
            .select(utc_hour(F.col("received_at")).alias("hour"), (F.col("age_us") / 1e6).alias("age"))
            .toPandas())
    for r in positions.approx_lateness_quantiles(spark, sf001).collect():
        a = ages.loc[ages["hour"] == r["hour"], "age"]
        n = len(a)
        assert r["reports"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert abs((a <= q).sum() - p * n) <= 0.01 * n + 1


def test_location_results_law(spark, sf001):
    res = positions.location_results(spark, sf001)
    total = res.selectExpr("sum(size(alerts))").first()[0]
    assert total == positions.geofence_match(spark, sf001).count()
    assert res.where("alerts is null").count() == 0


def test_overlap_pairs_and_groups_on_built_zones(spark):
    import datetime as dt
    import decimal

    from zonestream.operators import overlap as O

    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up zones: a chain a-b-c of one user (a and c apart), a zone of
    # another user on top of a, a pair across the date line, and a near miss.
    # 0.01 degree of latitude is about 1,112 m.
    rows = [
        ("a", "u1", 50.00, 30.00, 700), ("b", "u1", 50.01, 30.00, 500), ("c", "u1", 50.02, 30.00, 700),
        ("x", "u2", 50.00, 30.00, 900),
        ("d1", "u3", 10.0, 179.9999, 20), ("d2", "u3", 10.0, -179.9999, 20),
        ("m1", "u4", 0.0, 0.0, 500), ("m2", "u4", 0.01, 0.0, 600),
    ]
    zones = spark.createDataFrame(
        [(g, u, "n", la, lo, decimal.Decimal(r), t, t) for g, u, la, lo, r in rows],
        "geozone_id string, user_id string, name string, latitude double, longitude double, "
        "radius_meters decimal(10,2), created_at timestamp, updated_at timestamp")
    pairs = O.zone_overlap_pairs(zones)
    assert sorted(tuple(r) for r in pairs.collect()) == [("u1", "a", "b"), ("u1", "b", "c"), ("u3", "d1", "d2")]
    groups = {r["geozone_id"]: (r["group_id"], r["group_size"]) for r in O.zone_overlap_groups(zones, pairs).collect()}
    assert groups["a"] == groups["b"] == groups["c"] == ("a", 3)
    assert groups["x"] == ("x", 1) and groups["m1"] == ("m1", 1) and groups["d2"] == ("d1", 2)


def test_throttle_summary_laws(spark, sf001):
    from pyspark.sql import functions as F

    from zonestream.plans import delivery
    from zonestream.sources import channels as C

    locs = C.ok_locations(delivery._parsed(spark, sf001))
    span = locs.groupBy("device_id").agg(
        ((F.max(F.unix_micros("received_at")) - F.min(F.unix_micros("received_at"))) / 1000).alias("span_ms"))
    for r in delivery.throttle_summary(spark, sf001).join(span, "device_id").collect():
        assert r["sent"] >= 1 and r["sent"] + r["suppressed"] == r["events"]
        assert r["sent"] <= 1 + r["span_ms"] / 200


def test_only_last_chunk_of_a_minute_is_short(spark, sf001):
    rows = ingest.pack_messages(spark, sf001).collect()
    last = {}
    for r in rows:
        last[r["minute"]] = max(last.get(r["minute"], -1), r["chunk"])
    for r in rows:
        assert 1 <= r["n"] <= 500
        if r["chunk"] < last[r["minute"]]:
            assert r["n"] == 500


def test_routed_and_undelivered_alerts_partition_ok_alerts(spark, sf001):
    from zonestream.plans import delivery
    from zonestream.sources import channels as C

    ok = {r["seq"] for r in C.ok_alerts(delivery._parsed(spark, sf001)).select("seq").collect()}
    routed = {r["seq"] for r in delivery.route_alerts(spark, sf001).select("seq").collect()}
    undelivered = {r["seq"] for r in delivery.undelivered_alerts(spark, sf001).select("seq").collect()}
    assert routed | undelivered == ok and not routed & undelivered


def _made_up_hits(spark):
    """Hits of one device in zone z with what the match knows of the report before."""
    return spark.sql("""
        select r as request_id, 0 as pos, 'd' as device_id, 'z' as geozone_id, timestamp_seconds(t) as ts,
               named_struct('ts', timestamp_seconds(p)) as prev, inside as prev_inside
        from values (1, 10, null, false), (2, 30, 10, true), (4, 90, 50, false) as rows(r, t, p, inside)""")


def test_dwell_by_day_reads_each_hit_once(spark):
    from zonestream.operators import events as E

    found = E.zone_dwell_by_day(None, _made_up_hits(spark))
    assert [(r["hits"], r["dwell_seconds"]) for r in found.collect()] == [(3, 20.0)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_dwell_time_reads_each_hit_once(spark):
    from zonestream.operators import events as E

    found = E.zone_dwell_time(None, _made_up_hits(spark))
    assert [(r["hits"], r["dwell_seconds"]) for r in found.collect()] == [(3, 20.0)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_entries_read_each_hit_once(spark):
    from zonestream.operators import events as E

    found = E.zone_entry_events(None, _made_up_hits(spark))
    assert sorted(r["request_id"] for r in found.collect()) == [1, 4]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_match_tells_whether_the_place_before_was_inside(spark):
    from zonestream.operators import geofence as G

    # A circle of 1 km over the date line; the places before are inside beyond the line, outside, and missing.
    zones = spark.sql("select 'z' as geozone_id, 'u' as user_id, 'n' as name, 0D as latitude, 180D as longitude, 1000 as radius_meters")
    points = spark.sql("""
        select r as request_id, 0 as pos, 'd' as device_id, 0D as latitude, 179.999D as longitude,
               timestamp_seconds(r) as ts, timestamp_seconds(r) as received_at,
               if(lon is null, null, named_struct('latitude', 0D, 'longitude', lon)) as prev
        from values (1, -179.999D), (2, 179.9D), (3, null) as rows(r, lon)""")
    got = {r["request_id"]: r["prev_inside"] for r in G.geofence_hits(points, zones, also="prev").collect()}
    assert got == {1: True, 2: False, 3: False}
    assert "prev_inside" in G.geofence_hits(points, zones.limit(0), also="prev").columns


def test_batches_are_stored_compactly(spark, tmp_path):
    """Alerts repeat their report and their zone in every row."""
    from zonestream.sources.sinks import write_batch

    rows = spark.range(20000).selectExpr("sha2(string(id % 5000), 256) as zone", "id div 100 as request_id").coalesce(1)
    write_batch(rows, f"{tmp_path}/batches", 0)
    rows.write.option("compression", "snappy").parquet(f"{tmp_path}/plain")
    size = {d: sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("batches", "plain")}
    assert size["batches"] < 0.8 * size["plain"]
    assert spark.read.parquet(f"{tmp_path}/batches").drop("batch_id").exceptAll(rows).isEmpty()
