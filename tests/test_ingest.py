"""Ingest messages: decoding and whole-message acceptance checked against a
plain Python decoder written here, plus hand-built edge messages."""

import datetime as dt
import json
import re

import pytest

from conftest import assert_same_rows, norm_rows
from zonestream.plans import ingest as Q
from zonestream.sources import ingest as I

TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|z|[+-]\d{2}:\d{2})?")
NUM_TEXT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.fullmatch(v):
        return float(v)
    return None


def _ts_ok(text):
    if not TS.fullmatch(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("z", "+00:00").replace("Z", "+00:00"))
    except ValueError:
        return False
    tail = text[-6:]
    return not (tail[0] in "+-" and tail[3] == ":") or (int(tail[1:3]) < 24 and int(tail[4:6]) < 60)


def decode(body):
    """(elements or None, reason, [(pos, device_id, lat, lon, ts_raw, valid)])."""
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "not_json", []
    if not isinstance(obj, dict):
        return None, "bad_shape", []
    if "locations" in obj:
        if not isinstance(obj["locations"], list):
            return None, "bad_shape", []
        items = obj["locations"]
    else:
        items = [obj]
    rows = []
    for pos, e in enumerate(items):
        if not isinstance(e, dict):
            rows.append((pos, None, None, None, None, False))
            continue
        dev = e.get("device_id") if isinstance(e.get("device_id"), str) else None
        lat, lon = _number(e.get("latitude")), _number(e.get("longitude"))
        ts = e.get("timestamp") if isinstance(e.get("timestamp"), str) else None
        ts_ok = "timestamp" not in e or (ts is not None and _ts_ok(ts))
        ok = (dev is not None and 1 <= len(dev) <= 100 and lat is not None and lon is not None
              and -90 <= lat <= 90 and -180 <= lon <= 180 and ts_ok)
        rows.append((pos, dev, lat, lon, ts, ok))
    reason = None if all(r[5] for r in rows) else "bad_element"
    return len(items), reason, rows


def test_decode_and_accept_equal_plain_decoder(spark, sf001):
    from zonestream.sources.tables import read_table

    msgs = {r["message_id"]: r for r in read_table(spark, sf001, "ingest_messages").collect()}
    want_msgs, want_elems = [], []
    for mid, r in msgs.items():
        n, reason, rows = decode(r["body"])
        want_msgs.append(dict(message_id=mid, elements=n, accepted=reason is None, reason=reason))
        for pos, dev, lat, lon, ts, ok in rows:
            want_elems.append(dict(message_id=mid, pos=pos, device_id=dev, latitude=lat, longitude=lon,
                                   ts_raw=ts, valid=ok))
    cols = ["message_id", "elements", "accepted", "reason"]
    got = [r.asDict() for r in Q.reject_bad_messages(spark, sf001).collect()]
    assert norm_rows(got, cols) == norm_rows(want_msgs, cols)
    cols = ["message_id", "pos", "device_id", "latitude", "longitude", "ts_raw", "valid"]
    got = [r.asDict() for r in Q.decode_messages(spark, sf001).collect()]
    assert norm_rows(got, cols) == norm_rows(want_elems, cols)


def test_edge_messages(spark):
    t = dt.datetime(2026, 3, 28, 12, 0, 0, tzinfo=dt.timezone.utc)
    # Made-up ingest messages covering the shapes the endpoint accepts and rejects.
    bodies = [
        '{"device_id": "d1", "latitude": 50.45, "longitude": 30.52}',
        '{"locations": [{"device_id": "d1", "latitude": "50.45", "longitude": 30.52, "extra": 1}]}',
        '{"locations": []}',
        '{"locations": [{"device_id": "d1", "latitude": 50.45, "longitude": 30.52},'
        ' {"device_id": "", "latitude": 1, "longitude": 1}]}',
        '{"locations": [{"device_id": "' + "x" * 101 + '", "latitude": 1, "longitude": 1}]}',
        '{"device_id": "d1", "latitude": "abc", "longitude": 1}',
        '{"device_id": "d1", "latitude": 1}',
        '{"device_id": "d1", "latitude": 1, "longitude": 1, "timestamp": null}',
        '[{"device_id": "d1"}]',
        '{"locations": [',
    ]
    df = spark.createDataFrame([(i, t, b) for i, b in enumerate(bodies)],
                               "message_id long, received_at timestamp, body string")
    got = {r["message_id"]: (r["elements"], r["accepted"], r["reason"])
           for r in I.reject_bad_messages(df).collect()}
    assert got == {
        0: (1, True, None), 1: (1, True, None), 2: (0, True, None), 3: (2, False, "bad_element"),
        4: (1, False, "bad_element"), 5: (1, False, "bad_element"), 6: (1, False, "bad_element"),
        7: (1, False, "bad_element"), 8: (None, False, "bad_shape"), 9: (None, False, "not_json"),
    }



STATEMENTS = [
    ("decode_messages", Q.DECODE_MESSAGES_SQL),
    ("reject_bad_messages", Q.REJECT_BAD_MESSAGES_SQL),
    ("accepted_counts", Q.ACCEPTED_COUNTS_SQL),
    ("ingest_volume_hourly", Q.INGEST_VOLUME_HOURLY_SQL),
]


@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[s[0] for s in STATEMENTS])
def test_matches_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), sql, sf001)


def test_lost_and_sent_alerts_are_all_hits_of_valid_elements(spark, sf001):
    valid = Q.decode_messages(spark, sf001).where("valid")
    versions = Q.common.zone_versions(spark, sf001)
    points = valid.selectExpr("message_id as request_id", "pos", "device_id", "latitude", "longitude", "received_at as ts", "received_at")
    every = {(r["request_id"], r["pos"], r["geozone_id"]) for r in Q.G.geofence_hits_asof(points, versions).collect()}
    lost = {(r["message_id"], r["pos"], r["geozone_id"]): r["reason"] for r in Q.lost_alerts(spark, sf001).collect()}
    sent = {(r["message_id"], r["pos"], r["geozone_id"]) for r in Q.ingest_to_events(spark, sf001).where("type = 'alert'").collect()}
    assert lost.keys() | sent == every and not lost.keys() & sent
    rejected = {r["message_id"] for r in Q.reject_bad_messages(spark, sf001).where("not accepted").collect()}
    assert set(lost.values()) == {"stale", "message_rejected"}
    assert all((key[0] in rejected) == (reason == "message_rejected") for key, reason in lost.items())


def test_repeated_key_is_valid_json(spark):
    """The last value of a repeated key counts; what follows a value still breaks the body."""
    body = '{"device_id": "a", "latitude": 1, "longitude": 2, "device_id": "b"}'
    rows = spark.createDataFrame([(1, body), (2, body + "x")], "message_id long, body string").selectExpr(
        "message_id", "timestamp'2026-03-28' as received_at", "body")
    assert {r["message_id"]: r["reason"] for r in I.reject_bad_messages(rows).collect()} == {1: None, 2: "not_json"}
    assert [r["device_id"] for r in I.decode_messages(rows).where("message_id = 1").collect()] == ["b"]
