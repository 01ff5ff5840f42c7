"""Fan-out parsing, throttle, sessions and routing against DuckDB statements,
plus hand-built edge cases and a plain sequential session simulation."""

import datetime as dt

import pytest

from conftest import assert_same_rows, norm_rows
from zonestream.operators import sessions as SS
from zonestream.operators import throttle as TH
from zonestream.plans import delivery as Q

CASES = [
    ("parse_events", Q.PARSE_EVENTS_SQL),
    ("throttle_locations", Q.THROTTLE_LOCATIONS_SQL),
    ("throttle_summary", Q.THROTTLE_SUMMARY_SQL),
    ("event_labels", Q.EVENT_LABELS_SQL),
    ("recent_alerts", Q.RECENT_ALERTS_SQL),
    ("alert_latency", Q.ALERT_LATENCY_SQL),
    ("resolve_user", Q.RESOLVE_USER_SQL),
    ("session_intervals", Q.SESSION_INTERVALS_SQL),
    ("active_sessions", Q.ACTIVE_SESSIONS_SQL),
    ("peak_sessions", Q.PEAK_SESSIONS_SQL),
    ("route_alerts", Q.ROUTE_ALERTS_SQL),
    ("undelivered_alerts", Q.UNDELIVERED_ALERTS_SQL),
    ("route_locations", Q.ROUTE_LOCATIONS_SQL),
    ("deliver_events", Q.DELIVER_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), sql, sf001)


def _ms(spark, ms_list, device="d1"):
    base = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)
    rows = [(i + 1, device, base + dt.timedelta(milliseconds=ms)) for i, ms in enumerate(ms_list)]
    return spark.createDataFrame(rows, "seq long, device_id string, received_at timestamp")


@pytest.mark.parametrize("arrivals,sent", [
    ([1000, 1100, 1400], [1000, 1400]),
    ([1000, 1100, 1400, 1599, 1600], [1000, 1400, 1600]),
    ([0, 199, 200], [0, 200]),
    ([0, 0, 200], [0, 200]),
])
def test_throttle_edges(spark, arrivals, sent):
    got = TH.throttle_locations(_ms(spark, arrivals), 200).collect()
    base = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc).timestamp()
    got_ms = sorted(round((r["received_at"].replace(tzinfo=dt.timezone.utc).timestamp() - base) * 1000) for r in got)
    assert got_ms == sent


def test_throttle_off_and_negative(spark):
    df = _ms(spark, [0, 10, 20])
    assert TH.throttle_locations(df, 0).count() == 3
    assert TH.throttle_locations(df, -5).count() == 3


def simulate_sessions(log):
    """Connection manager replayed row by row."""
    open_, out = {}, []
    for r in sorted(log, key=lambda r: r["seq"]):
        user = (r["query_user_id"] or None) or (r["header_user_id"] or None)
        if r["kind"] == "connect" and user is not None:
            open_.setdefault((user, r["socket_id"]), r["at"])
        elif r["kind"] == "disconnect" and user is not None and (user, r["socket_id"]) in open_:
            out.append((user, r["socket_id"], open_.pop((user, r["socket_id"])), r["at"], "disconnect"))
        elif r["kind"] == "send_failed":
            for key in [k for k in open_ if k[1] == r["socket_id"]]:
                out.append((key[0], key[1], open_.pop(key), r["at"], "send_failed"))
    out += [(u, s, at, None, None) for (u, s), at in open_.items()]
    cols = ["user_id", "socket_id", "connected_at", "closed_at", "close_kind"]
    return [dict(zip(cols, o)) for o in out]


def test_sessions_equal_simulation(spark, sf001):
    from zonestream.sources.tables import read_table

    log = [r.asDict() for r in read_table(spark, sf001, "session_log").collect()]
    cols = ["user_id", "socket_id", "connected_at", "closed_at", "close_kind"]
    want = norm_rows(simulate_sessions(log), cols)
    got = norm_rows([r.asDict() for r in Q.session_intervals(spark, sf001).collect()], cols)
    assert got == want


def test_session_edges(spark):
    t = [dt.datetime(2026, 3, 28, 0, 0, i, tzinfo=dt.timezone.utc) for i in range(10)]
    # Made-up connection log: two sockets of one user, a repeated connect, a
    # close of an unknown socket, a failed send and a connection without user.
    rows = [
        (1, t[0], "connect", "ws1", "u1", None),
        (2, t[1], "connect", "ws2", None, "u1"),
        (3, t[2], "connect", "ws1", "u1", None),
        (4, t[3], "disconnect", "ws9", "u1", None),
        (5, t[4], "send_failed", "ws2", None, None),
        (6, t[5], "connect", "ws3", "", ""),
        (7, t[6], "disconnect", "ws1", "u1", None),
    ]
    log = spark.createDataFrame(rows, "seq long, at timestamp, kind string, socket_id string, "
                                      "query_user_id string, header_user_id string")
    got = sorted((r["socket_id"], r["close_kind"]) for r in SS.session_intervals(log).collect())
    assert got == [("ws1", "disconnect"), ("ws2", "send_failed")]
    assert [r["rejected"] for r in SS.resolve_user(log).where("socket_id = 'ws3'").collect()] == [True]


def test_one_key_and_one_hour_are_split(spark):
    """All rows have one key and lie in one second; sums and previous rows are right, and no run holds them all."""
    from pyspark.sql import functions as F

    from zonestream.operators import sequences as SQ

    rows = spark.range(4000).select(F.lit("k").alias("k"), ((F.col("id") * 7919) % 4000).alias("n"))
    runs = SQ.in_runs(rows, ["k", "n"]).groupBy("_run").count().collect()
    assert len(runs) > 4 and max(r["count"] for r in runs) < 1500
    for by in (["k"], []):
        got = SQ.running_sum(rows, by, ["n"], F.col("n"), "upto").collect()
        assert len(got) == 4000 and all(r["upto"] == r["n"] * (r["n"] + 1) // 2 for r in got)
    got = SQ.with_previous(rows, "k", ["n"], ["n"]).collect()
    assert len(got) == 4000 and all((r["prev"]["n"] if r["prev"] else -1) == r["n"] - 1 for r in got)


def test_endless_burst_over_many_batches(spark):
    """A device that never pauses is thinned right across Arrow batches."""
    from pyspark.sql import functions as F

    from zonestream.operators.throttle import throttle_locations

    events = spark.range(30_000).select(F.col("id").alias("seq"), F.lit("d").alias("device_id"),
                                        F.timestamp_micros(F.col("id") * 70_000).alias("received_at"))
    assert {r["seq"] for r in throttle_locations(events).collect()} == set(range(0, 30_000, 3))
