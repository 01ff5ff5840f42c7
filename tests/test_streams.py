"""Streaming jobs: the input is landed as several files, the job is stopped
after the first one and restarted on the same checkpoint, and the final output
must equal the batch query over the whole table."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import norm_rows
from zonestream.operators.zonemerge import stored_outcomes, stored_versions, stored_zones
from zonestream.plans import delivery, positions, zones
from zonestream.sources.hourly import land, read_hours
from zonestream.sources.tables import read_table, read_table_stream
from zonestream.streaming import delivery as SD
from zonestream.streaming import positions as SP
from zonestream.streaming import zones as SZ
from zonestream.streaming.runner import run_every


def land_in_parts(src: str, folder: str, order_col: str, parts: int = 3, repeat_rows: int = 50):
    """Split a table into ``parts`` files by ``order_col``; the first rows of
    each later part are also appended to the part before, so copies of a row
    arrive in different micro-batches."""
    table = pq.read_table(src).sort_by(order_col)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        chunk = table.slice(lo, hi - lo)
        if i + 1 < parts and repeat_rows:
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(hi, min(repeat_rows, n - hi))])
        path = os.path.join(folder, f"part-{i}.parquet")
        files.append((path, chunk))
    return files


def _rows(df, cols):
    return norm_rows([r.asDict() for r in df.collect()], cols)


def _run_in_two_steps(files, landing, run):
    os.makedirs(landing, exist_ok=True)
    pq.write_table(files[0][1], files[0][0])
    run()
    for path, chunk in files[1:]:
        pq.write_table(chunk, path)
    run()


def test_validate_positions_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    files = land_in_parts(f"{sf001}/device_positions.parquet", landing, "received_at")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_steps(files, landing, lambda: SP.validate_positions(
        read_table_stream(spark, landing, "device_positions", landing=True), out, ck))
    cols = ["request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us"]
    got = spark.read.parquet(f"{out}/fresh").select(*cols)
    assert _rows(got, cols) == _rows(positions.drop_stale(spark, sf001), cols)


def test_validate_positions_newest_first(spark, sf0001, tmp_path):
    """Late files, and copies that land hours apart, lose and repeat nothing."""
    landing = str(tmp_path / "landing")
    files = land_in_parts(f"{sf0001}/device_positions.parquet", landing, "received_at")[::-1]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_steps(files, landing, lambda: SP.validate_positions(
        read_table_stream(spark, landing, "device_positions", landing=True), out, ck))
    cols = ["request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us"]
    got = spark.read.parquet(f"{out}/fresh").select(*cols)
    assert _rows(got, cols) == _rows(positions.drop_stale(spark, sf0001), cols)


@pytest.mark.parametrize("folder", [False, True])
def test_stream_reads_a_file_or_a_folder(spark, sf0001, tmp_path, folder):
    table = pq.read_table(f"{sf0001}/device_positions.parquet")
    path = tmp_path / "device_positions.parquet"
    if folder:
        path.mkdir()
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), path / "part-0.parquet")
        pq.write_table(table.slice(half), path / "part-1.parquet")
    else:
        pq.write_table(table, path)
    got = count_latest(spark, str(tmp_path))
    assert got == positions.latest_positions(spark, sf0001).count() > 0


def count_latest(spark, folder):
    from zonestream.plans import streams

    return streams.stream_latest_positions(spark, folder).count()


def test_latest_positions_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    files = land_in_parts(f"{sf001}/device_positions.parquet", landing, "received_at")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_steps(files, landing, lambda: SP.latest_positions(
        read_table_stream(spark, landing, "device_positions", landing=True), out, ck))
    cols = ["device_id", "latitude", "longitude", "ts", "received_at"]
    got = spark.read.parquet(f"{out}/latest").select(*cols)
    assert _rows(got, cols) == _rows(positions.latest_positions(spark, sf001), cols)


@pytest.mark.parametrize("order", [1, -1])
def test_throttle_restart(spark, sf0001, tmp_path, order):
    """Files in order of arrival, and the newest first."""
    landing = str(tmp_path / "landing")
    files = land_in_parts(f"{sf0001}/channel_events.parquet", landing, "seq", repeat_rows=0)[::order]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_steps(files, landing, lambda: SD.throttle(
        read_table_stream(spark, landing, "channel_events", landing=True), out, ck))
    cols = ["seq", "device_id", "received_at"]
    got = read_hours(spark, f"{out}/sent", "seq long, device_id string, received_at timestamp")
    assert _rows(got, cols) == _rows(delivery.throttle_locations(spark, sf0001), cols)


def test_late_event_changes_what_is_sent_hours_later(spark, tmp_path):
    """A burst that runs over two full hours is thinned anew from its start once its first event arrives."""
    step, start = 150_000, 3_600_000_000 * 500_000 - 60_000
    times = [start + i * step for i in range(2 * 3_600_000_000 // step + 3)]
    events = spark.createDataFrame([(i, "location", "d", None, t) for i, t in enumerate(times)],
                                   "seq long, type string, device_id string, user_id string, us long").select(
        "seq", "type", "device_id", "user_id", F.timestamp_micros("us").alias("received_at"))
    out = str(tmp_path)
    for batch_id, part in enumerate(["seq > 0", "seq = 0"]):
        hours = land(events.where(part), f"{out}/events", batch_id)
        SD.thin_hours(spark, out, SD.EVENTS, hours, batch_id, 200)
    got = {r["seq"] for r in read_hours(spark, f"{out}/sent", "seq long").collect()}
    assert got == set(range(0, len(times), 2))


@pytest.mark.parametrize("order", [1, -1])
def test_zone_log_restart(spark, sf001, tmp_path, order):
    landing = str(tmp_path / "landing")
    files = land_in_parts(f"{sf001}/zone_commands.parquet", landing, "seq", repeat_rows=0)[::order]
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_in_two_steps(files, landing, lambda: SZ.zone_log(
        read_table_stream(spark, landing, "zone_commands", landing=True), table, ck))
    for got, want in ((stored_zones(spark, table), zones.zones_current(spark, sf001)),
                      (stored_outcomes(spark, table), zones.zone_command_status(spark, sf001)),
                      (stored_versions(spark, table), zones.zone_versions(spark, sf001))):
        assert _rows(got, want.columns) == _rows(want, want.columns)


def test_either_stream_may_come_first(spark, sf0001, tmp_path):
    """All events land before the first row of the session log, and of each the newest half first."""
    folders = {name: str(tmp_path / name) for name in ("channel_events", "session_log")}
    files = {name: land_in_parts(f"{sf0001}/{name}.parquet", folder, "seq", 2, 0)[::-1] for name, folder in folders.items()}
    for folder in folders.values():
        os.makedirs(folder)
    out = str(tmp_path / "out")
    for name in folders:
        for path, rows in files[name]:
            pq.write_table(rows, path)
            streams = [read_table_stream(spark, folders[n], n, landing=True) for n in folders]
            SD.deliver(*streams, f"{out}/deliver", f"{out}/deliver-ck")
            SD.route_alerts(*streams, f"{out}/route", f"{out}/route-ck")
    want = delivery.deliver_events(spark, sf0001)
    got = read_hours(spark, f"{out}/deliver/deliveries", "seq long, type string, device_id string, user_id string, recipients long")
    assert _rows(got, want.columns) == _rows(want, want.columns)
    want = delivery.route_alerts(spark, sf0001)
    got = read_hours(spark, f"{out}/route/routed", "seq long, user_id string, socket_id string")
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_continuous_run_stops_and_resumes(spark, sf0001, tmp_path):
    """The job goes on while files keep landing, ends when asked to, and a later run takes up where it was."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    files = land_in_parts(f"{sf0001}/device_positions.parquet", landing, "received_at")[::-1]
    pq.write_table(files[0][1], files[0][0])
    versions = SZ.versions_from_log(lambda: read_table_stream(spark, sf0001, "zone_commands"), f"{out}/zones", f"{out}/zones-ck")

    def run(batches: int) -> None:
        def stopped() -> bool:
            done = len(list((tmp_path / "ck" / "commits").glob("[0-9]*"))) if (tmp_path / "ck").exists() else 0
            if done == 1 and not os.path.exists(files[1][0]):
                pq.write_table(files[1][1], files[1][0])  # lands while the job runs
            return done >= batches

        SP.positions_to_alerts(read_table_stream(spark, landing, "device_positions", landing=True), versions, out,
                               str(tmp_path / "ck"), run=run_every("1 second", stopped, 0.2))

    run(2)
    pq.write_table(files[2][1], files[2][0])
    run(3)
    want = positions.positions_to_alerts(spark, sf0001)
    assert _rows(spark.read.parquet(f"{out}/alerts"), want.columns) == _rows(want, want.columns)
    assert spark.read.parquet(f"{out}/locations").count() == positions.drop_stale(spark, sf0001).count()


def test_live_tracking_equals_plain_restatement(spark, sf0001):
    from zonestream.plans import ingest, streams

    arrived = {r["message_id"]: r["received_at"] for r in read_table(spark, sf0001, "ingest_messages").collect()}
    sessions = delivery.session_intervals(spark, sf0001).collect()
    events = [r.asDict() | {"at": arrived[r["message_id"]]} for r in ingest.ingest_to_events(spark, sf0001).collect()]
    last, want = {}, []
    for e in sorted(events, key=lambda e: (e["at"], e["message_id"], e["pos"])):
        if e["type"] == "location":
            if e["device_id"] in last and e["at"] - last[e["device_id"]] < dt.timedelta(milliseconds=200):
                continue
            last[e["device_id"]] = e["at"]
        e["recipients"] = sum(s["connected_at"] <= e["at"] and (s["closed_at"] is None or e["at"] < s["closed_at"])
                              and e["user_id"] in (None, s["user_id"]) for s in sessions)
        want.append(e)
    got = streams.stream_live_tracking(spark, sf0001)
    assert _rows(got, got.columns) == norm_rows(want, got.columns)


@pytest.mark.parametrize("query", ["stream_active_sessions", "stream_route_alerts", "stream_deliver_events",
                                   "stream_message_stats", "stream_ingest"])
def test_stream_queries_equal_batch(spark, sf0001, query):
    from zonestream.plans import ingest, streams

    batch = {
        "stream_route_alerts": delivery.route_alerts,
        "stream_deliver_events": delivery.deliver_events,
        "stream_message_stats": ingest.message_stats,
        "stream_ingest": ingest.ingest_to_events,
        "stream_active_sessions": lambda s, d: delivery.active_sessions(s, d, "2100-01-01 00:00:00"),
    }[query]
    got = getattr(streams, query)(spark, sf0001)
    assert _rows(got, got.columns) == _rows(batch(spark, sf0001).select(*got.columns), got.columns)


def test_waiting_files_are_taken_together(spark, sf0001, tmp_path):
    """A backlog of small files is one micro-batch, and each hour's keys are one file."""
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    os.makedirs(landing)
    for path, rows in land_in_parts(f"{sf0001}/device_positions.parquet", landing, "received_at", 5):
        pq.write_table(rows, path)
    SP.validate_positions(read_table_stream(spark, landing, "device_positions", landing=True), out, ck)
    assert len(list((tmp_path / "ck" / "commits").glob("[0-9]*"))) == 1
    hours = list((tmp_path / "out" / "landed" / "batch_id=0").glob("hour=*"))
    assert len(hours) > 1 and all(len(list(hour.glob("*.parquet"))) == 1 for hour in hours)


def test_latest_position_needs_no_state_beside_its_table(spark, sf0001, tmp_path):
    """Every bucket is one file, and an older report that comes late changes nothing."""
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    SP.latest_positions(read_table_stream(spark, sf0001, "device_positions"), out, ck)
    assert not (tmp_path / "ck" / "state").exists()
    buckets = list((tmp_path / "out" / "latest").glob("bucket=*"))
    assert buckets and all(len(list(bucket.glob("*.parquet"))) == 1 for bucket in buckets)
    cols = ["device_id", "latitude", "longitude", "ts", "received_at"]
    before = _rows(spark.read.parquet(f"{out}/latest"), cols)
    oldest = read_table(spark, sf0001, "device_positions").orderBy("received_at").limit(200)
    oldest.write.parquet(str(tmp_path / "late"))
    SP.latest_positions(read_table_stream(spark, str(tmp_path / "late"), "device_positions", landing=True), out, f"{ck}-late")
    assert _rows(spark.read.parquet(f"{out}/latest"), cols) == before
