"""Streaming queries: each reads the landed tables of ``data_dir`` as streams,
runs until it has caught up with everything available (micro-batches of bounded
bytes), and returns the table it maintains.  Outputs and
checkpoints live in a fresh folder under the cluster's shared folder; passing
the same ``out`` again resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.operators.zonemerge import stored_zones
from zonestream.session import ensure_checkpoint_dir, run_dir
from zonestream.sources.hourly import read_hours
from zonestream.sources.sinks import read_or_empty
from zonestream.sources.tables import read_table_stream
from zonestream.streaming import delivery as SD
from zonestream.streaming import ingest as SI
from zonestream.streaming import positions as SP
from zonestream.streaming import zones as SZ
from zonestream.streaming.runner import run_until_caught_up

FRESH = ("request_id long, pos int, device_id string, latitude double, longitude double, ts timestamp, "
         "received_at timestamp, age_us long")
LATEST = "device_id string, latitude double, longitude double, ts timestamp, received_at timestamp"
EVENTS = ("message_id long, pos int, type string, device_id string, latitude double, longitude double, "
          "ts timestamp, user_id string, geozone_id string, geozone_name string")
COUNTS = "message_id long, processed long, skipped_stale long, alerts long"
SENT = "seq long, device_id string, received_at timestamp"
ROUTED = "seq long, user_id string, socket_id string"
ALERTS = ("request_id long, pos int, user_id string, device_id string, geozone_id string, geozone_name string, "
          "latitude double, longitude double, ts timestamp")
TRACKED = ("message_id long, pos int, type string, device_id string, geozone_id string, user_id string, "
           "recipients long")
DELIVERED = "seq long, type string, device_id string, user_id string, recipients long"


def _names(schema: str) -> list[str]:
    return schema.replace(",", "").split()[::2]


def _start(spark: SparkSession, name: str, out: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return out or run_dir(spark, name)


def stream_validate_positions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_validate_positions", out)
    SP.validate_positions(read_table_stream(spark, data_dir, "device_positions"), out, f"{out}/_checkpoint")
    return read_or_empty(spark, f"{out}/fresh", FRESH).select(*_names(FRESH))


def stream_latest_positions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_latest_positions", out)
    SP.latest_positions(read_table_stream(spark, data_dir, "device_positions"), out, f"{out}/_checkpoint")
    return read_or_empty(spark, f"{out}/latest", LATEST).select(*_names(LATEST))


def _versions(spark: SparkSession, data_dir: str, out: str):
    """Zone versions for each micro-batch, from a store that follows the command log."""
    return SZ.versions_from_log(lambda: read_table_stream(spark, data_dir, "zone_commands"), f"{out}/zones",
                                f"{out}/_checkpoint_zones")


def stream_positions_to_alerts(spark: SparkSession, data_dir: str, out: str | None = None,
                               run=run_until_caught_up) -> DataFrame:
    """``run`` decides whether the job ends with its input or goes on (``streaming.runner.run_every``)."""
    out = _start(spark, "stream_positions_to_alerts", out)
    SP.positions_to_alerts(read_table_stream(spark, data_dir, "device_positions"), _versions(spark, data_dir, out), out,
                           f"{out}/_checkpoint", run=run)
    return read_or_empty(spark, f"{out}/alerts", ALERTS).select(*_names(ALERTS))


def stream_live_tracking(spark: SparkSession, data_dir: str, out: str | None = None, run=run_until_caught_up) -> DataFrame:
    """``run`` decides whether the job ends with its input or goes on (``streaming.runner.run_every``)."""
    out = _start(spark, "stream_live_tracking", out)
    SI.track(read_table_stream(spark, data_dir, "ingest_messages"), read_table_stream(spark, data_dir, "session_log"),
             _versions(spark, data_dir, out), out, f"{out}/_checkpoint", run=run)
    return read_hours(spark, f"{out}/deliveries", TRACKED).select(*_names(TRACKED))


def stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_ingest", out)
    SI.ingest_events(read_table_stream(spark, data_dir, "ingest_messages"), _versions(spark, data_dir, out),
                     out, f"{out}/_checkpoint")
    cols = _names(EVENTS)
    return (read_or_empty(spark, f"{out}/locations", EVENTS).select(*cols)
            .unionByName(read_or_empty(spark, f"{out}/alerts", EVENTS).select(*cols)))


def stream_message_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_message_stats", out)
    SI.ingest_events(read_table_stream(spark, data_dir, "ingest_messages"), _versions(spark, data_dir, out),
                     out, f"{out}/_checkpoint", events=False)
    return read_or_empty(spark, f"{out}/message_stats", COUNTS).select(*_names(COUNTS))


def stream_zone_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_zone_log", out)
    SZ.zone_log(read_table_stream(spark, data_dir, "zone_commands"), f"{out}/table", f"{out}/_checkpoint")
    return stored_zones(spark, f"{out}/table")


def stream_throttle(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_throttle", out)
    SD.throttle(read_table_stream(spark, data_dir, "channel_events"), out, f"{out}/_checkpoint")
    return read_hours(spark, f"{out}/sent", SENT).select(*_names(SENT))


def stream_active_sessions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_active_sessions", out)
    SD.session_table(read_table_stream(spark, data_dir, "session_log"), out, f"{out}/_checkpoint")
    return (SD.read_sessions(spark, out).where(F.col("closed_at").isNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))


def stream_route_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_route_alerts", out)
    SD.route_alerts(read_table_stream(spark, data_dir, "channel_events"), read_table_stream(spark, data_dir, "session_log"),
                    out, f"{out}/_checkpoint")
    return read_hours(spark, f"{out}/routed", ROUTED).select(*_names(ROUTED))


def stream_deliver_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _start(spark, "stream_deliver_events", out)
    SD.deliver(read_table_stream(spark, data_dir, "channel_events"), read_table_stream(spark, data_dir, "session_log"),
               out, f"{out}/_checkpoint")
    return read_hours(spark, f"{out}/deliveries", DELIVERED).select(*_names(DELIVERED))
