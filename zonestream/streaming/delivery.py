"""Streaming delivery: which location events are sent, and which sessions get each event.

Events and session log rows land by hour and by socket.  Each micro-batch then
computes anew the hours that it touches: those of its events, and those from the
first of its session rows on.  Thinning goes on into the next hour only while an hour's
last sent events have changed.  So results depend on arrival times and log order alone,
not on the order in which files come or on which of the two streams is ahead.  In
a stream that runs in order, the hours touched are the newest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.timefmt import US_PER_HOUR
from zonestream.operators import delivery as D
from zonestream.operators import sessions as SS
from zonestream.operators.throttle import throttle_locations
from zonestream.sources import channels as C
from zonestream.sources.hourly import hour_number, hours_since, land, read_hours, replace_hours
from zonestream.sources.sinks import merge_into_buckets, read_or_empty, write_batch, write_table
from zonestream.streaming.runner import run_until_caught_up

LOG_BUCKETS = 64
SESSIONS = "user_id string, socket_id string, connected_at timestamp, closed_at timestamp, close_kind string"
EVENTS = "seq long, type string, device_id string, user_id string, received_at timestamp"


def thin_hours(spark: SparkSession, out: str, schema: str, hours: Iterable[int], batch_id: int, interval_ms: int,
               ids: tuple[str, ...] = ("seq",)) -> set[int]:
    """Bring the sent location events of some hours of ``{out}/events`` up to date at ``{out}/sent``.

    An hour follows from its own events and from what was sent less than the
    interval before it.  Returns all hours that were computed anew.  They are noted
    before anything is replaced, so that a micro-batch which runs again covers them all.
    """
    if interval_ms * 1000 > US_PER_HOUR:
        raise ValueError("the interval between sent events can't be over an hour")
    noted = read_or_empty(spark, f"{out}/thinned/batch_id={batch_id}", "hour int")
    todo, done = set(hours) | {r["hour"] for r in noted.collect()}, set()
    at_end = F.unix_micros("received_at") > (F.col("hour") + 1).cast("long") * US_PER_HOUR - max(interval_ms, 0) * 1000
    columns = [*ids, "device_id", "received_at"]

    def last_sent(sent: DataFrame) -> dict[int, object]:
        marks = sent.where(at_end).groupBy("hour").agg(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("mark"))
        return {r["hour"]: r["mark"] for r in marks.collect()}

    found = None
    while todo:
        events = read_hours(spark, f"{out}/events", schema, todo).where("type = 'location'").select(*columns)
        ahead = {h - 1 for h in todo} - todo
        before = read_hours(spark, f"{out}/sent", events.schema, ahead - done)
        if found is not None:
            before = before.unionByName(found.where(F.col("hour").isin(ahead & done)))
        sent = (throttle_locations(events.unionByName(before.where(at_end).select(*columns)), interval_ms, ids)
                .withColumn("hour", hour_number(F.col("received_at"))).where(F.col("hour").isin(todo)).checkpoint(eager=True))
        was, now = last_sent(read_hours(spark, f"{out}/sent", events.schema, todo)), last_sent(sent)
        found, done = sent if found is None else found.unionByName(sent), done | todo
        todo = {h + 1 for h in todo if was.get(h) != now.get(h)} - done
    if done:
        write_batch(spark.createDataFrame([(h,) for h in done], "hour int"), f"{out}/thinned", batch_id)
        replace_hours(found, f"{out}/sent", done)
    return done


def keep_sessions(log: DataFrame, out: str):
    """Merge session log rows into the intervals at ``{out}/sessions``; the time from which they may differ, or None.

    The rows of every socket are kept in buckets, so a late one lands in its place.
    """
    rows = (log.withColumn("bucket", F.pmod(F.xxhash64("socket_id"), F.lit(LOG_BUCKETS)).cast("int")).checkpoint(eager=True))
    since = rows.agg(F.min("at")).first()[0]
    if since is not None:
        intervals = SS.session_intervals(merge_into_buckets(f"{out}/log", rows, ["seq"]))
        write_table(intervals.withColumn("bucket", F.pmod(F.xxhash64("socket_id"), F.lit(LOG_BUCKETS)).cast("int")),
                    f"{out}/sessions", ["bucket"])
    return since


def read_sessions(spark: SparkSession, out: str, hours: Iterable[int] | None = None) -> DataFrame:
    """Session intervals, all or those that are open at some time in the span of ``hours``."""
    found = read_or_empty(spark, f"{out}/sessions", SESSIONS).select(*SESSIONS.replace(",", "").split()[::2])
    if hours is None:
        return found
    start, end = (F.timestamp_micros(F.lit(h * US_PER_HOUR)) for h in (min(hours), max(hours) + 1))
    return found.where((F.col("connected_at") < end) & (F.col("closed_at").isNull() | (F.col("closed_at") > start)))


def land_events(events: DataFrame, out: str, batch_id: int) -> list[int]:
    """Land the well-formed channel events of a micro-batch, quarantine the others, and return the hours."""
    parsed = C.parse_events(events).checkpoint(eager=True)
    write_batch(parsed.where(~F.col("ok")).select("seq", "channel", "received_at", "reason"), f"{out}/quarantine", batch_id)
    return land(parsed.where("ok").select(*EVENTS.replace(",", "").split()[::2]), f"{out}/events", batch_id)


def throttle(stream_events: DataFrame, out: str, checkpoint: str,
             interval_ms: int = config.THROTTLE_INTERVAL_MS, run=run_until_caught_up) -> None:
    """Keep the sent location events at ``{out}/sent``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        thin_hours(batch.sparkSession, out, EVENTS, land_events(batch, out, batch_id), batch_id, interval_ms)

    run(stream_events, handle, checkpoint)


def session_table(stream_log: DataFrame, out: str, checkpoint: str, run=run_until_caught_up) -> None:
    """Keep the session intervals of the log at ``{out}/sessions``."""
    run(stream_log, lambda batch, batch_id: keep_sessions(batch, out) and None, checkpoint)


def with_sessions(stream: DataFrame, stream_log: DataFrame, out: str, checkpoint: str, results: str,
                  take: Callable[[DataFrame, int], Iterable[int]], compute: Callable[[SparkSession, set[int]], DataFrame],
                  run=run_until_caught_up) -> None:
    """Keep a table of results that follow from a stream and from the session log, read as one query.

    ``take`` lands rows of the stream and returns the hours it touched; ``compute``
    gives the results of some hours, with a column ``hour``.
    """
    def one_side(rows: DataFrame, name: str, other: DataFrame, other_name: str) -> DataFrame:
        return rows.select(F.struct(*rows.columns).alias(name), F.lit(None).cast(other.schema).alias(other_name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.checkpoint(eager=True)
        since = keep_sessions(batch.where("session is not null").select("session.*"), out)
        hours = set(take(batch.where("row is not null").select("row.*"), batch_id))
        if since is not None:
            hours |= set(hours_since(spark, f"{out}/{results}", since))
        if hours:
            replace_hours(compute(spark, hours).checkpoint(eager=True), f"{out}/{results}", hours)

    both = one_side(stream, "row", stream_log, "session").unionByName(one_side(stream_log, "session", stream, "row"))
    run(both, handle, checkpoint)


def route_alerts(stream_events: DataFrame, stream_log: DataFrame, out: str, checkpoint: str, run=run_until_caught_up) -> None:
    """Keep, at ``{out}/routed``, each alert with the sessions of its user that are open when it arrives."""
    def compute(spark: SparkSession, hours: set[int]) -> DataFrame:
        alerts = read_hours(spark, f"{out}/events", EVENTS, hours).where("type = 'alert'")
        return D.route_alerts(alerts, read_sessions(spark, out, hours)).join(alerts.select("seq", "hour"), "seq")

    with_sessions(stream_events, stream_log, out, checkpoint, "routed", lambda rows, batch_id: land_events(rows, out, batch_id),
                  compute, run)


def deliveries(spark: SparkSession, out: str, schema: str, hours: set[int]) -> DataFrame:
    """Sent location events and alerts of some hours with ``recipients``: all open sessions, or those of the alert's user."""
    events, sessions = read_hours(spark, f"{out}/events", schema, hours), read_sessions(spark, out, hours)
    sent = read_hours(spark, f"{out}/sent", schema, hours).withColumn("type", F.lit("location"))
    counted = [SS.open_sessions_at(sessions, rows.withColumnRenamed("received_at", "t"), per_user)
               for rows, per_user in ((sent, False), (events.where("type = 'alert'"), True))]
    return counted[0].unionByName(counted[1]).withColumnRenamed("count", "recipients").drop("t")


def deliver(stream_events: DataFrame, stream_log: DataFrame, out: str, checkpoint: str,
            interval_ms: int = config.THROTTLE_INTERVAL_MS, run=run_until_caught_up) -> None:
    """Keep the deliveries of all well-formed channel events, location events thinned, at ``{out}/deliveries``."""
    def take(rows: DataFrame, batch_id: int) -> set[int]:
        return thin_hours(rows.sparkSession, out, EVENTS, land_events(rows, out, batch_id), batch_id, interval_ms)

    with_sessions(stream_events, stream_log, out, checkpoint, "deliveries", take,
                  lambda spark, hours: deliveries(spark, out, EVENTS, hours), run)
