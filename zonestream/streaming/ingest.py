"""Streaming ingest: raw ingest messages to location events and alerts, and on to the sessions that get them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.sources import ingest as I
from zonestream.sources.hourly import land
from zonestream.sources.sinks import first_landed, write_batch
from zonestream.streaming import delivery as D
from zonestream.streaming.runner import run_until_caught_up

TRACKED = ("message_id long, pos int, geozone_id string, type string, device_id string, user_id string, "
           "received_at timestamp")


def take_messages(batch: DataFrame, batch_id: int, versions_of: Callable[[DataFrame], DataFrame], out: str,
                  events: bool = True) -> DataFrame | None:
    """Decode, accept or reject, match and write one micro-batch of messages; returns its events as written.

    ``versions_of(batch)`` returns the zone versions to match against; alerts
    use the versions in force at each message's received_at, so a replay gives
    the same rows whatever the wall clock.  Re-delivered messages are dropped,
    however late they come.  Writes, idempotently: quarantine, locations and
    alerts (two outputs) and per-message counts.
    """
    from zonestream.plans.ingest import accepted_messages, events_table, ingest_events as match_accepted, message_counts

    batch = first_landed(batch, f"{out}/landed", I.MESSAGE_KEY, batch_id)
    write_batch(I.quarantined_messages(batch), f"{out}/quarantine", batch_id)
    accepted = accepted_messages(batch, f"{out}/accepted/{batch_id}")
    elems, hits = match_accepted(accepted, versions_of(batch))
    write_batch(message_counts(accepted, elems, hits), f"{out}/message_stats", batch_id)
    if not events:
        return None
    table = events_table(elems, hits).checkpoint(eager=True)
    write_batch(table.where(F.col("type") == "location"), f"{out}/locations", batch_id)
    write_batch(table.where(F.col("type") == "alert"), f"{out}/alerts", batch_id)
    return table


def ingest_events(stream: DataFrame, versions_of: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                  events: bool = True, run=run_until_caught_up) -> None:
    """Turn messages into events and per-message counts, or with ``events`` false into counts alone."""
    run(stream, lambda batch, batch_id: take_messages(batch, batch_id, versions_of, out, events) and None, checkpoint)


def track(stream: DataFrame, stream_log: DataFrame, versions_of: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
          interval_ms: int = config.THROTTLE_INTERVAL_MS, run=run_until_caught_up) -> None:
    """The whole service: messages become events, and ``{out}/deliveries`` counts the sessions that get each of them.

    Location events are thinned for each device in order of arrival, message and place in the message.
    """
    def take(messages: DataFrame, batch_id: int) -> set[int]:
        events = take_messages(messages, batch_id, versions_of, out)
        hours = land(events.select(*TRACKED.replace(",", "").split()[::2]), f"{out}/events", batch_id)
        return D.thin_hours(messages.sparkSession, out, TRACKED, hours, batch_id, interval_ms, ("message_id", "pos"))

    D.with_sessions(stream, stream_log, out, checkpoint, "deliveries", take,
                    lambda spark, hours: D.deliveries(spark, out, TRACKED, hours), run)
