"""Streaming landing of position reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.operators import positions as P
from zonestream.operators.geofence import geofence_hits_asof
from zonestream.sources.sinks import first_landed, keep_greatest, read_back, write_batch
from zonestream.streaming.runner import run_until_caught_up


def land_reports(batch: DataFrame, batch_id: int, out: str, max_age_us: int = config.MAX_AGE_US) -> DataFrame:
    """Land one micro-batch of reports: drop copies, however late they come, quarantine invalid reports with
    the reason, and return the fresh ones as written.  Age is measured against each report's own received_at."""
    new = first_landed(batch.select(*P.STORED_COLUMNS), f"{out}/landed", P.REPORT_KEY, batch_id)
    checked = P.with_validity(new)
    write_batch(checked.where(~F.col("valid")).select(*P.STORED_COLUMNS, "reject_reason"), f"{out}/quarantine", batch_id)
    fresh = (checked.where("valid")
             .withColumn("age_us", F.unix_micros("received_at") - F.unix_micros("ts"))
             .where(P.fresh_condition(max_age_us))
             .select("request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us"))
    write_batch(fresh, f"{out}/fresh", batch_id)
    return read_back(fresh, f"{out}/fresh/batch_id={batch_id}")


def validate_positions(stream: DataFrame, out: str, checkpoint: str,
                       max_age_us: int = config.MAX_AGE_US, run=run_until_caught_up) -> None:
    """Keep the fresh reports at ``{out}/fresh``."""
    run(stream, lambda batch, batch_id: land_reports(batch, batch_id, out, max_age_us) and None, checkpoint)


def positions_to_alerts(stream: DataFrame, versions_of: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                        max_age_us: int = config.MAX_AGE_US, run=run_until_caught_up) -> None:
    """Location events of all fresh reports, and an alert for every zone version in force at a report's arrival
    that contains it.  ``versions_of(batch)`` gives the zone versions of a micro-batch's times."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = land_reports(batch, batch_id, out, max_age_us)
        write_batch(P.location_events(fresh), f"{out}/locations", batch_id)
        alerts = geofence_hits_asof(fresh, versions_of(fresh))
        write_batch(alerts.select("request_id", "pos", "user_id", "device_id", "geozone_id", "geozone_name",
                                  "latitude", "longitude", "ts"), f"{out}/alerts", batch_id)

    run(stream, handle, checkpoint)


def latest_positions(stream: DataFrame, out: str, checkpoint: str,
                     max_age_us: int = config.MAX_AGE_US, run=run_until_caught_up) -> None:
    """Maintain the last received fresh position per device at ``{out}/latest``.

    The table itself is the state: each micro-batch is reduced to one report per
    device, the one with the greatest (received_at, request_id, pos), and merged
    into it.  Copies and older reports never win.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (P.with_validity(batch.select(*P.STORED_COLUMNS)).where("valid")
                 .where(F.unix_micros("received_at") - F.unix_micros("ts") <= F.lit(max_age_us)))
        keep_greatest(f"{out}/latest", fresh.select("device_id", "latitude", "longitude", "ts", "received_at", "request_id", "pos"),
                      ["device_id"], ["received_at", "request_id", "pos"])

    run(stream, handle, checkpoint)
