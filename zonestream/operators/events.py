"""Reports built on zone hits: per-report results, per-zone and per-user
counts, daily alert volumes, zone entries and dwell time.

Every aggregate here is a partial (map-side combined) aggregate, so a hot zone,
user or device is reduced before its rows are shuffled.  Distinct counts are
planned by Spark as a two-level aggregate on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.functions import geo
from zonestream.functions.timefmt import US_PER_DAY, utc_day, utc_hour
from zonestream.operators.sequences import running_sum, with_previous

REPORT_KEY = ["request_id", "pos"]


def location_results(valid: DataFrame, hits: DataFrame, fresh_col: str = "fresh") -> DataFrame:
    """One row per valid report: whether a location event is emitted and the
    sorted list of its alerts (empty, never null, when stale or without hits).

    ``valid`` carries ``request_id, pos`` and a boolean ``fresh_col``; ``hits``
    are the report's zone pairs.  Grouping is per report, so a group holds
    only the zones around one point.
    """
    per_report = (hits.groupBy(*REPORT_KEY)
                  .agg(F.array_sort(F.collect_list(F.struct("geozone_id", "user_id", "geozone_name")))
                       .alias("hit_list")))
    empty = F.array().cast("array<struct<geozone_id:string,user_id:string,geozone_name:string>>")
    return (valid.select(*REPORT_KEY, F.col(fresh_col).alias("has_event"))
            .join(per_report, REPORT_KEY, "left")
            .select(*REPORT_KEY, "has_event",
                    F.when(F.col("has_event"), F.coalesce("hit_list", empty)).otherwise(empty).alias("alerts")))


def zone_hit_counts(zones: DataFrame, hits: DataFrame) -> DataFrame:
    """Per current zone: hits and distinct devices inside (0, 0 without hits)."""
    per_zone = hits.groupBy("geozone_id").agg(F.count(F.lit(1)).alias("hits"),
                                             F.count_distinct("device_id").alias("devices"))
    return (zones.select("geozone_id", "user_id").join(per_zone, "geozone_id", "left")
            .select("geozone_id", "user_id", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("devices", F.lit(0)).alias("devices")))


def user_alert_counts(zones: DataFrame, hits: DataFrame) -> DataFrame:
    """Per zone owner: alerts, zones hit and distinct devices (0s without hits)."""
    per_user = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts"),
                                           F.count_distinct("geozone_id").alias("zones_hit"),
                                           F.count_distinct("device_id").alias("devices"))
    owners = zones.select("user_id").distinct()
    return (owners.join(per_user, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ["alerts", "zones_hit", "devices"]]))


def alerts_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day of arrival and zone owner: alerts, distinct zones and devices."""
    return (alerts.groupBy(utc_day(F.col("received_at")).alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("geozone_id").alias("zones"),
                 F.count_distinct("device_id").alias("devices")))


TRACK_ORDER = ["ts", "received_at", "request_id", "pos"]


def device_trips(valid: DataFrame, silence_minutes: float = 15) -> DataFrame:
    """Trips of each device: its reports in order of time, cut where over ``silence_minutes`` lie between two.

    The distance is summed over consecutive reports of a trip.
    """
    points = valid.select("device_id", *TRACK_ORDER, "latitude", "longitude")
    prev = with_previous(points, "device_id", TRACK_ORDER, ["ts", "latitude", "longitude"]).drop("_run")
    gap = F.unix_micros("ts") - F.unix_micros("prev.ts")
    starts = F.col("prev").isNull() | (gap > int(silence_minutes * 60_000_000))
    step = geo.distance_m(geo.ecef(F.col("latitude"), F.col("longitude")),
                          geo.ecef(F.col("prev.latitude"), F.col("prev.longitude")))
    steps = prev.select(*points.columns, starts.cast("int").alias("starts"), F.when(~starts, step).otherwise(0.0).alias("step"))
    trips = running_sum(steps, ["device_id"], TRACK_ORDER, F.col("starts"), "trip")
    order, place = F.struct(*TRACK_ORDER), F.struct("latitude", "longitude")
    return (trips.groupBy("device_id", "trip")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("reports"),
                 F.min_by(place, order).alias("first"), F.max_by(place, order).alias("last"), F.sum("step").alias("distance_m"))
            .select("device_id", "started_at", "ended_at", "reports",
                    *[F.col(f"{end}.{c}").alias(f"{name}_{c}") for end, name in (("first", "start"), ("last", "end"))
                      for c in ("latitude", "longitude")], "distance_m"))


def with_previous_report(fresh: DataFrame) -> DataFrame:
    """Fresh reports with ``prev`` = (request_id, pos, ts, latitude, longitude) of the device's previous
    report in (ts, received_at, request_id, pos) order.  A hot device spreads over many tasks."""
    place = [c for c in ("latitude", "longitude") if c in fresh.columns]
    return with_previous(fresh.select("device_id", *TRACK_ORDER, *place), "device_id", TRACK_ORDER,
                         ["request_id", "pos", "ts", *place]).drop("_run")


def _with_previous_inside(fresh: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits with ``prev_ts``, the time of the device's previous report, and ``prev_inside``: whether that was in the same zone.

    Hits can outnumber the reports by far.  Where they were matched with the previous report's
    place at hand, they carry both already; else they are joined with themselves.
    """
    columns = [*REPORT_KEY, "geozone_id", "device_id", "ts"]
    if "prev_inside" in hits.columns:
        return hits.select(*columns, F.col("prev.ts").alias("prev_ts"), "prev_inside")
    prev = with_previous_report(fresh).select(
        *REPORT_KEY, F.col("prev.request_id").alias("prev_request_id"), F.col("prev.pos").alias("prev_pos"),
        F.col("prev.ts").alias("prev_ts"))
    inside_before = hits.select(F.col("request_id").alias("prev_request_id"), F.col("pos").alias("prev_pos"),
                                "geozone_id", F.lit(True).alias("_inside"))
    return (hits.select(*columns).join(prev, REPORT_KEY)
            .join(inside_before, ["prev_request_id", "prev_pos", "geozone_id"], "left")
            .select(*columns, "prev_ts", F.coalesce("_inside", F.lit(False)).alias("prev_inside")))


def zone_entry_events(fresh: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits whose report's predecessor (same device) was not inside the same zone."""
    return (_with_previous_inside(fresh, hits).where(~F.col("prev_inside"))
            .select("device_id", "geozone_id", "request_id", "pos", "ts"))


def _inside_steps(fresh: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits with ``since``: the time of the device's previous report where that was in the same zone, else null."""
    return _with_previous_inside(fresh, hits).select(
        "device_id", "geozone_id", "ts", F.when(F.col("prev_inside"), F.col("prev_ts")).alias("since"))


def zone_dwell_time(fresh: DataFrame, hits: DataFrame) -> DataFrame:
    """Per (device, zone): hits, and seconds spent inside summed over steps
    between consecutive reports that are both inside the zone."""
    step_us = F.unix_micros("ts") - F.unix_micros("since")
    return (_inside_steps(fresh, hits).groupBy("device_id", "geozone_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 (F.coalesce(F.sum(step_us), F.lit(0)) / 1e6).alias("dwell_seconds")))


def zone_dwell_by_day(fresh: DataFrame, hits: DataFrame) -> DataFrame:
    """The hits and seconds of :func:`zone_dwell_time` by UTC day, with steps split at midnight.

    A day that a step only spans has 0 hits.
    """
    began = F.coalesce("since", "ts")
    days = F.sequence(utc_day(began), utc_day(F.col("ts")))
    parts = (_inside_steps(fresh, hits)
             .select("device_id", "geozone_id", "ts", began.alias("began"), F.explode(days).alias("day")))
    midnight = F.unix_date("day").cast("long") * US_PER_DAY
    part_us = (F.least(F.unix_micros("ts"), midnight + US_PER_DAY) - F.greatest(F.unix_micros("began"), midnight))
    return (parts.groupBy("device_id", "geozone_id", "day")
            .agg(F.sum((F.col("day") == utc_day(F.col("ts"))).cast("long")).alias("hits"),
                 (F.sum(part_us) / 1e6).alias("dwell_seconds")))
