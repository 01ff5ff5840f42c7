"""Landed position reports: de-duplication, validation, event time, freshness
and the per-device and per-hour reports built on them.

A report is identified by ``(request_id, pos)``; re-landed copies are
identical rows.  Because copies are identical, every row-wise rule (validity,
age) gives the same answer on each copy, so the jobs filter first and
de-duplicate afterwards: only surviving rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.dedup import one_row_per_key
from zonestream.functions.rules import location_reject_reason
from zonestream.functions.timefmt import age_us, utc_hour, with_device_time

REPORT_KEY = ["request_id", "pos"]
STORED_COLUMNS = ["request_id", "pos", "device_id", "latitude", "longitude", "ts_raw", "received_at"]


def one_per_report(df: DataFrame) -> DataFrame:
    """One row per report key (copies are identical rows)."""
    return one_row_per_key(df, REPORT_KEY)


def distinct_reports(positions: DataFrame) -> DataFrame:
    """One row per report with its stored columns unchanged."""
    return one_row_per_key(positions.select(*STORED_COLUMNS), REPORT_KEY)


def with_event_time(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Adds ``ts`` (instant of ts_raw; received_at when ts_raw is null; null when
    unparsable), ``ts_ok`` and the parse details ``naive`` / ``offset_minutes``."""
    parsed = with_device_time(positions, "ts_raw", "_t_", tz)
    return (parsed
            .withColumn("ts_ok", F.col("ts_raw").isNull() | F.col("_t_ok"))
            .withColumn("ts", F.when(F.col("ts_raw").isNull(), F.col("received_at")).otherwise(F.col("_t_ts")))
            .withColumnRenamed("_t_naive", "naive")
            .withColumnRenamed("_t_offset_minutes", "offset_minutes")
            .drop("_t_ok", "_t_ts"))


def with_validity(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Adds ts, valid and reject_reason to landed rows (copies not removed)."""
    timed = with_event_time(positions, tz)
    reason = location_reject_reason(F.col("device_id"), F.col("latitude"), F.col("longitude"), F.col("ts_ok"))
    return timed.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def validate_locations(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Every distinct report with ``valid`` and the first failing rule as ``reject_reason``."""
    return (with_validity(positions.select(*STORED_COLUMNS), tz)
            .select(*STORED_COLUMNS, "ts", "valid", "reject_reason")
            .transform(one_per_report))


def split_quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reason)."""
    return validated.where("valid"), validated.where("not valid")


def default_timestamp(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Event time of every distinct report; a missing timestamp defaults to the
    report's own arrival time, so that reruns agree."""
    return (with_event_time(positions.select(*STORED_COLUMNS), tz)
            .select(*REPORT_KEY, "ts", F.col("ts_raw").isNull().alias("defaulted"))
            .transform(one_per_report))


def normalize_tz(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Parsable timestamp texts with the offset applied: naive flag, offset in
    minutes (the zone's offset for naive local time) and the UTC instant."""
    return (with_event_time(positions.select(*REPORT_KEY, "ts_raw", "received_at"), tz)
            .where(F.col("ts_raw").isNotNull() & F.col("ts_ok"))
            .select(*REPORT_KEY, "ts_raw", "naive", "offset_minutes", "ts")
            .transform(one_per_report))


def valid_reports(positions: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Distinct valid reports with ts and ``age_us`` (received_at minus ts)."""
    return (with_validity(positions.select(*STORED_COLUMNS), tz)
            .where("valid")
            .withColumn("age_us", age_us(F.col("received_at"), F.col("ts")))
            .select("request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us")
            .transform(one_per_report))


def fresh_condition(max_age_us: int = config.MAX_AGE_US):
    """Fresh: at most ``max_age_us`` old at arrival; future reports are fresh."""
    return F.col("age_us") <= F.lit(max_age_us)


def drop_stale(positions: DataFrame, max_age_us: int = config.MAX_AGE_US,
               tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Valid distinct reports no older than ``max_age_us`` at arrival."""
    timed = (with_validity(positions.select(*STORED_COLUMNS), tz)
             .where("valid")
             .withColumn("age_us", age_us(F.col("received_at"), F.col("ts")))
             .where(fresh_condition(max_age_us)))
    return (timed.select("request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us")
            .transform(one_per_report))


def location_events(fresh: DataFrame) -> DataFrame:
    """One location event per fresh report, with or without zone hits."""
    return fresh.select("request_id", "pos", F.lit("location").alias("type"),
                        "device_id", "latitude", "longitude", "ts")


OUTCOMES = ["device_id", "latitude", "longitude", "timestamp", "stale", "fresh"]


def reject_reasons(positions: DataFrame, max_age_us: int = config.MAX_AGE_US,
                   tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Count of distinct reports per outcome; all six outcomes are present."""
    spark = positions.sparkSession
    outcome = F.coalesce(
        F.col("reject_reason"),
        F.when(age_us(F.col("received_at"), F.col("ts")) <= F.lit(max_age_us), F.lit("fresh")).otherwise(F.lit("stale")))
    counted = (with_validity(positions.select(*STORED_COLUMNS), tz)
               .select(*REPORT_KEY, outcome.alias("outcome"))
               .transform(one_per_report)
               .groupBy("outcome").agg(F.count(F.lit(1)).alias("reports")))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (names.join(counted, "outcome", "left")
            .select("outcome", F.coalesce("reports", F.lit(0)).cast("long").alias("reports")))


def lateness_profile(valid: DataFrame, max_age_us: int = config.MAX_AGE_US) -> DataFrame:
    """Per UTC hour of arrival: valid reports, fresh, stale, future, over an hour late."""
    return (valid.groupBy(utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("age_us") <= max_age_us).alias("fresh"),
                 F.count_if(F.col("age_us") > max_age_us).alias("stale"),
                 F.count_if(F.col("age_us") < 0).alias("future"),
                 F.count_if(F.col("age_us") > 3_600_000_000).alias("late_1h")))


def device_activity(valid: DataFrame, max_age_us: int = config.MAX_AGE_US) -> DataFrame:
    """Per device: valid, fresh and stale counts and the span of its times."""
    return (valid.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("age_us") <= max_age_us).alias("fresh"),
                 F.count_if(F.col("age_us") > max_age_us).alias("stale"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.max("received_at").alias("last_received_at")))


def latest_positions(fresh: DataFrame) -> DataFrame:
    """Last received fresh report per device (arrival order; ties by the
    greater request_id, then pos).  A partial aggregate, so a hot device is
    combined map-side before the shuffle."""
    order = F.struct("received_at", "request_id", "pos")
    best = F.max_by(F.struct("latitude", "longitude", "ts", "received_at"), order)
    return (fresh.groupBy("device_id").agg(best.alias("b"))
            .select("device_id", "b.latitude", "b.longitude", "b.ts", "b.received_at"))


# The parse and validity of distinct reports as a DuckDB statement (a CTE over
# the view device_positions), stated independently of the Spark code above.
REPORTS_PARSED_CTE = r"""
reports as (
  select distinct request_id, pos, device_id, latitude, longitude, ts_raw, received_at from device_positions
),
cut as (
  select *,
    coalesce(regexp_full_match(ts_raw,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|z|[+-]\d{2}:\d{2})?'), false)
      and substr(ts_raw, 18, 2) < '60' as shape,
    try_strptime(substr(ts_raw, 1, 19), '%Y-%m-%dT%H:%M:%S') as wall,
    try_cast(rpad(regexp_extract(ts_raw, '^.{19}\.(\d{1,6})', 1), 6, '0') as bigint) as frac_us,
    regexp_extract(ts_raw, '(Z|z|[+-]\d{2}:\d{2})$', 1) as zone
  from reports
),
zoned as (
  select *,
    case when zone = '' then null when zone in ('Z', 'z') then 0
         else (case when substr(zone, 1, 1) = '-' then -1 else 1 end)
              * (try_cast(substr(zone, 2, 2) as int) * 60 + try_cast(substr(zone, 5, 2) as int)) end as zone_min,
    epoch_us(wall) + frac_us as wall_us
  from cut
),
timed as (
  select *,
    case when not shape or wall is null then null
         when zone = '' then epoch_us(timezone('Europe/Kyiv', wall + to_microseconds(frac_us)))
         when zone in ('Z', 'z') then wall_us
         when zone_min is not null and try_cast(substr(zone, 2, 2) as int) < 24 and try_cast(substr(zone, 5, 2) as int) < 60
           then wall_us - zone_min * 60000000::bigint
    end as parsed_us
  from zoned
),
checked as (
  select *,
    ts_raw is null or parsed_us is not null as ts_ok,
    case when ts_raw is null then epoch_us(received_at) else parsed_us end as ts_us,
    case
      when device_id is null or length(device_id) not between 1 and 100 then 'device_id'
      when latitude is null or isnan(latitude) or latitude not between -90 and 90 then 'latitude'
      when longitude is null or isnan(longitude) or longitude not between -180 and 180 then 'longitude'
      when not (ts_raw is null or parsed_us is not null) then 'timestamp'
    end as reject_reason
  from timed
)"""
