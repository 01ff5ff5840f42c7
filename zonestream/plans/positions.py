"""Queries over landed position reports and their zone matches.

Each function takes a SparkSession and the folder holding the landed tables
and returns a DataFrame; the job functions also write their outputs under the
shared folder of the cluster (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream import config
from zonestream.operators import events as E
from zonestream.operators import geofence as G
from zonestream.operators import positions as P
from zonestream.operators import sketches as S
from zonestream.operators.positions import REPORTS_PARSED_CTE
from zonestream.operators.zonelog import ZONE_FOLD_CTE
from zonestream.plans import common
from zonestream.session import run_dir
from zonestream.sources.sinks import BATCH_CODEC, computed_once, read_back, write_batch, write_table


def distinct_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed reports with re-landed copies removed; written to ``out`` (a fresh
    folder under the shared folder by default) and read back."""
    out = out or run_dir(spark, "distinct_reports")
    df = P.distinct_reports(common.positions(spark, data_dir))
    write_table(df, out)
    return read_back(df, out)


def validate_locations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every distinct report with validity and reason; rejects are written to a quarantine."""
    out = out or run_dir(spark, "validate_locations")
    validated = P.validate_locations(common.positions(spark, data_dir))
    write_table(validated, f"{out}/checked")
    checked = read_back(validated, f"{out}/checked")
    _, rejects = P.split_quarantine(checked)
    write_table(rejects, f"{out}/quarantine")
    return checked


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_timestamp(common.positions(spark, data_dir))


def normalize_tz(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalize_tz(common.positions(spark, data_dir))


def drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.fresh_reports(spark, data_dir)


def location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.location_events(common.fresh_reports(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reject_reasons(common.positions(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lateness_profile(common.valid_reports(spark, data_dir))


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.device_activity(common.valid_reports(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_positions(common.fresh_reports(spark, data_dir))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geofence_hits(common.fresh_reports(spark, data_dir), common.current_zones(spark, data_dir))


def _hits_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geofence_hits_asof(common.fresh_reports(spark, data_dir), common.zone_versions(spark, data_dir))


def geofence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh reports x current zones, point within radius on the WGS84 spheroid."""
    return _hits(spark, data_dir).select("request_id", "pos", "geozone_id", "user_id")


def geofence_match_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh reports x zone versions in force at each report's arrival."""
    return _hits_asof(spark, data_dir).select("request_id", "pos", "geozone_id", "version", "user_id",
                                              "geozone_name")


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.build_alerts(_hits(spark, data_dir))


def location_results(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = computed_once(common.valid_reports(spark, data_dir).withColumn("fresh", P.fresh_condition()),
                          run_dir(spark, "location_results"))
    return E.location_results(valid, G.geofence_hits(valid.where("fresh"), common.current_zones(spark, data_dir)))


def zone_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.zone_hit_counts(common.current_zones(spark, data_dir), _hits(spark, data_dir))


def user_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.user_alert_counts(common.current_zones(spark, data_dir), _hits(spark, data_dir))


def alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.alerts_daily(_hits_asof(spark, data_dir))


def _fresh_and_hits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fresh reports with their predecessors, and their zones with whether the predecessor was inside too."""
    tracks = E.with_previous_report(common.fresh_reports(spark, data_dir))
    return tracks, G.geofence_hits(tracks, common.current_zones(spark, data_dir), also="prev")


def zone_entry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.zone_entry_events(*_fresh_and_hits(spark, data_dir))


def zone_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.zone_dwell_time(*_fresh_and_hits(spark, data_dir))


def zone_dwell_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily presence: hits and seconds of each device in each zone, by UTC day."""
    return E.zone_dwell_by_day(*_fresh_and_hits(spark, data_dir))


def approx_devices_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_devices_per_zone(_hits(spark, data_dir))


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.device_trips(common.valid_reports(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_lateness_quantiles(common.valid_reports(spark, data_dir))


def approx_zone_hits_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.heavy_hitter_zones(_hits(spark, data_dir))


def positions_to_alerts(spark: SparkSession, data_dir: str, out: str | None = None,
                        batch_id: int = 0) -> DataFrame:
    """Whole position job.

    Reads the landed reports with their schema and parses each distinct
    report once into ``{out}/reports``, partitioned by outcome: the
    ``rejected`` partition is the quarantine (with the reason), ``stale`` and
    ``fresh`` the valid reports.  From the fresh partition it writes one
    location event per report (``{out}/locations``) and one alert per
    (report, zone version in force at its arrival) containing it
    (``{out}/alerts``).  Every output is written as batch ``batch_id``;
    rerunning a batch replaces it.  Returns the alerts as written.
    """
    out = out or run_dir(spark, "positions_to_alerts")
    checked = (P.with_validity(common.positions(spark, data_dir).select(*P.STORED_COLUMNS))
               .withColumn("age_us", F.unix_micros("received_at") - F.unix_micros("ts"))
               .withColumn("outcome", F.when(~F.col("valid"), F.lit("rejected"))
                           .when(P.fresh_condition(config.MAX_AGE_US), F.lit("fresh"))
                           .otherwise(F.lit("stale")))
               .select(*P.STORED_COLUMNS, "ts", "age_us", "reject_reason", "outcome")
               .transform(P.one_per_report))
    reports = f"{out}/reports/batch_id={int(batch_id)}"
    (checked.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", BATCH_CODEC)
     .partitionBy("outcome").parquet(reports))
    fresh = (spark.read.schema(checked.schema).parquet(reports).where(F.col("outcome") == "fresh")
             .select("request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at", "age_us"))
    write_batch(P.location_events(fresh), f"{out}/locations", batch_id)
    alerts = (G.geofence_hits_asof(fresh, common.zone_versions(spark, data_dir))
              .select("request_id", "pos", "user_id", "device_id", "geozone_id", "geozone_name",
                      "latitude", "longitude", "ts"))
    write_batch(alerts, f"{out}/alerts", batch_id)
    return spark.read.parquet(f"{out}/alerts").where(F.col("batch_id") == batch_id).drop("batch_id")


# DuckDB statements of what the position queries return, over views named
# after the landed tables; the parse of the reports is stated beside the
# validation code.
VALIDATE_LOCATIONS_SQL = "with " + REPORTS_PARSED_CTE + r"""
select request_id, pos, device_id, latitude, longitude, ts_raw, received_at, make_timestamp(ts_us) as ts,
       reject_reason is null as valid, reject_reason
from checked"""

DROP_STALE_SQL = "with " + REPORTS_PARSED_CTE + r"""
select request_id, pos, device_id, latitude, longitude, make_timestamp(ts_us) as ts, received_at,
       epoch_us(received_at) - ts_us as age_us
from checked where reject_reason is null and epoch_us(received_at) - ts_us <= 10000000"""

NORMALIZE_TZ_SQL = "with " + REPORTS_PARSED_CTE + r"""
select request_id, pos, ts_raw, zone = '' as naive,
       cast((wall_us - parsed_us) / 60000000 as int) as offset_minutes, make_timestamp(parsed_us) as ts
from checked where ts_raw is not null and parsed_us is not null"""

REJECT_REASONS_SQL = "with " + REPORTS_PARSED_CTE + r""",
outcomes as (
  select coalesce(reject_reason,
                  case when epoch_us(received_at) - ts_us <= 10000000 then 'fresh' else 'stale' end) as outcome
  from checked
),
names(outcome) as (values ('device_id'), ('latitude'), ('longitude'), ('timestamp'), ('stale'), ('fresh'))
select n.outcome, count(o.outcome) as reports from names n left join outcomes o using (outcome) group by n.outcome"""

LATENESS_PROFILE_SQL = "with " + REPORTS_PARSED_CTE + r""",
v as (select *, epoch_us(received_at) - ts_us as age from checked where reject_reason is null)
select make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) as hour, count(*) as reports,
       count(*) filter (where age <= 10000000) as fresh, count(*) filter (where age > 10000000) as stale,
       count(*) filter (where age < 0) as future, count(*) filter (where age > 3600000000) as late_1h
from v group by 1"""

DEVICE_ACTIVITY_SQL = "with " + REPORTS_PARSED_CTE + r""",
v as (select *, epoch_us(received_at) - ts_us as age from checked where reject_reason is null)
select device_id, count(*) as reports, count(*) filter (where age <= 10000000) as fresh,
       count(*) filter (where age > 10000000) as stale, make_timestamp(min(ts_us)) as first_ts,
       make_timestamp(max(ts_us)) as last_ts, max(received_at) as last_received_at
from v group by device_id"""

LATEST_POSITIONS_SQL = "with " + REPORTS_PARSED_CTE + r""",
f as (select * from checked where reject_reason is null and epoch_us(received_at) - ts_us <= 10000000)
select device_id, arg_max(latitude, (received_at, request_id, pos)) as latitude,
       arg_max(longitude, (received_at, request_id, pos)) as longitude,
       make_timestamp(arg_max(ts_us, (received_at, request_id, pos))) as ts, max(received_at) as received_at
from f group by device_id"""

GEOFENCE_MATCH_SQL = "with " + ZONE_FOLD_CTE + "," + REPORTS_PARSED_CTE + r""",
fresh as (
  select request_id, pos, latitude, longitude from checked
  where reject_reason is null and epoch_us(received_at) - ts_us <= 10000000
),
pe as (
  select request_id, pos,
    6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) as n, latitude, longitude from fresh
),
ze as (
  select geozone_id, user_id, radius_meters,
    6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) as n, latitude, longitude
  from current_zones
)
select pe.request_id, pe.pos, ze.geozone_id, ze.user_id from pe, ze
where (pe.n * cos(radians(pe.latitude)) * cos(radians(pe.longitude))
       - ze.n * cos(radians(ze.latitude)) * cos(radians(ze.longitude))) ^ 2
    + (pe.n * cos(radians(pe.latitude)) * sin(radians(pe.longitude))
       - ze.n * cos(radians(ze.latitude)) * sin(radians(ze.longitude))) ^ 2
    + (pe.n * (1 - 0.0066943799901413165) * sin(radians(pe.latitude))
       - ze.n * (1 - 0.0066943799901413165) * sin(radians(ze.latitude))) ^ 2
    <= (2 * 6371008.8 * sin(cast(ze.radius_meters as double) / (2 * 6371008.8))) ^ 2"""

# Containment of fresh reports in zones as a plain range join: the squared
# chord between earth-centred points against the chord of the radius.
HITS_CTE = r"""
fresh_reports as (
  select request_id, pos, device_id, latitude, longitude, make_timestamp(ts_us) as ts, received_at,
    6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) as n
  from checked where reject_reason is null and epoch_us(received_at) - ts_us <= 10000000
),
zone_points as (
  select *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * sin(radians(latitude)) ^ 2) as n from versions
),
asof_hits as (
  select f.request_id, f.pos, f.device_id, f.latitude, f.longitude, f.ts, f.received_at,
         z.geozone_id, z.version, z.user_id, z.name as geozone_name, z.valid_to is null as current_zone
  from fresh_reports f join zone_points z
    on (f.n * cos(radians(f.latitude)) * cos(radians(f.longitude))
        - z.n * cos(radians(z.latitude)) * cos(radians(z.longitude))) ^ 2
     + (f.n * cos(radians(f.latitude)) * sin(radians(f.longitude))
        - z.n * cos(radians(z.latitude)) * sin(radians(z.longitude))) ^ 2
     + (f.n * (1 - 0.0066943799901413165) * sin(radians(f.latitude))
        - z.n * (1 - 0.0066943799901413165) * sin(radians(z.latitude))) ^ 2
     <= (2 * 6371008.8 * sin(cast(z.radius_meters as double) / (2 * 6371008.8))) ^ 2
),
hits as (select * from asof_hits where current_zone),
in_force as (
  select a.* from asof_hits a join versions v using (geozone_id, version)
  where v.valid_from <= a.received_at and (v.valid_to is null or a.received_at < v.valid_to)
)"""

_HITS = "with " + ZONE_FOLD_CTE + "," + REPORTS_PARSED_CTE + "," + HITS_CTE

LOCATION_EVENTS_SQL = "with " + REPORTS_PARSED_CTE + r"""
select request_id, pos, 'location' as type, device_id, latitude, longitude, make_timestamp(ts_us) as ts
from checked where reject_reason is null and epoch_us(received_at) - ts_us <= 10000000"""

DEFAULT_TIMESTAMP_SQL = "with " + REPORTS_PARSED_CTE + r"""
select request_id, pos, make_timestamp(ts_us) as ts, ts_raw is null as defaulted from checked"""

BUILD_ALERTS_SQL = _HITS + """
select request_id, pos, 'alert' as type, user_id, device_id, geozone_id, geozone_name, latitude, longitude, ts
from hits"""

GEOFENCE_MATCH_ASOF_SQL = _HITS + """
select request_id, pos, geozone_id, version, user_id, geozone_name from in_force"""

ZONE_HIT_COUNTS_SQL = _HITS + """
select z.geozone_id, z.user_id, count(h.request_id) as hits, count(distinct h.device_id) as devices
from current_zones z left join hits h using (geozone_id) group by z.geozone_id, z.user_id"""

USER_ALERT_COUNTS_SQL = _HITS + """
select o.user_id, count(h.request_id) as alerts, count(distinct h.geozone_id) as zones_hit,
       count(distinct h.device_id) as devices
from (select distinct user_id from current_zones) o left join hits h using (user_id) group by o.user_id"""

ALERTS_DAILY_SQL = _HITS + """
select cast(make_timestamp(epoch_us(received_at) // 86400000000 * 86400000000) as date) as day, user_id,
       count(*) as alerts, count(distinct geozone_id) as zones, count(distinct device_id) as devices
from in_force group by 1, 2"""
