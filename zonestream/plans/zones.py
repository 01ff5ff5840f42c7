"""Queries over the zone command log and zone read requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.operators import overlap as O
from zonestream.operators import zonelog as Z
from zonestream.operators.zonelog import ZONE_FOLD_CTE
from zonestream.operators import zonereads as R
from zonestream.operators.sessions import resolve_user
from zonestream.plans import common
from zonestream.session import ensure_checkpoint_dir, run_dir
from zonestream.sources.sinks import read_back, write_table
from zonestream.sources.tables import read_table

# Instants used when a query is asked "as of" a time without one.
DEFAULT_ZONES_AT = "2026-03-28 12:00:00Z"
DEFAULT_MERGE_CUT = "2026-03-28 00:00:00Z"


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_commands")


def zone_command_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Outcome of every command as the zone API answers it; written to ``out``."""
    out = out or run_dir(spark, "zone_command_status")
    status = Z.command_status(common.zone_fold(spark, data_dir))
    write_table(status, out)
    return read_back(status, out)


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.validate_zones(_commands(spark, data_dir))


def zone_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.created_zones(common.zone_fold(spark, data_dir))


def zone_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.updated_zones(common.zone_fold(spark, data_dir))


def zone_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.deleted_zones(common.zone_fold(spark, data_dir))


def zones_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.current_zones(spark, data_dir)


def zone_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.zone_versions(spark, data_dir)


def zones_at_time(spark: SparkSession, data_dir: str, t: str = DEFAULT_ZONES_AT) -> DataFrame:
    return Z.zones_at_time(common.zone_versions(spark, data_dir), t)


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.scan_zones(common.current_zones(spark, data_dir))


def zone_point(spark: SparkSession, data_dir: str) -> DataFrame:
    from zonestream.functions import geo

    z = common.current_zones(spark, data_dir)
    x, y, zz = geo.ecef(F.col("latitude"), F.col("longitude"))
    return z.select("geozone_id", geo.wkt_point(F.col("latitude"), F.col("longitude")).alias("wkt"),
                    x.alias("x"), y.alias("y"), zz.alias("z"))


def zone_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-side defaults applied to every create body of the log."""
    from zonestream.operators.zonedefaults import apply_defaults

    creates = _commands(spark, data_dir).where(F.col("op") == "create")
    return apply_defaults(creates)


def zone_log_apply(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole zone job: writes the outcome of every command, the zone versions and
    the current zone table under ``out``; returns the current table as written.
    Rerunning on the same log rewrites the same tables."""
    out = out or run_dir(spark, "zone_log_apply")
    folded = common.zone_fold(spark, data_dir)
    write_table(folded, f"{out}/fold")
    folded = read_back(folded, f"{out}/fold")
    write_table(Z.command_status(folded), f"{out}/outcomes")
    write_table(Z.zone_versions(folded), f"{out}/versions")
    current = Z.current_zones(folded)
    write_table(current, f"{out}/current")
    return read_back(current, f"{out}/current")


def zone_incremental_merge(spark: SparkSession, data_dir: str, cut: str = DEFAULT_MERGE_CUT,
                           out: str | None = None) -> DataFrame:
    """Build the current table from the commands before ``cut``, then merge the
    slice from ``cut`` on in place; returns the merged table as stored."""
    from zonestream.operators.zonemerge import merge_slice

    out = out or run_dir(spark, "zone_incremental_merge")
    commands = _commands(spark, data_dir)
    t = F.lit(cut).cast("timestamp")
    earlier = commands.where(F.col("at") < t)
    merge_slice(spark, out, earlier)
    return merge_slice(spark, out, commands.where(F.col("at") >= t))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_requests")


def user_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_zones(_requests(spark, data_dir), common.zone_versions(spark, data_dir))


def user_zone_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_zone_by_id(_requests(spark, data_dir), common.zone_versions(spark, data_dir))


def zone_read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir)
    versions = common.zone_versions(spark, data_dir)
    return R.zone_read_status(req, R.user_zones(req, versions), R.user_zone_by_id(req, versions))


def zone_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_popups(_requests(spark, data_dir), user_zone_by_id(spark, data_dir))


def initial_view(spark: SparkSession, data_dir: str) -> DataFrame:
    users = resolve_user(read_table(spark, data_dir, "session_log"))
    return R.initial_view(users, common.current_zones(spark, data_dir))


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.zone_overlap_pairs(common.current_zones(spark, data_dir))


def zone_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    zones = common.current_zones(spark, data_dir).checkpoint(eager=True)
    return O.zone_overlap_groups(zones, O.zone_overlap_pairs(zones))



# DuckDB statements of what the zone queries return, over views named after
# the landed tables (the fold itself is stated beside the fold code).
ZONE_COMMAND_STATUS_SQL = "with " + ZONE_FOLD_CTE + """
select seq, op, zid as geozone_id, status from status"""

VALIDATE_ZONES_SQL = "with " + ZONE_FOLD_CTE + """
select seq, op, reason is null as valid, reason from cmds where op in ('create', 'update')"""

ZONES_CURRENT_SQL = "with " + ZONE_FOLD_CTE + """
select * from current_zones"""

ZONE_VERSIONS_SQL = "with " + ZONE_FOLD_CTE + """
select * from versions"""

ZONES_AT_TIME_SQL = "with " + ZONE_FOLD_CTE + """
select geozone_id, user_id, name, latitude, longitude, radius_meters, created_at, updated_at from versions
where valid_from <= timestamptz '2026-03-28 12:00:00+00'
  and (valid_to is null or timestamptz '2026-03-28 12:00:00+00' < valid_to)"""

ZONE_CREATE_SQL = "with " + ZONE_FOLD_CTE + """
select seq, zid as geozone_id, user_id, name, latitude, longitude, cast(radius_meters as decimal(10, 2)) as radius_meters,
       "at" as created_at, "at" as updated_at
from status where op = 'create' and status = 201"""

ZONE_UPDATE_SQL = "with " + ZONE_FOLD_CTE + """
select seq, zid as geozone_id, s_name as name, s_latitude as latitude, s_longitude as longitude,
       s_radius as radius_meters, s_updated_at as updated_at
from stamped where status = 200"""

ZONE_DELETE_SQL = "with " + ZONE_FOLD_CTE + """
select seq, zid as geozone_id, user_id, "at" as deleted_at from status where status = 204"""

SCAN_ZONES_SQL = "with " + ZONE_FOLD_CTE + """
select geozone_id as id, user_id, name, latitude, longitude, radius_meters, created_at, updated_at from current_zones"""

USER_ZONES_SQL = "with " + ZONE_FOLD_CTE + """
select r.request_id, cast(row_number() over (partition by r.request_id order by v.created_at desc, v.geozone_id) as int)
       as rank, v.geozone_id, v.name, v.latitude, v.longitude, v.radius_meters, v.created_at
from zone_requests r join versions v on v.user_id = r.user_id
where r.kind = 'list' and r.user_id <> '' and v.valid_from <= r."at" and (v.valid_to is null or r."at" < v.valid_to)"""

USER_ZONE_BY_ID_SQL = "with " + ZONE_FOLD_CTE + """
select r.request_id, v.geozone_id, v.name, v.latitude, v.longitude, v.radius_meters, v.created_at, v.updated_at
from zone_requests r join versions v on v.user_id = r.user_id and v.geozone_id = lower(r.geozone_id)
where r.kind = 'get' and r.user_id <> '' and v.valid_from <= r."at" and (v.valid_to is null or r."at" < v.valid_to)"""

ZONE_POPUPS_SQL = "with " + ZONE_FOLD_CTE + """,
found as (
  select r.request_id, v.name, v.radius_meters
  from zone_requests r join versions v on v.user_id = r.user_id and v.geozone_id = lower(r.geozone_id)
  where r.kind = 'get' and r.user_id <> '' and v.valid_from <= r."at" and (v.valid_to is null or r."at" < v.valid_to)
)
select r.request_id, f.name as title,
       coalesce(printf('%.2fm', f.radius_meters), 'Failed to load geozone details.') as details
from zone_requests r left join found f using (request_id) where r.kind = 'get'"""

INITIAL_VIEW_SQL = "with " + ZONE_FOLD_CTE + """,
users as (
  select distinct coalesce(nullif(query_user_id, ''), nullif(header_user_id, '')) as user_id
  from session_log where kind = 'connect'
),
newest as (
  select user_id, latitude, longitude from current_zones
  qualify row_number() over (partition by user_id order by created_at desc, geozone_id) = 1
)
select u.user_id, coalesce(n.latitude, 46.4825) as latitude, coalesce(n.longitude, 30.7233) as longitude,
       case when n.user_id is null then 11 else 12 end as zoom
from users u left join newest n using (user_id) where u.user_id is not null"""

