"""The zone store as an append-only command log folded with window functions.

Commands (create, update, delete) apply in ``seq`` order.  Every rule of the
zone API is decided per zone id, so the whole fold is partitioned by the
lower-cased zone id: one shuffle, then window functions over each zone's few
commands.  No zone id is hot (ids are fresh per create), so the partitioning
stays balanced even when one user owns a large share of the zones.

Statuses follow the zone API: 401 without a caller, 422 for an invalid body
(create/update), 404 when the addressed zone is not alive or not owned by
exactly the caller, 500 for a create whose caller is longer than 128
characters, else 201 / 200 / 204.  Only 200, 201 and 204 change the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.rules import zone_body_reason
from zonestream.schemas import ZONE_COLUMNS


def _supplied(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("fields_set"), field), F.lit(False))


def annotate_commands(commands: DataFrame) -> DataFrame:
    """Adds the state-free part of each command's outcome."""
    caller_ok = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    reason = zone_body_reason(F.col("op"), F.col("fields_set"), F.col("name"),
                              F.col("latitude"), F.col("longitude"), F.col("radius_meters"))
    body_checked = F.col("op").isin("create", "update")
    pre = (F.when(~caller_ok, F.lit(401))
           .when(body_checked & reason.isNotNull(), F.lit(422))
           .when((F.col("op") == "create") & (F.char_length("user_id") > config.USER_ID_MAX), F.lit(500))
           .when(F.col("op") == "create", F.lit(201)))
    return (commands
            .withColumn("zid", F.lower("geozone_id"))
            .withColumn("pre_status", pre))


def fold(commands: DataFrame) -> DataFrame:
    """All commands with ``status`` and, for successful creates and updates, the
    zone state after them (``s_*`` columns)."""
    cmds = annotate_commands(commands)
    by_zone = Window.partitionBy("zid")
    created = (F.col("op") == "create") & (F.col("pre_status") == 201)
    first_create = F.min(F.when(created, F.struct("seq", F.col("user_id").alias("owner")))).over(by_zone)
    cmds = cmds.select("*", first_create.alias("_fc"))
    cmds = cmds.select(*[c for c in cmds.columns if c != "_fc"],
                       F.col("_fc.seq").alias("create_seq"), F.col("_fc.owner").alias("owner"))
    owner_delete = ((F.col("op") == "delete") & (F.col("user_id") == F.col("owner"))
                    & (F.col("seq") > F.col("create_seq")))
    cmds = cmds.select("*", F.min(F.when(owner_delete, F.col("seq"))).over(by_zone).alias("delete_seq"))
    alive = (F.col("create_seq").isNotNull() & (F.col("seq") > F.col("create_seq"))
             & (F.col("delete_seq").isNull() | (F.col("seq") <= F.col("delete_seq"))))
    by_owner = alive & (F.col("user_id") == F.col("owner"))
    status = (F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
              .when(F.col("op") == "update", F.when(by_owner, F.lit(200)).otherwise(F.lit(404)))
              .when(F.col("op") == "delete",
                    F.when(by_owner & (F.col("seq") == F.col("delete_seq")), F.lit(204)).otherwise(F.lit(404)))
              .otherwise(F.lit(404)))
    cmds = cmds.withColumn("status", status)

    # Running zone state over the successful creates and updates of each zone.
    state_rows = (F.col("status") == 200) | ((F.col("status") == 201) & (F.col("seq") == F.col("create_seq")))
    ordered = Window.partitionBy("zid").orderBy("seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    is_create = F.col("op") == "create"
    radius2 = F.col("radius_meters").cast("decimal(10,2)")
    values = {"name": F.col("name"), "latitude": F.col("latitude"),
              "longitude": F.col("longitude"), "radius_meters": radius2}
    succ = cmds.where(state_rows)
    running = {}
    for field, value in values.items():
        given = F.when(is_create | _supplied(field), value)
        running[f"s_{field}"] = F.last(given, ignorenulls=True).over(upto)
        running[f"p_{field}"] = F.last(given, ignorenulls=True).over(before)
    running["s_created_at"] = F.first(F.when(is_create, F.col("at")), ignorenulls=True).over(upto)
    # One select, so that all running values share one window operator.
    succ = succ.select("*", *[c.alias(n) for n, c in running.items()])
    changed = (is_create | _supplied("latitude") | _supplied("longitude")
               | (_supplied("name") & ~F.col("name").eqNullSafe(F.col("p_name")))
               | (_supplied("radius_meters") & ~radius2.eqNullSafe(F.col("p_radius_meters"))))
    stamp = F.when(changed, F.col("at"))
    succ = succ.select("*", F.last(stamp, ignorenulls=True).over(upto).alias("s_updated_at"),
                       (is_create | (F.size("fields_set") > 0)).alias("starts_version"))
    state_cols = [c for c in succ.columns if c not in cmds.columns]
    rest = cmds.where(~state_rows)
    for c in state_cols:
        rest = rest.withColumn(c, F.lit(None).cast(succ.schema[c].dataType))
    return succ.unionByName(rest).drop(*[f"p_{f}" for f in values])


def _state(folded: DataFrame) -> list[Column]:
    return [F.col("zid").alias("geozone_id"), F.col("owner").alias("user_id"),
            F.col("s_name").alias("name"), F.col("s_latitude").alias("latitude"),
            F.col("s_longitude").alias("longitude"), F.col("s_radius_meters").alias("radius_meters"),
            F.col("s_created_at").alias("created_at"), F.col("s_updated_at").alias("updated_at")]


def command_status(folded: DataFrame) -> DataFrame:
    """Outcome of every command."""
    return folded.select("seq", "op", F.col("zid").alias("geozone_id"), "status")


def created_zones(folded: DataFrame) -> DataFrame:
    return folded.where((F.col("status") == 201) & (F.col("seq") == F.col("create_seq"))).select(
        "seq", F.col("zid").alias("geozone_id"), "user_id", F.col("name"), "latitude", "longitude",
        F.col("radius_meters").cast("decimal(10,2)").alias("radius_meters"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"))


def updated_zones(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("status") == 200).select(
        "seq", F.col("zid").alias("geozone_id"), F.col("s_name").alias("name"),
        F.col("s_latitude").alias("latitude"), F.col("s_longitude").alias("longitude"),
        F.col("s_radius_meters").alias("radius_meters"), F.col("s_updated_at").alias("updated_at"))


def deleted_zones(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("status") == 204).select(
        "seq", F.col("zid").alias("geozone_id"), "user_id", F.col("at").alias("deleted_at"))


def zone_versions(folded: DataFrame) -> DataFrame:
    """One row per zone state with its validity interval [valid_from, valid_to)."""
    starts = folded.where(F.col("starts_version") & F.col("s_name").isNotNull())
    deletes = folded.where(F.col("status") == 204).select(
        "zid", F.col("at").alias("deleted_at"))
    w = Window.partitionBy("zid").orderBy("seq")
    return (starts.join(deletes, "zid", "left")
            .withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_from", F.col("at"))
            .withColumn("valid_to", F.coalesce(F.lead("at").over(w), F.col("deleted_at")))
            .select(F.col("zid").alias("geozone_id"), "version", F.col("owner").alias("user_id"),
                    F.col("s_name").alias("name"), F.col("s_latitude").alias("latitude"),
                    F.col("s_longitude").alias("longitude"), F.col("s_radius_meters").alias("radius_meters"),
                    F.col("s_created_at").alias("created_at"), F.col("s_updated_at").alias("updated_at"),
                    "valid_from", "valid_to"))


def current_zones(folded: DataFrame) -> DataFrame:
    """The zone table after the log: the last state of every zone not deleted."""
    alive = folded.where(((F.col("status") == 200) | (F.col("status") == 201))
                         & F.col("s_name").isNotNull() & F.col("delete_seq").isNull())
    last = F.max_by(F.struct(*_state(folded)), F.col("seq"))
    return alive.groupBy("zid").agg(last.alias("z")).select("z.*").select(*ZONE_COLUMNS)


def zones_in_force(versions: DataFrame, at: Column) -> DataFrame:
    """Versions in force at instant ``at`` (a column, so it may vary per row)."""
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def zones_at_time(versions: DataFrame, t) -> DataFrame:
    """The zone table as it stood at instant ``t``."""
    return zones_in_force(versions, F.lit(t).cast("timestamp")).select(*ZONE_COLUMNS)


def validate_zones(commands: DataFrame) -> DataFrame:
    """Validity of every create and update body, with the first failing rule."""
    reason = zone_body_reason(F.col("op"), F.col("fields_set"), F.col("name"),
                              F.col("latitude"), F.col("longitude"), F.col("radius_meters"))
    return (commands.where(F.col("op").isin("create", "update"))
            .select("seq", "op", reason.isNull().alias("valid"), reason.alias("reason")))


def scan_zones(current: DataFrame) -> DataFrame:
    """The current zones in the API's read form (``id`` instead of geozone_id)."""
    return current.select(F.col("geozone_id").alias("id"), *[c for c in ZONE_COLUMNS if c != "geozone_id"])


# The fold as a DuckDB statement (a CTE over the view zone_commands): statuses from
# the first successful create and the first owner delete per zone, then the
# state after each successful command from the last supplied value per field.
ZONE_FOLD_CTE = r"""
cmds as (
  select *, lower(geozone_id) as zid,
    case when op in ('create', 'update') then (case
      when op = 'create' and not (list_contains(fields_set, 'name') and list_contains(fields_set, 'latitude')
           and list_contains(fields_set, 'longitude') and list_contains(fields_set, 'radius_meters'))
        then 'missing_field'
      when (list_contains(fields_set, 'name') and name is null)
           or (list_contains(fields_set, 'latitude') and latitude is null)
           or (list_contains(fields_set, 'longitude') and longitude is null)
           or (list_contains(fields_set, 'radius_meters') and radius_meters is null) then 'null_field'
      when list_contains(fields_set, 'name') and length(name) not between 1 and 255 then 'name'
      when list_contains(fields_set, 'latitude') and (isnan(latitude) or latitude not between -90 and 90)
        then 'latitude'
      when list_contains(fields_set, 'longitude') and (isnan(longitude) or longitude not between -180 and 180)
        then 'longitude'
      when list_contains(fields_set, 'radius_meters')
           and (radius_meters not between 1 and 50000 or radius_meters <> round(radius_meters, 2))
        then 'radius_meters'
    end) end as reason
  from zone_commands
),
pre as (
  select *, case when user_id is null or user_id = '' then 401
                 when reason is not null then 422
                 when op = 'create' and length(user_id) > 128 then 500
                 when op = 'create' then 201 end as pre_status
  from cmds
),
creates as (
  select zid, min(seq) as create_seq, arg_min(user_id, seq) as owner
  from pre where op = 'create' and pre_status = 201 group by zid
),
deletes as (
  select p.zid, min(p.seq) as delete_seq from pre p join creates c using (zid)
  where p.op = 'delete' and p.user_id = c.owner and p.seq > c.create_seq group by p.zid
),
status as (
  select p.*, c.create_seq, c.owner, d.delete_seq,
    case when p.pre_status is not null then p.pre_status
         when c.create_seq is not null and p.seq > c.create_seq
              and (d.delete_seq is null or p.seq <= d.delete_seq) and p.user_id = c.owner
           then case when p.op = 'update' then 200 when p.op = 'delete' and p.seq = d.delete_seq then 204 else 404 end
         else 404 end as status
  from pre p left join creates c using (zid) left join deletes d using (zid)
),
succ as (
  select * from status where status = 200 or (status = 201 and seq = create_seq)
),
state as (
  select *,
    last_value(case when op = 'create' or list_contains(fields_set, 'name') then name end ignore nulls)
      over w as s_name,
    last_value(case when op = 'create' or list_contains(fields_set, 'latitude') then latitude end ignore nulls)
      over w as s_latitude,
    last_value(case when op = 'create' or list_contains(fields_set, 'longitude') then longitude end ignore nulls)
      over w as s_longitude,
    last_value(case when op = 'create' or list_contains(fields_set, 'radius_meters')
      then cast(radius_meters as decimal(10, 2)) end ignore nulls) over w as s_radius,
    last_value(case when op = 'create' or list_contains(fields_set, 'name') then name end ignore nulls)
      over wp as p_name,
    last_value(case when op = 'create' or list_contains(fields_set, 'radius_meters')
      then cast(radius_meters as decimal(10, 2)) end ignore nulls) over wp as p_radius,
    min(case when op = 'create' then "at" end) over w as s_created_at
  from succ
  window w as (partition by zid order by seq rows between unbounded preceding and current row),
         wp as (partition by zid order by seq rows between unbounded preceding and 1 preceding)
),
stamped as (
  select *, last_value(case when op = 'create' or list_contains(fields_set, 'latitude')
      or list_contains(fields_set, 'longitude')
      or (list_contains(fields_set, 'name') and name is distinct from p_name)
      or (list_contains(fields_set, 'radius_meters') and cast(radius_meters as decimal(10, 2)) is distinct from p_radius)
      then "at" end ignore nulls) over (partition by zid order by seq rows between unbounded preceding and current row)
      as s_updated_at
  from state
),
versions as (
  select zid as geozone_id,
    cast(row_number() over (partition by zid order by seq) as int) as version,
    owner as user_id, s_name as name, s_latitude as latitude, s_longitude as longitude, s_radius as radius_meters,
    s_created_at as created_at, s_updated_at as updated_at, "at" as valid_from,
    coalesce(lead("at") over (partition by zid order by seq),
             (select d."at" from status d where d.zid = stamped.zid and d.status = 204)) as valid_to
  from stamped where op = 'create' or len(fields_set) > 0
),
current_zones as (
  select zid as geozone_id, owner as user_id, s_name as name, s_latitude as latitude, s_longitude as longitude,
    s_radius as radius_meters, s_created_at as created_at, s_updated_at as updated_at
  from stamped where delete_seq is null
  qualify row_number() over (partition by zid order by seq desc) = 1
)"""
