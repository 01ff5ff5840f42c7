"""Queries over the raw ingest channel: decoding, acceptance, the whole ingest
job (events and alerts), per-message counts and the two event sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.timefmt import iso_utc, utc_hour, utc_minute
from zonestream.operators import geofence as G
from zonestream.operators.sequences import running_sum
from zonestream.plans import common
from zonestream.session import run_dir
from zonestream.sources import ingest as I
from zonestream.sources.sinks import computed_once, write_batch, write_table
from zonestream.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.decode_messages(_messages(spark, data_dir)).drop("ts")


def reject_bad_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Acceptance of every message; rejected bodies go unchanged to a quarantine."""
    out = out or run_dir(spark, "reject_bad_messages")
    parsed = I.parsed_messages(_messages(spark, data_dir))
    cols = ["message_id", "received_at", F.col("elements").cast("int").alias("elements"), "accepted", "reason"]
    write_table(parsed.select(*cols, "body"), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(checked.where(~F.col("accepted")).select("message_id", "received_at", "body", "reason"),
                f"{out}/quarantine")
    return checked.drop("body")


def accepted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.accepted_counts(_messages(spark, data_dir))


def ingest_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    p = I.reject_bad_messages(_messages(spark, data_dir))
    return (p.groupBy(utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("accepted"), F.col("elements"))), F.lit(0)).cast("long")
                 .alias("locations")))


def accepted_messages(messages: DataFrame, path: str) -> DataFrame:
    """Accepted messages with their typed elements, parsed once and stored at ``path``."""
    return computed_once(I.parsed_messages(messages).where("accepted").select("message_id", "received_at", "_elems"),
                         path)


def ingest_events(accepted: DataFrame, versions: DataFrame,
                  max_age_us: int = config.MAX_AGE_US) -> tuple[DataFrame, DataFrame]:
    """(elements of accepted messages with ``fresh``, alert pairs) for one input."""
    elems = (I.elements_of(accepted)
             .withColumn("fresh", (F.unix_micros("received_at") - F.unix_micros("ts")) <= F.lit(max_age_us)))
    pts = elems.where("fresh").select(
        F.col("message_id").alias("request_id"), "pos", "device_id", "latitude", "longitude", "ts", "received_at")
    hits = G.geofence_hits_asof(pts, versions).withColumnRenamed("request_id", "message_id")
    return elems, hits


def lost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that owners would have got, had the report not been dropped with its message or for its age."""
    path = run_dir(spark, "lost_alerts")
    messages = computed_once(I.parsed_messages(_messages(spark, data_dir)).select("message_id", "received_at", "_elems", "accepted"), path)
    age = F.unix_micros("received_at") - F.unix_micros("ts")
    valid = I.elements_of(messages).where("valid").join(messages.select("message_id", "accepted"), "message_id")
    dropped = valid.where(~F.col("accepted") | (age > config.MAX_AGE_US)).withColumnRenamed("message_id", "request_id")
    hits = G.geofence_hits_asof(dropped, common.zone_versions(spark, data_dir)).withColumnRenamed("request_id", "message_id")
    reason = F.when(F.col("accepted"), F.lit("stale")).otherwise(F.lit("message_rejected"))
    return (hits.join(messages.select("message_id", "accepted"), "message_id")
            .select("message_id", "pos", "received_at", "device_id", "geozone_id", "user_id", reason.alias("reason")))


EVENT_COLUMNS = ["message_id", "pos", "type", "device_id", "latitude", "longitude", "ts",
                 "user_id", "geozone_id", "geozone_name"]


def events_table(elems: DataFrame, hits: DataFrame) -> DataFrame:
    """Location events of fresh elements and alert events of their hits, in one table."""
    locs = elems.where("fresh").select(
        "message_id", "pos", F.lit("location").alias("type"), "device_id", "latitude", "longitude", "ts", "received_at",
        *[F.lit(None).cast("string").alias(c) for c in ["user_id", "geozone_id", "geozone_name"]])
    alerts = hits.select("message_id", "pos", F.lit("alert").alias("type"), "device_id", "latitude",
                         "longitude", "ts", "received_at", "user_id", "geozone_id", "geozone_name")
    return locs.unionByName(alerts)


def message_counts(accepted: DataFrame, elems: DataFrame, hits: DataFrame) -> DataFrame:
    """Per accepted message: processed, skipped_stale, alerts (0, 0, 0 when empty)."""
    per_elem = elems.groupBy("message_id").agg(F.count_if("fresh").alias("processed"),
                                               F.count_if(~F.col("fresh")).alias("skipped_stale"))
    per_hit = hits.groupBy("message_id").agg(F.count(F.lit(1)).alias("alerts"))
    return (accepted.select("message_id").join(per_elem, "message_id", "left").join(per_hit, "message_id", "left")
            .select("message_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ["processed", "skipped_stale", "alerts"]]))


def message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = accepted_messages(_messages(spark, data_dir), run_dir(spark, "message_stats"))
    return message_counts(accepted, *ingest_events(accepted, common.zone_versions(spark, data_dir)))


def ingest_to_events(spark: SparkSession, data_dir: str, out: str | None = None,
                     batch_id: int = 0) -> DataFrame:
    """Whole ingest job.  Each distinct message is parsed once into
    ``{out}/messages`` (acceptance, reason, typed elements); rejected messages
    are quarantined with their reason; location events and alerts are written
    as two separate outputs (``{out}/events/channel=locations`` and
    ``channel=alerts``), and per-message counts to ``{out}/message_stats``.
    Every output is written as batch ``batch_id``; rerunning it replaces it.
    Returns locations and alerts together as written."""
    out = out or run_dir(spark, "ingest_to_events")
    parsed = I.parsed_messages(_messages(spark, data_dir))
    write_batch(parsed.select("message_id", "received_at", "body", "_elems", "elements", "reason", "accepted"),
                f"{out}/messages", batch_id)
    msgs = spark.read.parquet(f"{out}/messages").where(F.col("batch_id") == batch_id).drop("batch_id")
    write_batch(msgs.where(~F.col("accepted")).select("message_id", "received_at", "body", "reason"),
                f"{out}/quarantine", batch_id)
    elems = I.elements_of(msgs.where("accepted"))
    elems = elems.withColumn("fresh", (F.unix_micros("received_at") - F.unix_micros("ts")) <= F.lit(config.MAX_AGE_US))
    pts = elems.where("fresh").select(
        F.col("message_id").alias("request_id"), "pos", "device_id", "latitude", "longitude", "ts", "received_at")
    hits = G.geofence_hits_asof(pts, common.zone_versions(spark, data_dir)).withColumnRenamed("request_id", "message_id")
    events = events_table(elems, hits).withColumn(
        "channel", F.when(F.col("type") == "location", F.lit("locations")).otherwise(F.lit("alerts")))
    (events.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "channel").parquet(f"{out}/events"))
    written = (spark.read.parquet(f"{out}/events").where(F.col("batch_id") == batch_id)
               .select(*EVENT_COLUMNS))
    counts = (written.groupBy("message_id")
              .agg(F.count_if(F.col("type") == "location").alias("processed"),
                   F.count_if(F.col("type") == "alert").alias("alerts")))
    per_msg = (msgs.where("accepted").select("message_id", F.col("elements").cast("long").alias("n"))
               .join(counts, "message_id", "left")
               .select("message_id", F.coalesce("processed", F.lit(0)).alias("processed"),
                       (F.col("n") - F.coalesce("processed", F.lit(0))).alias("skipped_stale"),
                       F.coalesce("alerts", F.lit(0)).alias("alerts")))
    write_batch(per_msg, f"{out}/message_stats", batch_id)
    return written


def sink_rows(events: DataFrame) -> DataFrame:
    """Channel rows with publish order (per message: elements by pos, each
    location directly followed by its alerts in zone-id order) and JSON body."""
    order = Window.partitionBy("message_id").orderBy(
        "pos", F.when(F.col("type") == "location", 0).otherwise(1), "geozone_id")
    ts_text = iso_utc(F.col("ts"))
    loc_body = F.to_json(F.struct(F.lit("location").alias("type"), "device_id", "latitude", "longitude",
                                  ts_text.alias("timestamp")))
    alert_body = F.to_json(F.struct(F.lit("alert").alias("type"), "user_id", "device_id", "geozone_id",
                                    "geozone_name", "latitude", "longitude", ts_text.alias("timestamp")))
    is_loc = F.col("type") == "location"
    return events.select(
        F.when(is_loc, F.lit("locations")).otherwise(F.lit("alerts")).alias("channel"),
        "message_id", "pos", "geozone_id",
        F.row_number().over(order).cast("int").alias("publish_order"),
        F.when(is_loc, loc_body).otherwise(alert_body).alias("body"))


def sink_events(spark: SparkSession, data_dir: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Writes location events and alerts to two separate outputs, each write
    replacing batch ``batch_id``; returns both as written."""
    out = out or run_dir(spark, "sink_events")
    accepted = accepted_messages(_messages(spark, data_dir), f"{out}/accepted")
    elems, hits = ingest_events(accepted, common.zone_versions(spark, data_dir))
    rows = sink_rows(events_table(elems, hits))
    write_batch(rows, f"{out}/all", batch_id)
    rows = spark.read.parquet(f"{out}/all").where(F.col("batch_id") == batch_id).drop("batch_id")
    write_batch(rows.where(F.col("channel") == "locations"), f"{out}/locations", batch_id)
    write_batch(rows.where(F.col("channel") == "alerts"), f"{out}/alerts", batch_id)
    cols = ["channel", "message_id", "pos", "geozone_id", "publish_order", "body"]
    return (spark.read.parquet(f"{out}/locations").select(*cols)
            .unionByName(spark.read.parquet(f"{out}/alerts").select(*cols)))


def pack_messages(spark: SparkSession, data_dir: str, n: int = config.MESSAGE_BATCH_SIZE) -> DataFrame:
    """Frame fresh reports into messages of at most ``n`` per UTC minute of arrival.

    Reports are numbered over runs of equal size, so a busy minute is split over
    many tasks; each chunk (at most ``n`` rows) is the only group collected into an array.
    """
    fresh = common.fresh_reports(spark, data_dir).withColumn("minute", utc_minute(F.col("received_at")))
    numbered = (running_sum(fresh, ["minute"], ["received_at", "request_id", "pos"], F.lit(1), "_rn")
                .withColumn("_rn", F.col("_rn") - 1))
    elem = F.struct(F.col("_rn").alias("rn"), "request_id", "pos", "device_id", "latitude", "longitude",
                    iso_utc(F.col("ts")).alias("timestamp"))
    chunks = (numbered.withColumn("chunk", F.floor(F.col("_rn") / n).cast("int"))
              .groupBy("minute", "chunk").agg(F.array_sort(F.collect_list(elem)).alias("items")))
    obj = F.transform("items", lambda e: F.struct(e["device_id"].alias("device_id"), e["latitude"].alias("latitude"),
                                                  e["longitude"].alias("longitude"),
                                                  e["timestamp"].alias("timestamp")))
    size = F.size("items")
    body = F.when(size == 1, F.to_json(obj[0])).otherwise(F.to_json(F.struct(obj.alias("locations"))))
    return chunks.select("minute", "chunk", size.cast("int").alias("n"),
                         F.col("items")[0]["request_id"].alias("first_request_id"),
                         F.col("items")[0]["pos"].alias("first_pos"), body.alias("body"))



# DuckDB statements of what the ingest-channel queries return, over the view
# ingest_messages.
MESSAGES_PARSED_CTE = r"""
msgs as (select distinct message_id, received_at, body from ingest_messages),
shaped as (
  select *, case when json_valid(body) then json_type(body) end as jt from msgs
),
listed as (
  select *,
    case when jt = 'OBJECT' and json_type(body, '$.locations') is null then [body::json]
         when jt = 'OBJECT' and json_type(body, '$.locations') = 'ARRAY'
           then from_json(json_extract(body, '$.locations'), '["JSON"]') end as elems
  from shaped
),
elems as (
  select message_id, received_at, cast(i - 1 as int) as pos, elems[i] as e
  from listed, generate_series(1, len(elems)) as g(i) where elems is not null and len(elems) > 0
),
fields as (
  select message_id, received_at, pos,
    json_type(e) = 'OBJECT' as obj,
    case when json_type(e, '$.device_id') = 'VARCHAR' then e ->> '$.device_id' end as device_id,
    case when json_type(e, '$.latitude') in ('DOUBLE', 'BIGINT', 'UBIGINT') then try_cast(e ->> '$.latitude' as double)
         when json_type(e, '$.latitude') = 'VARCHAR'
              and regexp_full_match(e ->> '$.latitude', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           then try_cast(e ->> '$.latitude' as double) end as latitude,
    case when json_type(e, '$.longitude') in ('DOUBLE', 'BIGINT', 'UBIGINT') then try_cast(e ->> '$.longitude' as double)
         when json_type(e, '$.longitude') = 'VARCHAR'
              and regexp_full_match(e ->> '$.longitude', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           then try_cast(e ->> '$.longitude' as double) end as longitude,
    json_type(e, '$.timestamp') as ts_type,
    case when json_type(e, '$.timestamp') = 'VARCHAR' then e ->> '$.timestamp' end as ts_raw
  from elems
),
cut as (
  select *,
    coalesce(regexp_full_match(ts_raw,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|z|[+-]\d{2}:\d{2})?'), false)
      and substr(ts_raw, 18, 2) < '60' as shape,
    try_strptime(substr(ts_raw, 1, 19), '%Y-%m-%dT%H:%M:%S') as wall,
    try_cast(rpad(regexp_extract(ts_raw, '^.{19}\.(\d{1,6})', 1), 6, '0') as bigint) as frac_us,
    regexp_extract(ts_raw, '(Z|z|[+-]\d{2}:\d{2})$', 1) as zone
  from fields
),
judged as (
  select *,
    coalesce(obj and device_id is not null and length(device_id) between 1 and 100
      and latitude is not null and not isnan(latitude) and latitude between -90 and 90
      and longitude is not null and not isnan(longitude) and longitude between -180 and 180
      and (ts_type is null or (ts_type = 'VARCHAR' and shape and wall is not null
           and (zone in ('', 'Z', 'z') or (try_cast(substr(zone, 2, 2) as int) < 24
                                           and try_cast(substr(zone, 5, 2) as int) < 60)))), false) as valid
  from cut
),
message_outcome as (
  select l.message_id, l.received_at, l.body,
    case when l.jt = 'OBJECT' and l.elems is not null then cast(len(l.elems) as int) end as elements,
    case when l.jt is null then 'not_json'
         when l.elems is null then 'bad_shape'
         when exists (select 1 from judged j where j.message_id = l.message_id and not j.valid) then 'bad_element'
    end as reason
  from listed l
)"""

DECODE_MESSAGES_SQL = "with " + MESSAGES_PARSED_CTE + """
select message_id, received_at, pos, device_id, latitude, longitude, ts_raw, valid from judged"""

REJECT_BAD_MESSAGES_SQL = "with " + MESSAGES_PARSED_CTE + """
select message_id, received_at, elements, reason is null as accepted, reason from message_outcome"""

ACCEPTED_COUNTS_SQL = "with " + MESSAGES_PARSED_CTE + """
select message_id, elements as accepted from message_outcome where reason is null"""

INGEST_VOLUME_HOURLY_SQL = "with " + MESSAGES_PARSED_CTE + """
select make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) as hour, count(*) as messages,
       count(*) filter (where reason is null) as accepted, count(*) filter (where reason is not null) as rejected,
       coalesce(sum(elements) filter (where reason is null), 0) as locations
from message_outcome group by 1"""
