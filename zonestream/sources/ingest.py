"""The ingest channel: raw messages to location elements.

A message body is one location object, or ``{"locations": [...]}`` holding
an array of them.  A message is accepted or rejected as a whole: one bad
element rejects it.  The whole-message test is a ``forall`` over the element
array of each row, so it needs no explode and no grouping; the only shuffle
is the removal of re-delivered copies by message_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions import jsonfields as J
from zonestream.functions.dedup import one_row_per_key
from zonestream.functions.once import with_computed_once
from zonestream.functions.rules import device_id_ok, latitude_ok, longitude_ok
from zonestream.functions.timefmt import device_time, with_device_time

MESSAGE_KEY = ["message_id"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id (re-delivered copies are identical rows)."""
    return one_row_per_key(messages, MESSAGE_KEY)


def _elements(v: Column) -> Column:
    """Array of element variants; null when the body has no usable shape."""
    batch = F.try_variant_get(v, "$.locations", "array<variant>")
    return (F.when(~J.is_object(v), F.lit(None))
            .when(J.has_key(v, "locations"), batch)
            .otherwise(F.array(v)))


def element_fields(e: Column) -> Column:
    """The typed fields of one element variant, each read once."""
    return F.struct(
        J.is_object(e).alias("obj"),
        J.string_field(e, "device_id").alias("device_id"),
        J.number_field(e, "latitude").alias("latitude"),
        J.number_field(e, "longitude").alias("longitude"),
        J.field_type(e, "timestamp").alias("ts_type"),
        J.string_field(e, "timestamp").alias("ts_raw"),
    )


def element_valid(f: Column, tz: str = config.DEVICE_TIME_ZONE) -> Column:
    """Validity of an element from its typed fields: an absent timestamp is
    allowed, an explicit null or non-text one is not."""
    ts_ok = f["ts_type"].isNull() | ((f["ts_type"] == "STRING") & device_time(f["ts_raw"], tz)["ok"])
    return F.coalesce(f["obj"] & device_id_ok(f["device_id"]) & latitude_ok(f["latitude"])
                      & longitude_ok(f["longitude"]) & ts_ok, F.lit(False))


def parsed_messages(messages: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Distinct messages with the element fields, element count, acceptance
    and reject reason.  Each body is parsed once and each element field read
    once; the whole-message test is a ``forall`` over the small field structs."""
    parsed = with_computed_once(J.with_repeated_keys(distinct_messages(messages)), {"_v": J.parse(F.col("body"))})
    m = (with_computed_once(parsed, {"_elems": F.transform(_elements(F.col("_v")), element_fields)})
         .withColumn("_ok", F.col("_v").isNotNull())
         .drop("_v"))
    all_valid = F.forall(F.col("_elems"), lambda f: element_valid(f, tz))
    reason = (F.when(~F.col("_ok"), F.lit("not_json"))
              .when(F.col("_elems").isNull(), F.lit("bad_shape"))
              .when(~all_valid, F.lit("bad_element")))
    return (m.withColumn("elements", F.when(F.col("_elems").isNotNull(), F.size("_elems")))
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def reject_bad_messages(messages: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """One row per message: element count, accepted, and the reason of a reject."""
    return parsed_messages(messages, tz).select(
        "message_id", "received_at", F.col("elements").cast("int").alias("elements"), "accepted", "reason")


def quarantined_messages(messages: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Rejected messages, body unchanged, with the reason."""
    return parsed_messages(messages, tz).where(~F.col("accepted")).select(
        "message_id", "received_at", "body", "reason")


def accepted_counts(messages: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Locations accepted per accepted message (0 for an empty batch)."""
    return parsed_messages(messages, tz).where("accepted").select(
        "message_id", F.col("elements").cast("int").alias("accepted"))


def elements_of(parsed: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """One row per element of parsed messages (``message_id``, ``received_at``,
    ``_elems``) with its fields, instant ``ts`` (received_at when the timestamp
    is absent) and validity."""
    exploded = (parsed.select("message_id", "received_at", F.posexplode("_elems").alias("pos", "_f"))
                .select("message_id", "received_at", F.col("pos").cast("int").alias("pos"), "_f.*"))
    timed = with_device_time(exploded, "ts_raw", "_t_", tz)
    ts_ok = F.col("ts_type").isNull() | ((F.col("ts_type") == "STRING") & F.col("_t_ok"))
    valid = F.coalesce(F.col("obj") & device_id_ok(F.col("device_id")) & latitude_ok(F.col("latitude"))
                       & longitude_ok(F.col("longitude")) & ts_ok, F.lit(False))
    return timed.select(
        "message_id", "received_at", "pos", "device_id", "latitude", "longitude", "ts_raw",
        F.when(F.col("ts_type").isNull(), F.col("received_at")).otherwise(F.col("_t_ts")).alias("ts"),
        valid.alias("valid"))


def decode_messages(messages: DataFrame, tz: str = config.DEVICE_TIME_ZONE,
                    accepted_only: bool = False) -> DataFrame:
    """One row per location element with its place in the message, its fields,
    its instant ``ts`` (received_at when the timestamp is absent) and validity."""
    m = parsed_messages(messages, tz)
    if accepted_only:
        m = m.where("accepted")
    return elements_of(m, tz)
