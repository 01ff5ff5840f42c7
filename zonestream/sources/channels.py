"""The fan-out channels: location and alert events captured as JSON text.

Each captured row is re-validated against the event shape of its channel;
rows that fail go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions import jsonfields as J
from zonestream.functions.once import with_computed_once
from zonestream.functions.rules import device_id_ok, latitude_ok, longitude_ok
from zonestream.functions.timefmt import with_device_time

EVENT_COLUMNS = ["type", "device_id", "user_id", "geozone_id", "geozone_name", "latitude", "longitude", "ts"]


def parse_events(events: DataFrame, tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Every captured row with ``ok``, the failure ``reason`` and, when ok, the
    event's fields (ts: the event instant; a location without one gets received_at).

    The body is parsed once, each field is read once, and the rules are then
    applied to plain columns, in separate projections, so that no JSON work is
    repeated per rule.
    """
    v = F.col("_v")
    fields = (with_computed_once(J.with_repeated_keys(events), {"_v": J.parse(F.col("body"))})
              .withColumns({
                  "_obj": J.is_object(v),
                  "_type": J.string_field(v, "type"),
                  "_device_id": J.string_field(v, "device_id"),
                  "_user_id": J.string_field(v, "user_id"),
                  "_geozone_id": J.string_field(v, "geozone_id"),
                  "_geozone_name": J.string_field(v, "geozone_name"),
                  "_lat": J.number_field(v, "latitude", text_allowed=False),
                  "_lon": J.number_field(v, "longitude", text_allowed=False),
                  "_ts_type": J.field_type(v, "timestamp"),
                  "_ts_text": J.string_field(v, "timestamp"),
              })
              .drop("_v"))
    timed = with_device_time(fields, "_ts_text", "_t_", tz)
    is_loc = F.col("channel") == "locations"
    is_alert = F.col("channel") == "alerts"
    want = F.when(is_loc, F.lit("location")).when(is_alert, F.lit("alert"))
    ts_parsed = (F.col("_ts_type") == "STRING") & F.col("_t_ok")
    loc_ok = (device_id_ok(F.col("_device_id")) & latitude_ok(F.col("_lat")) & longitude_ok(F.col("_lon"))
              & (F.col("_ts_type").isNull() | ts_parsed))
    alert_ok = (F.col("_user_id").isNotNull() & F.col("_device_id").isNotNull() & F.col("_geozone_id").isNotNull()
                & F.col("_geozone_name").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
                & ts_parsed)
    reason = (F.when(~F.col("_obj"), F.lit("not_json"))
              .when(F.col("_type").isNull() | want.isNull() | (F.col("_type") != want), F.lit("wrong_type"))
              .when(~F.coalesce(F.when(is_loc, loc_ok).otherwise(alert_ok), F.lit(False)), F.lit("bad_field")))
    out = {
        "type": F.col("_type"), "device_id": F.col("_device_id"),
        "user_id": F.when(is_alert, F.col("_user_id")), "geozone_id": F.when(is_alert, F.col("_geozone_id")),
        "geozone_name": F.when(is_alert, F.col("_geozone_name")),
        "latitude": F.col("_lat"), "longitude": F.col("_lon"),
        "ts": F.when(F.col("_ts_type").isNull(), F.col("received_at")).otherwise(F.col("_t_ts")),
    }
    return (timed.withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull())
            .select("seq", "channel", "received_at", "ok", "reason",
                    *[F.when(F.col("ok"), c).alias(name) for name, c in out.items()]))


def quarantine(parsed: DataFrame, events: DataFrame) -> DataFrame:
    """Rows that are not ok, with their original body and reason."""
    return parsed.where(~F.col("ok")).select("seq", "reason").join(events.select("seq", "channel", "body"), "seq")


def ok_locations(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok") & (F.col("channel") == "locations"))


def ok_alerts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok") & (F.col("channel") == "alerts"))


def event_labels(alerts: DataFrame) -> DataFrame:
    """Display text of each alert: '<device> entered <zone name>'."""
    return alerts.select("seq", F.concat(F.col("device_id"), F.lit(" entered "), F.col("geozone_name")).alias("label"))
