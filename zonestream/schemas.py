"""Explicit schemas of the landed tables; nothing is inferred."""

from pyspark.sql import types as T

DEVICE_POSITIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ts_raw", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

INGEST_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ZONE_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("geozone_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_meters", T.DecimalType(12, 3)),
    T.StructField("fields_set", T.ArrayType(T.StringType())),
])

SESSION_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("socket_id", T.StringType()),
    T.StructField("query_user_id", T.StringType()),
    T.StructField("header_user_id", T.StringType()),
])

ZONE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("geozone_id", T.StringType()),
])

CHANNEL_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "device_positions": DEVICE_POSITIONS,
    "ingest_messages": INGEST_MESSAGES,
    "zone_commands": ZONE_COMMANDS,
    "session_log": SESSION_LOG,
    "zone_requests": ZONE_REQUESTS,
    "channel_events": CHANNEL_EVENTS,
}

# The current-zone table (read form of the zone store).
ZONE_TABLE = T.StructType([
    T.StructField("geozone_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_meters", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
ZONE_COLUMNS = [f.name for f in ZONE_TABLE.fields]
