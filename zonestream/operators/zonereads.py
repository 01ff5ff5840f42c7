"""Zone read requests (list and get) answered against the zone state in force
at each request's time, plus the client's initial map view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream import config
from zonestream.operators.sequences import join_in_force


def _caller_ok():
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def _in_force_at_request():
    return ((F.col("valid_from") <= F.col("at"))
            & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))


def user_zones(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Each list request with the caller's zones in force at its time, newest first."""
    lists = requests.where((F.col("kind") == "list") & _caller_ok()).select("request_id", "at", "user_id")
    v = versions.select("user_id", "geozone_id", "name", "latitude", "longitude", "radius_meters",
                        "created_at", "valid_from", "valid_to")
    w = Window.partitionBy("request_id").orderBy(F.desc("created_at"), F.asc("geozone_id"))
    return (join_in_force(lists, v, "user_id", "at", "valid_from", "valid_to")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("request_id", "rank", "geozone_id", "name", "latitude", "longitude",
                    "radius_meters", "created_at"))


def user_zone_by_id(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Each get request whose caller owns the zone (id compared ignoring case) in force then."""
    gets = (requests.where((F.col("kind") == "get") & _caller_ok())
            .select("request_id", "at", "user_id", F.lower("geozone_id").alias("geozone_id")))
    v = versions.select("geozone_id", "user_id", "name", "latitude", "longitude", "radius_meters",
                        "created_at", "updated_at", "valid_from", "valid_to")
    return (gets.join(v, ["geozone_id", "user_id"]).where(_in_force_at_request())
            .select("request_id", "geozone_id", "name", "latitude", "longitude", "radius_meters",
                    "created_at", "updated_at"))


def zone_popups(requests: DataFrame, found: DataFrame) -> DataFrame:
    """What the map shows for each get request: the zone's name and radius, or that it can't be loaded.

    ``found`` is what :func:`user_zone_by_id` returns.
    """
    zones = found.select("request_id", F.col("name").alias("title"),
                         F.concat(F.col("radius_meters").cast("decimal(10,2)").cast("string"), F.lit("m")).alias("details"))
    return (requests.where(F.col("kind") == "get").select("request_id").join(zones, "request_id", "left")
            .fillna({"details": "Failed to load geozone details."}))


def zone_read_status(requests: DataFrame, listed: DataFrame, found: DataFrame) -> DataFrame:
    """Status of every read request (401 / 404 / 200) and the zone count of a list."""
    counts = listed.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    hit = found.select("request_id", F.lit(True).alias("_found"))
    r = requests.select("request_id", "kind", "user_id").join(counts, "request_id", "left").join(
        hit, "request_id", "left")
    status = (F.when(~_caller_ok(), F.lit(401))
              .when(F.col("kind") == "get", F.when(F.col("_found"), F.lit(200)).otherwise(F.lit(404)))
              .otherwise(F.lit(200)))
    zones = F.when(_caller_ok() & (F.col("kind") == "list"), F.coalesce("_n", F.lit(0)))
    return r.select("request_id", "kind", status.alias("status"), zones.cast("int").alias("zones"))


def initial_view(connected_users: DataFrame, zones: DataFrame) -> DataFrame:
    """Per connected user: centre of the newest zone at zoom 12, else the default view at zoom 11."""
    newest = (zones.groupBy("user_id")
              .agg(F.min_by(F.struct("latitude", "longitude"),
                            F.struct(-F.unix_micros("created_at"), F.col("geozone_id"))).alias("z")))
    users = connected_users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    has = F.col("z").isNotNull()
    return (users.join(newest, "user_id", "left")
            .select("user_id",
                    F.when(has, F.col("z.latitude")).otherwise(F.lit(config.DEFAULT_VIEW_LATITUDE)).alias("latitude"),
                    F.when(has, F.col("z.longitude")).otherwise(F.lit(config.DEFAULT_VIEW_LONGITUDE)).alias("longitude"),
                    F.when(has, F.lit(config.ZONE_VIEW_ZOOM)).otherwise(F.lit(config.DEFAULT_VIEW_ZOOM))
                    .cast("int").alias("zoom")))
