"""Overlapping zones of one user, and the clusters they form.

Two circles overlap when the distance between centres is at most the sum of
the radii.  Of an overlapping pair, call the zone with the larger radius (ties:
the greater id) the big one; the small one's centre then lies within twice the
big radius of the big centre.  So the pairs are found by the grid range join
of :mod:`zonestream.operators.geofence`: small-zone centres as points against
big zones drawn with doubled radius, keyed also by user, with the exact
sum-of-radii test as residual.  No user's zones are compared all against all.

Clusters are connected components of the overlap graph.  The pairs are written
once, and the rounds grow with the logarithm of the longest chain of zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.functions import geo
from zonestream.functions.components import connected_components
from zonestream.operators.geofence import match


def zone_overlap_pairs(zones: DataFrame) -> DataFrame:
    """(user_id, zone_a, zone_b) with zone_a < zone_b for overlapping zones of one user."""
    z = zones.select("geozone_id", "user_id", "latitude", "longitude",
                     F.col("radius_meters").cast("double").alias("r"))
    pts = z.select(F.col("geozone_id").alias("s_id"), F.col("user_id").alias("_key"),
                   F.col("r").alias("s_r"), "latitude", "longitude")
    big = z.select(F.col("geozone_id").alias("b_id"), F.col("user_id").alias("_key"), F.col("r").alias("b_r"),
                   "latitude", "longitude", (F.col("r") * 2 * 1.001).alias("radius_meters"))
    x, y, zz = geo.ecef(F.col("latitude"), F.col("longitude"))
    pts = pts.withColumn("sx", x).withColumn("sy", y).withColumn("sz", zz)
    big = big.withColumn("bx", x).withColumn("by", y).withColumn("bz", zz)
    smaller = (F.col("s_r") < F.col("b_r")) | ((F.col("s_r") == F.col("b_r")) & (F.col("s_id") < F.col("b_id")))
    pairs = match(pts, big, ["s_id", "_key", "s_r", "sx", "sy", "sz"],
                  ["b_id", "_key", "b_r", "bx", "by", "bz"], keys=["_key"], residual=smaller)
    close = (geo.distance_m((F.col("sx"), F.col("sy"), F.col("sz")), (F.col("bx"), F.col("by"), F.col("bz")))
             <= F.col("s_r") + F.col("b_r"))
    return (pairs.where(close)
            .select(F.col("_key").alias("user_id"),
                    F.least("s_id", "b_id").alias("zone_a"), F.greatest("s_id", "b_id").alias("zone_b")))


def zone_overlap_groups(zones: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per current zone: its cluster (smallest id in it) and the cluster size."""
    named = connected_components(pairs, "zone_a", "zone_b").withColumnRenamed("node", "geozone_id")
    placed = (zones.select("geozone_id", "user_id").join(named, "geozone_id", "left")
              .select("geozone_id", "user_id", F.coalesce("component", "geozone_id").alias("group_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return placed.join(sizes, "group_id").select("geozone_id", "user_id", "group_id", "group_size")
