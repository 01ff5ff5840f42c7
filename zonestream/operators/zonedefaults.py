"""Client-side defaults of the zone form, applied to create bodies.

A blank radius becomes 500 m; the radius must be a finite number within
[1, 50000] *before* it is rounded to two decimals; a blank name becomes
``Zone <click time as ISO-8601>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.timefmt import iso_utc


def apply_defaults(creates: DataFrame) -> DataFrame:
    """(seq, geozone_id, name, radius_meters, radius_ok) after the form's defaults."""
    raw = F.col("radius_meters").cast("double")
    radius = F.coalesce(raw, F.lit(float(config.ZONE_RADIUS_DEFAULT)))
    finite = ~F.isnan(radius) & (F.abs(radius) < F.lit(float("inf")))
    in_range = finite & radius.between(config.ZONE_RADIUS_MIN, config.ZONE_RADIUS_MAX)
    name = F.when(F.col("name").isNull() | (F.trim(F.col("name")) == ""),
                  F.concat(F.lit("Zone "), iso_utc(F.col("at")))).otherwise(F.col("name"))
    return creates.select(
        "seq", F.lower("geozone_id").alias("geozone_id"), name.alias("name"),
        F.when(in_range, F.round(radius, 2).cast("decimal(10,2)")).alias("radius_meters"),
        in_range.alias("radius_ok"))
