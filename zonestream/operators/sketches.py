"""Approximate reports: distinct devices per zone, lateness quantiles per hour
and heavy-hitter zones.

All three are single aggregates with mergeable partial states (HyperLogLog++
registers, quantile summaries, per-zone counts), so each task reduces its rows
before the shuffle and no group is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.functions.timefmt import utc_hour
from zonestream.session import run_dir
from zonestream.sources.sinks import computed_once


def approx_devices_per_zone(hits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices inside each zone that has hits (HyperLogLog++)."""
    return (hits.groupBy("geozone_id")
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est")))


def approx_lateness_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of arrival: exact report count and approximate median, p90
    and p99 of report age in seconds (values that occur in the hour; rank
    error about 1/accuracy of the hour's count)."""
    age_s = F.col("age_us") / 1e6
    q = F.percentile_approx(age_s, [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy(utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("hour", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_zones(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """Zones holding at least ``share`` of all hits, with their hit counts.

    Counts are combined per zone in each task before the shuffle; the total
    is one number computed from the same per-zone table, which is written once.
    """
    per_zone = computed_once(hits.groupBy("geozone_id").agg(F.count(F.lit(1)).alias("hits_est")),
                             run_dir(hits.sparkSession, "zone_hits"))
    total = per_zone.agg(F.sum("hits_est")).first()[0] or 0
    return per_zone.where(F.col("hits_est") >= F.lit(total * share)).select("geozone_id", "hits_est")
