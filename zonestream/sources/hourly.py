"""Tables that streaming jobs keep by the hour of their rows.

Input rows land by hour and micro-batch, results by hour alone.  When rows arrive
late, only the hours they touch are read and computed again, whatever the order of
arrival.  An hour is its number since 1970, so the session's time zone plays no part.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from zonestream.functions.timefmt import US_PER_HOUR
from zonestream.sources.sinks import is_missing, read_or_empty


def hour_number(time: Column) -> Column:
    us = F.unix_micros(time)
    return ((us - F.pmod(us, F.lit(US_PER_HOUR))) / US_PER_HOUR).cast("int")


def land(rows: DataFrame, path: str, batch_id: int, time_col: str = "received_at") -> list[int]:
    """Add the rows of a micro-batch and return their hours.  Landing a micro-batch again replaces it."""
    placed = (rows.withColumn("hour", hour_number(F.col(time_col))).withColumn("batch_id", F.lit(batch_id).cast("long"))
              .checkpoint(eager=True))
    (placed.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch_id").parquet(path))
    return [r["hour"] for r in placed.select("hour").distinct().collect()]


def read_hours(spark: SparkSession, path: str, schema: StructType | str, hours: Iterable[int] | None = None) -> DataFrame:
    """Rows of the given hours, or of all; only the folders of those hours are listed.  The first column is never null."""
    wanted = path if hours is None else f"{path}/hour={{{','.join(map(str, sorted(hours))) or 'none'}}}"
    kind = spark.createDataFrame([], schema).schema
    with_hour = StructType([*kind.fields, StructField("hour", IntegerType())])
    try:
        rows = spark.read.schema(with_hour).option("basePath", path).parquet(wanted)
    except Exception as err:  # none of the hours has been written
        if not is_missing(err):
            raise
        rows = spark.createDataFrame([], with_hour)
    return rows.select(*with_hour.fieldNames()).where(F.col(kind.fieldNames()[0]).isNotNull())


def hours_since(spark: SparkSession, path: str, time) -> list[int]:
    """Hours from that of ``time`` on that a table of results holds."""
    first = hour_number(F.lit(time).cast("timestamp"))
    return [r["hour"] for r in read_or_empty(spark, path, "hour int").where(F.col("hour") >= first).distinct().collect()]


def replace_hours(rows: DataFrame, path: str, hours: Iterable[int]) -> None:
    """Make ``rows``, which have a column ``hour``, all that the table holds of the given hours.

    A row without values stands in every hour, so that one that is left without results is replaced too.
    """
    spark, names = rows.sparkSession, rows.columns
    blank = spark.createDataFrame([(h,) for h in hours], "hour int").select(
        *[F.col(c) if c == "hour" else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in names])
    (rows.unionByName(blank).hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(path))
