"""A stored zone table that slices of the command log are merged into, in any order.

The store keeps the log itself, in hash buckets of the zone id, and beside it the outcome
of every command and the versions of every zone.  A merge adds the new commands to the buckets of their zones,
applies those buckets' commands again in ``seq`` order, and rewrites them; all other
buckets keep their files.  So a slice that arrives late lands in its place, and since
everything stored follows from the log alone, a merge that was stopped part way is
made good by merging the same slice again.  Merging a slice twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonestream.operators import zonelog as Z
from zonestream.schemas import ZONE_COLUMNS, ZONE_COMMANDS, ZONE_TABLE
from zonestream.session import ensure_checkpoint_dir
from zonestream.sources.sinks import merge_into_buckets, read_or_empty, write_table

BUCKETS = 64

OUTCOMES = "seq long, op string, geozone_id string, status int"
VERSIONS = T.StructType([
    *ZONE_TABLE.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType())])


def _bucket(zone_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lower(zone_id)), F.lit(BUCKETS)).cast("int")


def stored_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """``seq, op, geozone_id, status`` of every command merged so far."""
    return read_or_empty(spark, f"{table}/outcomes", OUTCOMES).select("seq", "op", "geozone_id", "status")


def stored_versions(spark: SparkSession, table: str, since=None, until=None) -> DataFrame:
    """Zone versions of a stored table, or those in force at some time between two instants."""
    found = read_or_empty(spark, f"{table}/versions", VERSIONS).select(*VERSIONS.fieldNames())
    if since is not None:
        found = found.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(since)))
    return found if until is None else found.where(F.col("valid_from") <= F.lit(until))


def stored_zones(spark: SparkSession, table: str) -> DataFrame:
    """The live zones of a stored table: the versions that nothing has ended."""
    return stored_versions(spark, table).where(F.col("valid_to").isNull()).select(*ZONE_COLUMNS)


def merge_slice(spark: SparkSession, table: str, commands: DataFrame) -> DataFrame:
    """Merge ``commands`` into the table stored under ``table``; returns its live zones."""
    ensure_checkpoint_dir(spark)
    new = commands.select(*ZONE_COMMANDS.fieldNames(), _bucket(F.col("geozone_id")).alias("bucket")).checkpoint(eager=True)
    folded = Z.fold(merge_into_buckets(f"{table}/log", new, ["seq"])).checkpoint(eager=True)
    for name, rows in (("outcomes", Z.command_status(folded)), ("versions", Z.zone_versions(folded))):
        write_table(rows.withColumn("bucket", _bucket(F.col("geozone_id"))), f"{table}/{name}", ["bucket"])
    return stored_zones(spark, table)
