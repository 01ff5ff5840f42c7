"""Text that merely starts like a timestamp or a JSON value is refused; empty writes replace."""

import pytest
from pyspark.sql import functions as F

from zonestream.functions import jsonfields as J
from zonestream.functions.timefmt import TS_PATTERN
from zonestream.operators import geofence as G
from zonestream.sources.sinks import write_batch


@pytest.mark.parametrize("body, fine", [
    ('{"a": 1}', True), ("[1, 2]", True), (' "x" ', True), ('{"a": 1} and more', False), ('{"a": 1} {"b": 2}', False),
    ("1, 2", False), ("1] x", False), ("1} x", False), ('{"a": 1', False), ("", False), (None, False)])
def test_json_is_one_value(spark, body, fine):
    df = spark.createDataFrame([(body,)], "body string").select(J.parse(F.col("body")).isNotNull().alias("fine"))
    assert df.first()["fine"] is fine


def test_timestamp_ends_with_its_zone(spark):
    rows = spark.createDataFrame([("2026-03-28T10:00:00Z",), ("2026-03-28T10:00:00Z\n",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(TS_PATTERN)).collect()] == [True, False]


def test_empty_batch_replaces(spark, tmp_path):
    df, path = spark.range(3), str(tmp_path / "t")
    write_batch(df, path, 7)
    write_batch(df.where("id < 0"), path, 7)
    assert spark.read.parquet(path).count() == 0


def test_match_without_broadcast(spark):
    """A shuffled join gives the pairs of a broadcast one, with one place holding most points."""
    points = spark.range(2000).select(
        F.col("id").alias("p"), F.when(F.col("id") % 10 < 9, 50.0).otherwise(50 + F.col("id") / 1e4).alias("latitude"),
        F.lit(30.0).alias("longitude"))
    zones = spark.createDataFrame([(1, 50.0, 30.0, 500.0), (2, 50.1, 30.0, 5000.0), (3, 89.999, 0.0, 50000.0)],
                                  "z int, latitude double, longitude double, radius_meters double")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    want = sorted(map(tuple, G.match(points, zones, ["p"], ["z"]).collect()))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        got = sorted(map(tuple, G.match(points, zones, ["p"], ["z"]).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got == want and len(got) > 1800
