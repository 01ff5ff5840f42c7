"""Inputs shared by many queries: landed tables and the zone state derived from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonestream.operators import positions as P
from zonestream.operators import zonelog as Z
from zonestream.sources.tables import read_table


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_positions")


def fresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_stale(positions(spark, data_dir))


def valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.valid_reports(positions(spark, data_dir))


def zone_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.fold(read_table(spark, data_dir, "zone_commands"))


def current_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.current_zones(zone_fold(spark, data_dir))


def zone_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_versions(zone_fold(spark, data_dir))
