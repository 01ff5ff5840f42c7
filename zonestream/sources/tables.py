"""Readers of the landed Parquet tables, batch and streaming, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonestream.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table, a file or a folder of part files; columns
    and types are fixed by schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None, landing: bool = False,
                      max_bytes_per_trigger: int | None = 1 << 30) -> DataFrame:
    """Streaming read of a table that ``folder`` holds as a file or a folder of part files.

    With ``landing``, all files of ``folder`` itself belong to the table.
    ``max_bytes_per_trigger`` bounds each micro-batch, or ``max_files_per_trigger`` where it is given.
    A job that catches up on many small files so takes them together: the fixed
    work of a micro-batch follows the bytes that wait, not the number of files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    # Spark takes a single file as a stream's source only where a pattern names it.
    return reader.parquet(folder if landing else f"{table_path(folder, name)[:-1]}[t]")
