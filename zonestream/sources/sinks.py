"""Parquet sinks.

Every write names the batch it belongs to, and a batch is written with
dynamic partition overwrite: writing the same batch again replaces its files
instead of adding a second copy, so retries and re-runs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Batches are written once and can hold many rows for one report, so size counts more than writing speed.
BATCH_CODEC = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (or, with ``partition_by``, only the
    partitions present in ``df``).  The rows of a partition are brought together
    first, so it gets as many files as its size needs and not one from every task."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing any
    earlier write of the same batch, also when ``df`` is empty."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", BATCH_CODEC)
     .parquet(f"{path}/batch_id={int(batch_id)}"))


def first_landed(batch: DataFrame, path: str, key: list[str], batch_id: int,
                 time_col: str = "received_at") -> DataFrame:
    """One row for each key of a micro-batch that no earlier micro-batch held.

    Copies of a row carry its arrival time, so only the keys landed for the same
    hours are listed and read, however late a copy comes.  The new keys are recorded at
    ``path``; replaying a micro-batch gives the same rows.
    """
    spark = batch.sparkSession
    hour = F.coalesce(F.date_format(F.col(time_col), "yyyyMMddHH"), F.lit("none"))
    rows = batch.dropDuplicates(key).withColumn("hour", F.concat(F.lit("h"), hour)).checkpoint(eager=True)
    hours = [r["hour"] for r in rows.select("hour").distinct().collect()]
    keys = rows.select(*key, "hour").withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    seen = (read_or_empty(spark, f"{path}/batch_id=*/hour={{{','.join(sorted(hours)) or 'none'}}}", keys.schema, path)
            .where(F.col("batch_id") < batch_id).select(*key))
    new = rows.join(seen, key, "left_anti").checkpoint(eager=True)
    write_table(new.select(*key, "hour"), f"{path}/batch_id={int(batch_id)}", ["hour"])
    return new.drop("hour")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a written table with the schema of the frame that was written."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, for results that several steps read."""
    write_table(df, path)
    return read_back(df, path)


def keep_greatest(path: str, rows: DataFrame, key: list[str], order: list[str], buckets: int = 64) -> None:
    """Keep, in the table at ``path``, the row of each ``key`` that is greatest in ``order``, of all rows ever given.

    The table is partitioned into hash buckets of the key; only buckets that hold a
    given key are rewritten.  Giving the same rows again, or older ones, changes nothing.
    """
    def best(df: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*[c for c in rows.columns if c not in key]), F.struct(*order))
        return df.groupBy("bucket", *key).agg(row.alias("_row")).select(*key, "_row.*", "bucket")

    new = best(rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))).checkpoint(eager=True)
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    stored = read_or_empty(rows.sparkSession, path, new.schema).where(F.col("bucket").isin(touched))
    # Stored before the buckets are overwritten that the new content is read from.
    write_table(best(stored.unionByName(new)).checkpoint(eager=True), path, ["bucket"])


def merge_into_buckets(path: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``rows``, which have a column ``bucket``, to the log kept at ``path``, and return all
    rows of the buckets they fall into.  Only those buckets are rewritten; rows that are there already count once."""
    buckets = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    stored = read_or_empty(rows.sparkSession, path, rows.schema).where(F.col("bucket").isin(buckets))
    merged = stored.unionByName(rows).dropDuplicates(key).checkpoint(eager=True)
    write_table(merged, path, ["bucket"])
    return merged


def read_or_empty(spark, path: str, schema, base: str | None = None) -> DataFrame:
    """Read a written table with a known schema; empty when nothing was written yet.

    ``path`` may be a pattern for some partition folders of the table at ``base``.
    """
    try:
        return spark.read.schema(schema).options(**({"basePath": base} if base else {})).parquet(path)
    except Exception as err:  # nothing written yet
        if not is_missing(err):
            raise
        return spark.createDataFrame([], schema)


def is_missing(err: Exception) -> bool:
    """Whether a read failed because nothing has been written at its path."""
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)
