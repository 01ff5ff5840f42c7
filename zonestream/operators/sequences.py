"""Ordered computations that stay balanced whatever the keys and times of the rows.

A window partitioned by a key, or by a key and an hour, puts all of its rows in one
task; a device may hold a third of the data, and an hour all of its traffic.  The
helpers here sort the rows into runs of about equal size instead.  Each run is one
task's work, and what a run needs to know of those before it comes from a small
table with one row for each key in each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.session import ensure_checkpoint_dir


def in_runs(df: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``_run``, which is non-decreasing in ``order``; rows are split evenly over the shuffle partitions.

    Finding the borders between runs reads the rows once more, and borders found twice may
    differ, so the rows are stored before and after.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.checkpoint(eager=True).repartitionByRange(runs, *order).withColumn("_run", F.spark_partition_id())
            .checkpoint(eager=True))


def with_previous(df: DataFrame, key: str, order_cols: list[str], carry_cols: list[str], out: str = "prev") -> DataFrame:
    """Adds struct column ``out`` holding ``carry_cols`` of the previous row of the
    same ``key`` in ``order_cols`` order (null for the key's first row), and ``_run``."""
    d = in_runs(df, [key, *order_cols])
    w = Window.partitionBy(key, "_run").orderBy(*order_cols)
    last = d.groupBy(key, "_run").agg(F.max_by(F.struct(*carry_cols), F.struct(*order_cols)).alias("_last"))
    carry = last.select(key, "_run", F.lag("_last").over(Window.partitionBy(key).orderBy("_run")).alias("_carry"))
    return (d.withColumn(out, F.lag(F.struct(*carry_cols)).over(w)).join(carry, [key, "_run"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry"))


def running_sum(df: DataFrame, by: list[str], order: list[str], value: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same ``by`` up to and with each row in ``order``."""
    d = in_runs(df.withColumn("_value", value.cast("long")), [*by, *order])
    upto = Window.partitionBy(*by, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)  # one row a run
    prior = (d.groupBy(*by, "_run").agg(F.sum("_value").alias("_total"))
             .select(*[F.col(c).alias(f"_of_{c}") for c in by], F.col("_run").alias("_in"), F.sum("_total").over(before).alias("_prior")))
    same = F.col("_run") == F.col("_in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (d.withColumn(out, F.sum("_value").over(upto)).join(prior, same)
            .withColumn(out, F.col(out) + F.coalesce("_prior", F.lit(0))).select(*df.columns, out))


def running_count_asof(changes: DataFrame, probes: DataFrame, key: str | None) -> DataFrame:
    """For every probe row ``(key, t, ...)`` the sum of ``delta`` over change rows
    ``(key, t, delta)`` of the same key with ``change.t <= probe.t``, as the column ``count``.

    With ``key=None`` all rows have one key (a running count of everything).
    """
    k = [key] if key else []
    rest = [c for c in probes.columns if c not in [*k, "t"]]
    # Changes sort before probes at the same instant, so a change at t counts for a probe at t.
    both = (changes.select(*k, "t", "delta", F.lit(0).alias("_kind"),
                           *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in rest])
            .unionByName(probes.select(*k, "t", F.lit(0).alias("delta"), F.lit(1).alias("_kind"), *rest)))
    return (running_sum(both, k, ["t", "_kind"], F.col("delta"), "count").where(F.col("_kind") == 1)
            .select(*k, "t", *rest, "count"))


def join_in_force(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Points with the intervals of the same key that hold their time: from ``start`` on and before ``end``, if it has one.

    The points are split into runs of equal size, and an interval goes only to the runs
    of its key whose times it reaches, so a key with most of the rows is many tasks' work.
    """
    placed = in_runs(points, [key, at])
    spans = placed.groupBy(key, "_run").agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    reached = (intervals.join(spans, key)
               .where((F.col(start) <= F.col("_last")) & (F.col(end).isNull() | (F.col(end) > F.col("_first"))))
               .drop("_first", "_last"))
    return (placed.join(reached, [key, "_run"])
            .where((F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))).drop("_run"))
