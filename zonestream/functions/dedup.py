"""One row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per ``key``.

    Landed copies of a row are identical, so any copy will do; when a key
    does repeat with different content, the greatest row (by its columns in
    order) is kept whole, so the choice is the same on every run.  The
    aggregate is partial: each task first reduces its own copies.
    """
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    return (df.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"))
            .select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns]))
