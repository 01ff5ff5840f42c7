"""A query set held against all rows of a table, block against block.

The table is packed to rows that each hold a block of it; the queries to numbered
parts of bounded size.  A few parts at a time are broadcast and meet every block
where it lies, so the table itself is not shuffled for them, and what is broadcast
does not grow with the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS_AT_ONCE = 8


def against_all(blocks: DataFrame, parts: DataFrame, search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str, path: str, on: tuple[str, ...] = ()) -> DataFrame:
    """What ``search`` finds in the tiles, each a row of the columns of a block and of a part.

    ``parts`` are numbered from 0 in the column ``part``.  A block meets the parts that equal
    it in the columns ``on``; one task gets all its tiles.  Results are written to ``path``, one folder for each group of parts.
    """
    spark = blocks.sparkSession
    last = parts.agg(F.max("part")).first()[0]
    found = spark.createDataFrame([], schema)
    for first in range(0, -1 if last is None else last + 1, PARTS_AT_ONCE):
        upto = min(last, first + PARTS_AT_ONCE - 1)
        own = F.broadcast(parts.filter(F.col("part").between(first, upto)))  # PARTS_AT_ONCE parts at most
        tiles = blocks.withColumn("part", F.explode(F.sequence(F.lit(first), F.lit(upto)))).join(own, ["part", *on])
        tiles.mapInArrow(search, schema).write.parquet(f"{path}/{first}")
        found = found.union(spark.read.schema(schema).parquet(f"{path}/{first}"))
    return found
