"""Exact nearest neighbours by inner product, block against block.

Vectors are joined as blocks of rows.  A tile of 8-bit products bounds every
inner product from both sides; only pairs whose upper bound reaches a query's
present k-th best are computed anew from the original numbers, and a heap for
each query keeps the best of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 2048


class Block:
    """Vectors with their 8-bit form and what it leaves out."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(1) / 127
        self.small = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        kept = self.small * self.scale[:, None]
        self.kept, self.lost = np.linalg.norm(kept, axis=1), np.linalg.norm(vectors - kept, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)


def search_tile(queries: Block, others: Block, heaps: list[list[tuple[float, int]]], k: int) -> None:
    """Push the tile's best pairs to the heaps of the queries, as ``(score, -id)``."""
    # Products of 8-bit numbers are summed exactly by either float type at these widths.
    exact = np.float32 if queries.small.shape[1] <= 1000 else np.float64
    near = (queries.small.astype(exact) @ others.small.astype(exact).T).astype(np.float64)
    near *= queries.scale[:, None] * others.scale
    slack = queries.length[:, None] * others.lost + queries.lost[:, None] * others.kept
    slack += 1e-9 * (1 + queries.length[:, None] * others.length)
    near[queries.ids[:, None] == others.ids] = -np.inf
    low = near - slack
    best = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    best = np.maximum(best, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    q, o = np.nonzero((near + slack >= best[:, None]) & (near > -np.inf))
    for at in range(0, len(q), 1 << 16):
        i, j = q[at:at + (1 << 16)], o[at:at + (1 << 16)]
        scores = (queries.vectors[i] * others.vectors[j]).sum(1)
        for row, score, other in zip(i.tolist(), scores.tolist(), others.ids[j].tolist()):
            if len(heaps[row]) < k:
                heapq.heappush(heaps[row], (score, -other))
            else:
                heapq.heappushpop(heaps[row], (score, -other))


def _search(k: int):
    def block(rows: pa.ListScalar) -> Block:
        pairs = rows.values
        vectors = pairs.field("vector")
        return Block(np.asarray(pairs.field("id")), np.asarray(vectors.flatten()).reshape(len(pairs), -1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, queries, heaps = None, None, []

        def found() -> pa.RecordBatch:
            rows = [(int(q), -o, s) for q, heap in zip(queries.ids, heaps) for s, o in heap]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column(0)[i].as_py()
                if name != at:
                    if queries:
                        yield found()
                    at, queries = name, block(batch.column(1)[i])
                    heaps = [[] for _ in queries.ids]
                search_tile(queries, block(batch.column(2)[i]), heaps, k)
        if queries:
            yield found()

    return search


def _blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows packed to blocks of about ``BLOCK_ROWS``, and how many blocks there are for each vector width."""
    sizes = rows.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    packed = (rows.join(F.broadcast(sizes), "width")  # one row for each width of vectors
              .groupBy("width", F.pmod(F.xxhash64("id"), F.col("blocks")).alias(f"{name}_block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias(name)))
    return packed, sizes


def nearest(vectors: DataFrame, is_query: Column, k: int = 20,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query, ties to the smaller id.

    ``is_query`` is a condition on the column ``id``.  A query is held against all
    rows of other ids and of its own width.  Rows take no part whose id is null or
    whose vector is null, zero, or has a null or non-finite component; a repeated
    row counts once.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0)).distinct()
            .withColumn("width", F.size("vector")))
    queries, sizes = _blocks(rows.filter(is_query), "queries")
    others, _ = _blocks(rows, "others")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tiles = (others.join(F.broadcast(sizes), "width").withColumn("queries_block", F.explode(every))
             .join(queries, ["width", "queries_block"]))
    found = (tiles.select(F.concat_ws("/", "width", "queries_block").alias("name"), "queries", "others")
             .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all of them."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
