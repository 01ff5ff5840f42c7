"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of integers, by the method of the Four Russians.  A
candidate's components are cut into bits; the bits of equal rank of eight neighbouring
components make one byte.  For each anchor and each group of eight components a table
holds the sum of every subset of the anchor's components, so that a byte looks up what its
bits add, and the sums are put together by shifting each rank to its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.functions.dedup import one_row_per_key
from zonestream.llm.tiles import against_all
from zonestream.session import run_dir

BLOCK_ROWS = 2048       # candidates in a block
PART_ANCHORS = 128      # anchors in a part
LARGEST = 1 << 26       # components have to be smaller, so that products of 1,024 of them add up in 64 bits
NONE = np.iinfo(np.int64).min
SUBSETS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int64)  # bits of each byte, highest first
BLOCK = "width int, ids array<long>, labels array<int>, ranks int, bits binary"


def bit_bytes(vectors: np.ndarray) -> np.ndarray:
    """Bits of integer vectors in two's complement, ``rank, group of eight components, row``."""
    ranks = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1)).bit_length() + 1
    return np.stack([np.packbits((vectors >> r & 1).astype(np.uint8), axis=1).T for r in range(ranks)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``group of eight components, byte, anchor``: the sum of the components that the byte's bits choose."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    return np.stack([SUBSETS @ padded[:, i:i + 8].T for i in range(0, padded.shape[1], 8)])


def scores(bits: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products, ``row, anchor``.  The highest rank is the sign and counts below zero."""
    total = np.zeros((bits.shape[2], sums.shape[2]), np.int64)
    for rank, groups in enumerate(bits):
        part = sum(table[row] for table, row in zip(sums, groups))
        total += (-part if rank == len(bits) - 1 else part) << rank
    return total


def highest(found: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each column, ties to the earlier row."""
    found, k = np.where(allowed, found, NONE), min(k, len(found))
    least = np.partition(found, len(found) - k, axis=0)[len(found) - k]
    above, equal = found > least, (found == least) & allowed
    return np.nonzero(above | equal & (equal.cumsum(0) <= k - above.sum(0)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = np.asarray(batch.column(0))
        for w in np.unique(width):
            rows = batch.filter(pa.array(width == w)).sort_by("id")
            for at in range(0, rows.num_rows, BLOCK_ROWS):
                own = rows.slice(at, BLOCK_ROWS)
                bits = bit_bytes(np.asarray(own.column(3).flatten()).reshape(-1, w))
                one = [pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), pa.concat_arrays([own.column(i)]))
                       for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array([w], pa.int32()), *one, pa.array([len(bits)], pa.int32()),
                                                  pa.array([bits.tobytes()])], ["width", "ids", "labels", "ranks", "bits"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.StructArray, np.ndarray]]:
    """Ids and labels of the candidates, the anchors, and their scores."""
    for batch in batches:
        for i in range(batch.num_rows):
            tile = {name: batch.column(name)[i] for name in batch.schema.names}
            ids, labels, anchors = np.asarray(tile["ids"].values), np.asarray(tile["labels"].values), tile["anchors"].values
            bits = np.frombuffer(tile["bits"].as_buffer(), np.uint8).reshape(tile["ranks"].as_py(), -1, len(ids))
            vectors = np.asarray(anchors.field("vector").flatten()).reshape(len(anchors), -1)
            yield ids, labels, anchors, scores(bits, subset_sums(vectors))


def _positives(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, anchors, found in _tiles(batches):
            anchor_ids = np.asarray(anchors.field("id"))
            allowed = (labels[:, None] == np.asarray(anchors.field("label"))) & (ids[:, None] != anchor_ids)
            row, column = highest(found, allowed, k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids[column], ids[row], found[row, column])],
                                             ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(k: int, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, anchors, found in _tiles(batches):
            anchor_ids, positives = np.asarray(anchors.field("id")), anchors.field("positives")
            other = labels[:, None] != np.asarray(anchors.field("label"))
            count = np.diff(np.asarray(positives.offsets))
            positive = positives.flatten()
            positive_ids, upper = np.asarray(positive.field("positive_id")), np.asarray(positive.field("positive_score"))
            first = np.cumsum(count) - count
            for turn in range(count.max(initial=0)):
                own = np.flatnonzero(count > turn)
                top, of_own = upper[first[own] + turn], found[:, own]
                # The least score is percent / 100 of the positive's, rounded up without leaving 64 bits.
                whole, rest = np.divmod(top, 100)
                least = whole * percent - (-rest * percent // 100)
                row, column = highest(of_own, other[:, own] & (of_own <= top) & (of_own >= least), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor_ids[own][column], positive_ids[first[own] + turn][column], ids[row],
                                           top[column], of_own[row, column])],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def _best(found: DataFrame, of: list[str], score: str, id_col: str, k: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``; a score is the inner product with the anchor.
    An anchor's positives are the other rows of its label with the highest scores.  For each
    of them come the highest rows of other labels that score no more than it and at
    least ``percent`` of it.  Ties go by smaller id.  ``is_anchor`` is a condition on the
    column ``id``.  Rows meet rows of their own width.

    Rows take no part that lack an id, a label or a vector, or have a component that is
    null, not finite, or 2**26 or more once scaled.  A repeated id counts once, with the
    greatest of its labels and then vectors.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "hard-negatives")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                 F.col(vector_col).cast("array<double>").alias("vector"))
     .dropna().filter(whole & (F.size("vector") > 0)).transform(one_row_per_key, ["id"])
     .select(F.size("vector").alias("width"), "id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
     .write.parquet(f"{path}/rows"))
    known = spark.read.parquet(f"{path}/rows")
    known.mapInArrow(_pack, BLOCK).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    blocks = blocks.repartition(max(1, blocks.count()))  # a tile is much work and few bytes

    anchors = known.filter(is_anchor)
    sizes = anchors.groupBy("width").agg(F.ceil(F.count("*") / PART_ANCHORS).alias("parts"))
    numbered = sizes.withColumn("before", F.sum("parts").over(Window.orderBy("width")) - F.col("parts"))  # a row for each width
    part = (F.col("before") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("part")

    def parts(anchors: DataFrame, columns: list[str]) -> DataFrame:
        placed = anchors.join(F.broadcast(numbered), "width").select("width", part, F.struct(*columns).alias("anchor"))
        return placed.groupBy("width", "part").agg(F.collect_list("anchor").alias("anchors"))

    parts(anchors, ["id", "label", "vector"]).write.parquet(f"{path}/anchors")
    near = against_all(blocks, spark.read.parquet(f"{path}/anchors"), _positives(positives),
                       "anchor_id long, positive_id long, positive_score long", f"{path}/positives", ("width",))
    near = (_best(near, ["anchor_id"], "positive_score", "positive_id", positives)
            .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    parts(anchors.join(near, "id"), ["id", "label", "vector", "positives"]).write.parquet(f"{path}/with-positives")
    found = against_all(blocks, spark.read.parquet(f"{path}/with-positives"), _negatives(negatives, percent),
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", f"{path}/negatives", ("width",))
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh row has moved on to the next of ten labels."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("id") % 100 == 0)
