"""The best documents for each query by weighted terms, exact, without scoring every document.

Documents are vectors of impacts, one for each term; a query is a vector of weights.
Impacts grow with a term's share of the document's occurrences and level off; the score
is the inner product.  In a block, documents are put in order of the length of their
vectors and cut into buckets.  For a query that already has k documents:

* a bucket is passed over, with all that follow, if the query's length times the
  bucket's greatest length (Cauchy-Schwarz) can't reach the k-th best score;
* inside a bucket only documents with one of the query's heaviest terms come into question,
  as many terms as the rest can't make up for, and only while what they reach on those
  terms and the length of the rest leave room;
* what survives is scored anew over all terms, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.llm.segments import text_slices
from zonestream.llm.tiles import against_all
from zonestream.session import run_dir

BLOCK_BYTES = 4 << 20   # text in a block of documents
FILE_BLOCKS = 4         # blocks in a file; readers and writers hold all rows of a file at once
BUCKET = 1024           # documents in a bucket
PART_TERMS = 1 << 16    # terms in a part of the queries
PART_ITEMS = 2048       # queries in a part
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A-Z to lower case, other ASCII but letters and digits to a space, bytes of other characters as they are.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK = ("docs array<long>, lengths array<long>, terms array<string>, holders array<long>, "
         "held array<int>, places array<int>, counts array<int>")  # distinct terms of each document, then which and how often


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Terms of each text in turn; a text that starts or ends between terms has an empty one there."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    plain = (data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b"").translate(PLAIN)
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(plain)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(values, kind) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))

    for batch in batches:
        for docs in text_slices(batch, 1, BLOCK_BYTES):
            split = split_terms(docs.column(1))
            coded = split.values.dictionary_encode()
            places, terms = np.asarray(coded.indices).astype(np.int64), coded.dictionary
            owner = np.repeat(np.arange(len(docs)), np.diff(np.asarray(split.offsets)))
            real = (np.asarray(pc.binary_length(terms)) > 0)[places]
            owner, places = owner[real], places[real]
            width = len(terms) + 1
            held, counts = np.unique(owner * width + places, return_counts=True)
            rows, places = np.divmod(held, width)
            held = np.bincount(rows, minlength=len(docs))
            yield pa.RecordBatch.from_arrays(
                [one(docs.column(0), pa.int64()), one(np.bincount(owner, minlength=len(docs)), pa.int64()),
                 one(terms, pa.string()), one(np.bincount(places, minlength=len(terms)), pa.int64()),
                 *(one(x.astype(np.int32), pa.int32()) for x in (held, places, counts))],
                ["docs", "lengths", "terms", "holders", "held", "places", "counts"])


class Items:
    """Queries of a part: for each its terms by falling weight, and the best documents so far."""

    def __init__(self, items: pa.Array, k: int):
        self.ids, self.k = np.asarray(items.field("item_id")), k
        terms, weights = items.field("terms"), items.field("weights")
        coded = terms.flatten().dictionary_encode()
        self.terms = coded.dictionary
        ends = np.cumsum(np.asarray(pc.list_value_length(terms)))[:-1]
        self.places = np.split(np.asarray(coded.indices), ends)
        self.weights = np.split(np.asarray(weights.flatten()), ends)
        # Length of a query without its first j terms, for every j.
        self.rest = [np.sqrt(np.append(np.cumsum(w[::-1].astype(float) ** 2)[::-1], 0)) for w in self.weights]
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.ids]

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.best[item][0], scores), np.append(self.best[item][1], docs)
        order = np.lexsort((docs, -scores))[:self.k]
        self.best[item] = scores[order], docs[order]

    def least(self, item: int) -> int:
        """What a document has to score to come into question."""
        scores = self.best[item][0]
        return int(scores[-1]) if len(scores) == self.k else 1


class Impacts:
    """Impact vectors of a block's documents over the terms of a part, longest first."""

    def __init__(self, docs: np.ndarray, smoothing: np.ndarray, rows: np.ndarray, places: np.ndarray, counts: np.ndarray,
                 width: int, bucket: int):
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * smoothing[rows])
        length = np.sqrt(np.bincount(rows, impacts.astype(float) ** 2, len(docs)))
        order = np.argsort(-length, kind="stable")
        self.docs, self.length, self.width, self.bucket = docs[order], length[order], width, bucket
        rank = np.empty(len(docs), np.int64)
        rank[order] = np.arange(len(docs))
        by_doc = np.argsort(rank[rows], kind="stable")
        self.rows, self.places, self.impacts = rank[rows][by_doc], places[by_doc], impacts[by_doc]
        self.first = np.searchsorted(self.rows, np.arange(len(docs) + 1))
        # The same entries by bucket and term.
        key = self.rows // bucket * width + self.places
        self.by_term = np.argsort(key, kind="stable")
        self.of_term = np.searchsorted(key[self.by_term], np.arange((len(docs) // bucket + 1) * width + 1))

    def entries(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """All places from each start to its end, in turn."""
        count = ends - starts
        return np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())

    def exact(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of documents, each of which has an entry, with a query's weights over all terms."""
        starts, ends = self.first[rows], self.first[rows + 1]
        at = self.entries(starts, ends)
        return np.add.reduceat(weights[self.places[at]] * self.impacts[at], np.cumsum(ends - starts) - (ends - starts))

    def search(self, items: Items) -> None:
        """Bring the best documents of every query up to date."""
        dense = np.zeros(self.width, np.int64)
        for item, (places, weights, rest) in enumerate(zip(items.places, items.weights, items.rest)):
            dense[places] = weights
            for start in range(0, len(self.docs), self.bucket):
                longest, least = self.length[start], items.least(item)
                if rest[0] * longest * (1 + 1e-9) < least:
                    break  # no later bucket has longer vectors
                heavy = int(np.count_nonzero(rest * longest * (1 + 1e-9) >= least))
                own = start // self.bucket * self.width + places[:heavy]
                starts, ends = self.of_term[own], self.of_term[own + 1]
                at = self.by_term[self.entries(starts, ends)]
                rows, impacts = self.rows[at] - start, self.impacts[at].astype(float)
                size = min(self.bucket, len(self.docs) - start)
                reached = np.bincount(rows, np.repeat(weights[:heavy], ends - starts) * impacts, size)
                left = self.length[start:start + size] ** 2 - np.bincount(rows, impacts ** 2, size)
                room = reached + rest[min(heavy, len(weights))] * np.sqrt(np.maximum(left, 0) + 1e-9 * longest ** 2)
                rows = start + np.flatnonzero((reached > 0) & (room * (1 + 1e-9) >= least))
                if len(rows):
                    scores = self.exact(rows, dense)
                    items.add(item, scores[scores >= least], self.docs[rows[scores >= least]])
            dense[places] = 0


def _search(k: int, documents: int, occurrences: int, bucket: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, Items] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                tile = {name: batch.column(name)[i] for name in batch.schema.names}
                part = tile["part"].as_py()
                items = parts.get(part) or parts.setdefault(part, Items(tile["items"].values, k))
                place = np.asarray(pc.fill_null(pc.index_in(tile["terms"].values, value_set=items.terms), -1))
                docs, lengths, held, places, counts = (tile[c].values for c in ("docs", "lengths", "held", "places", "counts"))
                smoothing = 50 + 50 * np.asarray(lengths) * documents // max(1, occurrences)
                places, rows = place[np.asarray(places)], np.repeat(np.arange(len(docs)), np.asarray(held))
                known = (places >= 0) & np.asarray(docs.is_valid())[rows]
                Impacts(np.asarray(docs.fill_null(0)), smoothing, rows[known], places[known], np.asarray(counts)[known].astype(np.int64),
                        len(items.terms), bucket).search(items)
        for items in parts.values():
            count = [len(scores) for scores, _ in items.best]
            scores, docs = (np.concatenate(x) for x in zip(*items.best))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items.ids, count)), pa.array(docs), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])
    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents of each item with the highest scores above 0.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case.  Equal scores go by smaller id.  A repeated document is ranked as often as it
    occurs; one without an id counts in the statistics, but is not ranked.  Texts of one
    item id are one item, and items without an id or a known term find nothing.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "lexical-search")
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(_pack, BLOCK).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(f"{path}/blocks"))
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    totals = blocks.select(F.size(F.filter("lengths", lambda n: n > 0)).cast("long").alias("documents"),
                           F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("occurrences"))
    documents, occurrences = (x or 0 for x in totals.agg(F.sum("documents"), F.sum("occurrences")).first())

    lower = F.translate(F.col(item_text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (items.select(F.col(item_col).cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("term"))
             .dropna().distinct())
    held = (blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
            .join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders")))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("holders") + 1)))
    of_item = F.reverse(F.array_sort(F.collect_list(F.struct(weight.alias("weight"), "term"))))
    asked.join(held, "term").groupBy("item_id").agg(of_item.alias("t")).select(
        "item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")).write.parquet(f"{path}/items")
    vectors = spark.read.parquet(f"{path}/items")
    count, terms = vectors.agg(F.count("*"), F.sum(F.size("terms"))).first()
    n_parts = 1 + max(count // PART_ITEMS, (terms or 0) // PART_TERMS)
    (vectors.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)).cast("int").alias("part"))
     .agg(F.collect_list(F.struct("item_id", "terms", "weights")).alias("items")).write.parquet(f"{path}/parts"))
    parts = spark.read.parquet(f"{path}/parts")

    found = against_all(blocks, parts, _search(k, documents, occurrences, BUCKET), "item_id long, doc_id long, score long", f"{path}/found")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are closest to each benchmark item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
