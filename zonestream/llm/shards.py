"""Contiguous shards of near-equal bytes that keep equal texts together.

Documents are ordered by the CRC-32 of their text.  Rows of one checksum are an
atomic group, so equal texts never part.  A binary search finds the smallest
shard capacity at which a greedy pass over the ordered group sizes needs no more
than the wanted number of shards, and the shards are cut where that pass cuts.

The search runs on sums by checksum prefix, never on the groups themselves:
4,096 prefixes at first, and then only the prefixes in which a cut may still
fall are split further, so what reaches the driver does not grow with the data.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.session import run_dir

CHECKSUM_BITS = 32
FIRST_BITS = 12     # checksum prefix length of the first sums
STEP_BITS = 10      # bits added each time a prefix is split
SPLIT_AT_ONCE = 128  # prefixes split in one query
SLOT_CELLS = 1024   # cells per shard in which rows are numbered side by side


class PrefixSums:
    """Byte sums of checksum prefixes in order: ``(first checksum, bits, bytes)``."""

    def __init__(self, parts: list[tuple[int, int, int]]):
        self.parts = sorted(parts)
        self.ends = [0, *accumulate(p[2] for p in self.parts)]

    def cuts(self, capacity: int, divisible: bool) -> list[int]:
        """Byte offsets at which a greedy pass closes its shards.

        A group over the capacity has a shard of its own.  With ``divisible``,
        prefixes that hold several checksums can be cut anywhere, which bounds
        from below what splitting them could still bring.
        """
        found, at, total = [], 0, self.ends[-1]
        while at < total:
            i = bisect_right(self.ends, at + capacity) - 1
            if i == len(self.parts):
                at = total
            elif divisible and self.parts[i][1] < CHECKSUM_BITS:
                at += capacity
            else:
                at = self.ends[i] if self.ends[i] > at else self.ends[i + 1]
            found.append(at)
        return found

    def smallest_capacity(self, shards: int, divisible: bool) -> int:
        low, high = 1, max(1, self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if len(self.cuts(middle, divisible)) <= shards:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, low: int, high: int) -> list[int]:
        """Places of the prefixes in which a cut of a capacity from low to high may fall."""
        first, last = self.cuts(low, False), self.cuts(high, True)
        last += [self.ends[-1]] * (len(first) - len(last))
        inside: set[int] = set()
        for a, b in zip(first, last):
            inside.update(range(max(0, bisect_right(self.ends, min(a, b)) - 1),
                                min(len(self.parts), bisect_right(self.ends, max(a, b)))))
        return [i for i in inside if self.parts[i][1] < CHECKSUM_BITS]


def _sums(rows: DataFrame, bits: int) -> list[tuple[int, int, int]]:
    width = 1 << (CHECKSUM_BITS - bits)
    sums = rows.groupBy(F.floor(F.col("text_crc32") / width).alias("prefix")).agg(F.sum("size").alias("size"))
    return [(r["prefix"] * width, bits, r["size"]) for r in sums.collect()]


def shard_bounds(rows: DataFrame, shards: int) -> list[int]:
    """First checksum of every shard but the first, for rows of ``text_crc32`` and ``size``.

    The largest shard is as small as any contiguous cut allows.
    """
    sums = PrefixSums(_sums(rows, FIRST_BITS))
    while True:
        high = sums.smallest_capacity(shards, divisible=False)
        low = sums.smallest_capacity(shards, divisible=True)
        split = sums.undecided(low, high) if low < high else []
        if not split:
            break
        split = sorted(split, key=lambda i: -sums.parts[i][2])[:SPLIT_AT_ONCE]
        kept = [p for i, p in enumerate(sums.parts) if i not in set(split)]
        by_bits: dict[int, list[int]] = {}
        for i in split:
            first, bits, _ = sums.parts[i]
            by_bits.setdefault(bits, []).append(first >> (CHECKSUM_BITS - bits))
        for bits, prefixes in by_bits.items():
            prefix = F.floor(F.col("text_crc32") / (1 << (CHECKSUM_BITS - bits)))
            kept += _sums(rows.filter(prefix.isin(prefixes)), min(CHECKSUM_BITS, bits + STEP_BITS))
        sums = PrefixSums(kept)
    at = {end: part[0] for end, part in zip(sums.ends, sums.parts)}
    return [at[c] for c in sums.cuts(high, False)[:-1]]


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the UTF-8 length plus one; a null text has size 1 and shares the
    group of the empty text.  Slots number the rows of a shard from 0 without
    gaps, in an order that mixes the documents.  Repeated rows each get a slot.
    A group larger than an even share stands alone and the others share the
    rest evenly.  ``grown_shard`` is null: under the law ``bytes`` another shard
    count gives another cut.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = run_dir(spark, "shards")
    docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32")).write.parquet(path)
    rows = spark.read.parquet(path)
    bounds = shard_bounds(rows, shards)
    shard = F.lit(0)
    for bound in bounds:
        shard = shard + (F.col("text_crc32") >= bound).cast("int")
    mixed = F.xxhash64("doc_id", "text_crc32")
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(mixed, F.lit(SLOT_CELLS)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")))
    inside = Window.partitionBy("shard", "cell").orderBy(mixed, "doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(inside) - 1)
            .join(cells, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards of near-equal bytes."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
