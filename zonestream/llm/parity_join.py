"""Near-duplicate texts by an exact Jaccard join of their word shingles.

Texts whose shingle sets differ in at most d elements agree on at least one of
any d + 1 parts into which the shingles are dealt by hash.  The parity of a part,
the XOR of its shingles' hashes, stands for its content: flipping one shingle
flips the part, so the number of parities that differ never exceeds the size of
the symmetric difference.  Texts are joined on equal parities within bands of
like set sizes.  A pair found so is dropped where the bit parities of the two whole
sets already differ in too many bits, and verified on the whole sets otherwise.

Parts of fewer than two shingles say little and are passed over.  A set that
lacks enough fuller parts is dealt again with another seed until it has them, as
is its partner, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.functions.components import connected_components
from zonestream.llm.segments import list_ends, text_slices
from zonestream.session import run_dir

BAND = 1.6       # ratio between the set sizes at which bands of sizes start
SPARE = 1.38     # parts dealt for each part that has to match
FULL = 2         # shingles that make a part worth matching
TEXT_BYTES = 4 << 20  # text that is worked on at once
LEAST_PERCENT = 80  # below, sets may have too few parts of two shingles for any number of dealings
SKETCH_LONGS = 8  # 64-bit numbers in the bit parities of a whole set
WIDE_LONGS = 64   # the same for sets of WIDE_FROM elements or more, which fill the short ones
WIDE_FROM = 600
PAIRED_NODES = 50  # nodes of a key up to which all of them are paired
COMMON = 3        # keys that similar sets of COMMON_FROM elements or more share at least; smaller ones share one
COMMON_FROM = 100
PEELINGS = 3      # times that nodes with too few large keys are taken out of them
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, odd


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * MULTIPLIER
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words is one shingle; without words or text the set is empty.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = split.values
    coded = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64,
                         len(coded.dictionary))[np.asarray(coded.indices)]
    real = np.asarray(pc.binary_length(flat)) > 0  # splitting leaves an empty word at a white edge
    ends = list_ends(split, np.cumsum(real))
    hashes = hashes[real]
    rolled = hashes.copy()
    for i in range(1, words):
        rolled[:-i] = rolled[:-i] * MULTIPLIER + hashes[i:]
        rolled[-i:] = 0
    rolled = _mix(rolled)
    sets = []
    for a, b in zip(np.append(0, ends), ends):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                short = short * MULTIPLIER + h
            sets.append(_mix(short))
    return sets


def parity_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: any set at least ``percent`` similar to it shares one of them, or ``COMMON`` if both are large."""
    n = len(shingles)
    differ = n * (100 - percent) // percent  # most elements in which a similar set can differ
    if differ == 0:
        return _mix(np.bitwise_xor.reduce(shingles, keepdims=True) + np.uint64(n))
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    keys = []
    for b in (band, band + 1):
        least = BAND ** b
        if b > band and n * 100 < percent * (least - 1):
            break  # no similar set is large enough for the next band
        parts = int(SPARE * BAND * least * (100 - percent) / percent) + 2
        wanted, seed = differ + (COMMON if n >= COMMON_FROM else 1), 0
        while True:
            salt = _mix(np.array([b * 1000 + seed], np.uint64))
            dealt = (_mix(shingles ^ salt) >> np.uint64(33)) % np.uint64(parts)
            order = np.argsort(dealt, kind="stable")
            counts = np.bincount(dealt.astype(np.int64), minlength=parts)
            filled = np.flatnonzero(counts)
            parity = np.bitwise_xor.reduceat(shingles[order], (np.cumsum(counts) - counts)[filled])
            full = np.flatnonzero(counts[filled] >= FULL)[:wanted]
            keys.append(_mix(parity[full] ^ _mix(salt + filled[full].astype(np.uint64))))
            if len(full) == wanted:
                break
            seed += 1
    return np.concatenate(keys)


def bit_parities(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; one shingle flips one bit."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * longs), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1, TEXT_BYTES):
                sets = shingle_sets(rows.column(1), words)
                prints = [int(_mix(np.bitwise_xor.reduce(s, keepdims=True) + np.uint64(len(s)))[0]) if len(s) else 0
                          for s in sets]
                keys = [parity_keys(s, percent) if len(s) else s for s in sets]
                offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                bits = np.concatenate([bit_parities(s) for s in sets])
                wide = [bit_parities(s, WIDE_LONGS) if len(s) >= WIDE_FROM else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array(prints, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_LONGS),
                                              pa.array(bits)), pa.array(wide, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "keys", "bits", "wide"])
    return describe


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1, TEXT_BYTES):
                found = shingle_sets(rows.column(1), words)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets),
                                                              pa.array(np.concatenate(found).view(np.int64)))],
                    ["node", "shingles"])
    return sets


def _may_link(percent: int, a: str, b: str) -> Column:
    """Whether the sizes of two sets and the bits that differ leave room for the similarity.

    ``a`` and ``b`` are columns of ``n``, ``bits`` and ``wide``.
    """
    a, b = F.col(a), F.col(b)
    room = (100 - percent) * (a["n"] + b["n"])
    differ = sum((F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(SKETCH_LONGS)), F.lit(0))
    each = F.zip_with(a["wide"], b["wide"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))  # null unless both sets are large
    differ_wide = F.aggregate(each, F.lit(0), lambda total, x: total + x)
    return ((percent * F.greatest(a["n"], b["n"]) <= 100 * F.least(a["n"], b["n"])) & ((100 + percent) * differ <= room)
            & F.coalesce((100 + percent) * differ_wide <= room, F.lit(True)))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def _mixed_keys(shared: DataFrame, named: DataFrame) -> DataFrame:
    """``key, node, component, nodes`` of the keys whose nodes lie in different components; ``nodes`` counts those of the key."""
    of_key = Window.partitionBy("key")
    placed = (shared.select("key", "node").join(named, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    return (placed.withColumn("low", F.min("component").over(of_key)).withColumn("high", F.max("component").over(of_key))
            .withColumn("nodes", F.count(F.lit(1)).over(of_key)).filter("low != high").drop("low", "high"))


def _peeled(keys: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Keys with many nodes without those nodes that can't have a link there alone; ``nodes`` counts what is left.

    Large similar sets share several keys.  Unless one of these has few nodes, a node so needs
    several keys with many; texts that are alike in one common passage have fewer.
    Taking them out leaves other keys with few nodes, so it is done again.
    """
    least = F.when(F.col("sketch.n") * percent >= 100 * COMMON_FROM, COMMON).otherwise(1)
    large = F.col("nodes") > PAIRED_NODES
    keys = keys.join(sketches.select("node", least.alias("least")), "node")
    for _ in range(PEELINGS):
        keys = (keys.withColumn("large", F.count_if(large).over(Window.partitionBy("node")))
                .filter(~large | (F.col("large") >= F.col("least")))
                .withColumn("nodes", F.count(F.lit(1)).over(Window.partitionBy("key"))))
    return keys.select("key", "node", "component", "nodes")


def _held_against_centres(keys: DataFrame, named: DataFrame, links: DataFrame) -> DataFrame:
    """``centre, node``: the nodes of each key with the centre of the component that most of them belong to.

    That is the node of the component that links with the most first nodes of keys.
    Those are dealt at random, so the node that is like most of them lies in the middle.
    Keys of the same group of texts so have the same centre.
    """
    degrees = links.groupBy(F.col("b").alias("node")).agg(F.count_distinct("a").alias("degree"))
    centres = (named.join(degrees, "node", "left").groupBy("component")
               .agg(F.max(F.struct(F.coalesce("degree", F.lit(0)), "node"))["node"].alias("centre")))
    most = (keys.groupBy("key", "component").agg(F.count(F.lit(1)).alias("held"))
            .groupBy("key").agg(F.max(F.struct("held", "component"))["component"].alias("component"))
            .join(centres, "component", "left").select("key", F.coalesce("centre", "component").alias("centre")))
    return keys.select("key", "node").join(most, "key").select("centre", "node").filter("centre != node").distinct()


def _edits(held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What sets each node apart from its centre, and whether the two link.

    ``n`` and ``n_centre`` are the sizes of both sets, and ``size`` is the number of
    shingles that only one of them has.  These are ``edits``, unless the centre has too little of the
    node's set.  ``starts`` are the first of the shingles that the centre lacks, unless it has nearly all.
    A node that is similar to one without ``edits`` has ``starts``, as that one does: the part of
    a set that the centre has is at most ``1 - p + part / p`` in a set ``p`` similar to it.
    """
    centres = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("of_centre"))
    n, had = F.col("n"), F.col("n") - F.size("own")
    both = (held.join(sets, "node").join(centres, "centre")
            .select("centre", "node", F.size("shingles").alias("n"), F.size("of_centre").alias("n_centre"),
                    F.array_except("shingles", "of_centre").alias("own"), F.array_except("of_centre", "shingles").alias("lacked")))
    size = F.size("own") + F.size("lacked")
    spared = n - F.ceil(n * percent / 100)  # most shingles that a similar set can lack
    return both.select(
        "centre", "node", "n", "n_centre", size.alias("size"),
        F.when(10000 * had >= percent * (2 * percent - 100) * n, F.concat("own", "lacked")).alias("edits"),
        F.when(100 * had < percent * n, F.slice(F.array_sort("own"), F.lit(1), (spared + 1).cast("int"))).alias("starts"),
        ((100 + percent) * size <= (100 - percent) * (n + F.col("n_centre"))).alias("linked"))


def _pairs_by_starts(edits: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs that may link although their components differ, of nodes that their centre has too little of.

    Such nodes share shingles that the centre lacks, if they link.  The least of these is among
    the first of both, since few of a node's shingles can be missing in the other.
    """
    each = edits.select("centre", "node", F.explode("starts").alias("start")).join(placed, "node")
    other = each.toDF("other", "centre", "start", "other_component", "other_sketch")
    return (each.join(other, ["centre", "start"])
            .filter((F.col("node") < F.col("other")) & (F.col("component") != F.col("other_component"))
                    & _may_link(percent, "sketch", "other_sketch"))
            .select(F.col("node").alias("a"), F.col("other").alias("b")))


def _pairs_by_edits(edits: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs held against the same centre that may link although their components differ.

    One of the two, x, doesn't link with the centre, or both would be in its component.
    To link with x, the other one, y, has to share more than about half of its own
    edits with x.  So x has one of any edits of y that are one more than y can do
    without; the rarest are taken, which spares pairs that only differ from the
    centre at the same common places.
    """
    each = edits.select("centre", "node", "n", "n_centre", "linked", "size", F.explode("edits").alias("edit"))
    counted = each.withColumn("held_by", F.count(F.lit(1)).over(Window.partitionBy("centre", "edit")))
    place = F.row_number().over(Window.partitionBy("centre", "node").orderBy("held_by", "edit"))
    twice = (100 + percent) * F.col("size") + (100 - percent) * (F.col("n_centre") - F.col("n"))
    shared = F.floor(twice / (2 * (100 + percent))) + 1  # fewest edits that a linked pair has in common
    some = counted.withColumn("place", place).filter(F.col("place") <= F.col("size") - shared + 1).select("centre", "edit", "node").join(placed, "node")
    far = each.filter("not linked").select("centre", "edit", "node").join(placed, "node").toDF(
        "other", "centre", "edit", "other_component", "other_sketch")
    return (some.join(far, ["centre", "edit"])
            .filter((F.col("component") != F.col("other_component")) & _may_link(percent, "sketch", "other_sketch"))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two texts link when their sets of ``words``-word shingles are at least
    ``percent`` similar (intersection over union); a component holds all that
    links reach and is named by its smallest id.  Texts without words link with
    nothing.  Equal sets meet as one node, so copies never multiply the work.
    Repeated rows are rows of one component.  A null id counts as larger than all.

    Pairs are verified in steps.  First every node of a shared key is held
    against the key's smallest node.  Keys whose nodes still lie in different
    components give the pairs between those if they have few nodes.  Of larger ones, nodes
    that only share a passage with others are taken out.  The rest are held against
    the middle of the component that most of them belong to, and then paired by what sets them
    apart from it, so that their pairs don't grow with the square of the key's nodes.
    ``percent`` has to be 80 or more.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"a similarity of {percent} % is below the least of {LEAST_PERCENT} %")
    spark = docs.sparkSession
    path = run_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_describe(words, percent), "doc_id long, n_shingles long, node long, keys array<long>, bits array<long>, wide array<long>") \
        .write.parquet(f"{path}/rows")
    described = spark.read.parquet(f"{path}/rows")
    nodes = described.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    keys = described.join(nodes, ["node", "doc_id"], "left_semi").select("node", F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    (keys.select("key", "node", F.min("node").over(of_key).alias("first"), F.max("node").over(of_key).alias("last"))
     .filter("first != last").distinct().write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")
    sketches = described.select("node", F.struct(F.col("n_shingles").alias("n"), "bits", "wide").alias("sketch")).dropDuplicates(["node"])
    first = sketches.toDF("first", "first_sketch")
    pairs = (shared.filter("node != first").select("first", "node").distinct()
             .join(sketches, "node").join(first, "first")
             .filter(_may_link(percent, "sketch", "first_sketch"))
             .select(F.col("first").alias("a"), F.col("node").alias("b")))
    (rows.join(nodes.join(shared.select("node").distinct(), "node"), "doc_id", "inner")
     .select("node", "text").mapInArrow(_sets(words), "node long, shingles array<long>")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")
    _linked(pairs, sets, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    named = connected_components(links, "a", "b")
    _peeled(_mixed_keys(shared, named).filter(F.col("nodes") > PAIRED_NODES), sketches, percent).write.parquet(f"{path}/peeled")
    peeled = spark.read.parquet(f"{path}/peeled")
    large = peeled.filter(F.col("nodes") > PAIRED_NODES)
    _edits(_held_against_centres(large, named, links), sets, percent).write.parquet(f"{path}/edits")
    edits = spark.read.parquet(f"{path}/edits")
    links = links.union(edits.filter("linked").select("centre", "node"))

    named = connected_components(links, "a", "b")
    few = _mixed_keys(shared, named).filter(F.col("nodes") <= PAIRED_NODES).select("key", "node", "component").union(
        peeled.filter(F.col("nodes") <= PAIRED_NODES).join(named, "node", "left")
        .select("key", "node", F.coalesce(named["component"], "node")))
    mixed = few.join(sketches, "node")
    other = mixed.toDF("other", "key", "other_component", "other_sketch")
    rest = (mixed.join(other, (mixed["key"] == other["key"]) & (F.col("node") < F.col("other"))
                       & (F.col("component") != F.col("other_component"))
                       & _may_link(percent, "sketch", "other_sketch"))
            .select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = (sketches.join(edits.select("node").distinct(), "node").join(named, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component"), "sketch"))
    rest = rest.union(_pairs_by_edits(edits, placed, percent)).union(_pairs_by_starts(edits, placed, percent)).distinct()
    _linked(rest, sets, percent).write.parquet(f"{path}/more-links")
    links = links.union(spark.read.parquet(f"{path}/more-links"))

    named = connected_components(links, "a", "b").withColumnRenamed("component", "root")
    member = nodes.join(named, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    member = member.join(least, "root").select("node", "component_id")
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
            .join(member, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
