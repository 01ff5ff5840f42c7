"""Benchmark items that occur in documents, also with a few edits.

An item with at most k edits, cut into k + 1 pieces, keeps one piece intact.  All
pieces are looked for at once in one pass over a text; around every piece found,
the least number of edits that turns the item into a stretch of the text is
computed with bit-parallel dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_PERCENT = 8      # edits allowed for each 100 characters of an item
LEAST_CHARS = 40       # shorter items have to be there word for word
BLOCK_BYTES = 4 << 20  # item text that one pass looks for


def plain(text: str) -> str:
    """Small letters and single spaces."""
    return " ".join(text.lower().split())


class Item:
    """A benchmark item, ready to be looked for."""

    def __init__(self, item_id: int, text: str, percent: int):
        self.item_id, self.length = item_id, len(text)
        self.short = len(text) < LEAST_CHARS
        self.budget = 0 if self.short else len(text) * percent // 100
        self.places: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.places[letter] = self.places.get(letter, 0) | 1 << i
        cuts = [len(text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def edits(self, text: str) -> int:
        """Fewest edits between the item and any stretch of the text."""
        every, top = (1 << self.length) - 1, 1 << (self.length - 1)
        up, down, now = every, 0, self.length
        best = now
        for letter in text:
            same = self.places.get(letter, 0)
            diagonal = (((same & up) + up) ^ up) | same | down
            more, less = down | (every & ~(diagonal | up)), up & diagonal
            now += bool(more & top) - bool(less & top)
            best = min(best, now)
            more, less = more << 1 & every, less << 1 & every
            steady = same | down
            up, down = less | (every & ~(steady | more)), more & steady
        return best


class Finder:
    """Looks for all items in a text at once."""

    def __init__(self, items: Iterable[tuple[int, str]], percent: int = ERROR_PERCENT):
        self.automaton = ahocorasick.Automaton()
        uses: dict[str, list[tuple[Item, int]]] = {}
        for item_id, text in items:
            item = Item(item_id, plain(text), percent)
            for at, piece in item.pieces:
                uses.setdefault(piece, []).append((item, at))
        for piece, used in uses.items():
            self.automaton.add_word(piece, (len(piece), used))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict[str, int]]:
        text = plain(text)
        starts: dict[Item, list[int]] = {}
        for end, (length, used) in self.automaton.iter(text):
            for item, at in used:
                starts.setdefault(item, []).append(end + 1 - length - at)
        found = []
        for item, places in starts.items():
            if item.short:
                if any(not (text[max(0, p - 1):p].isalnum() or text[p + item.length:p + item.length + 1].isalnum()) for p in places):
                    found.append({"item_id": item.item_id, "edits": 0})
                continue
            best, spans = item.budget + 1, []
            for place in sorted(places):
                low, high = max(0, place - item.budget), place + item.length + item.budget
                if spans and low <= spans[-1][0] + item.budget:
                    spans[-1][1] = high  # nearly the same place
                else:
                    spans.append([low, high])
            for low, high in spans:
                best = min(best, item.edits(text[low:high]))
                if best == 0:
                    break
            if best <= item.budget:
                found.append({"item_id": item.item_id, "edits": best})
        return sorted(found, key=lambda x: x["item_id"])


def benchmark_items(text: Column, benchmark: DataFrame, percent: int = ERROR_PERCENT,
                    id_col: str = "item_id", text_col: str = "text") -> Column:
    """``item_id`` and ``edits`` of every item that a text holds, as an array.

    Case and white space don't count.  Items of under 40 characters count only as exact
    copies between word borders.  Items without an id or a text are left out; a null text holds none.  Items go to the executors in blocks
    of bounded size, each of which makes its own pass over the texts.
    """
    items = (benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
             .dropna().distinct())
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = F.array().cast("array<struct<item_id: bigint, edits: int>>")
    for block in range(blocks):
        own = [(r["item_id"], r["text"]) for r in
               items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        own = [(i, t) for i, t in own if plain(t)]
        if own:
            found = F.concat(found, _finder(own, percent)(text))
    return found


def _finder(items: list[tuple[int, str]], percent: int):
    kept: list[Finder] = []

    @F.arrow_udf("array<struct<item_id: bigint, edits: int>>")
    def find(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(Finder(items, percent))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        return pa.array([kept[0].find(t.as_py() or "") for t in texts], kind)

    return find


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item in a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = benchmark_items(F.col("text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(items).alias("item")).select("doc_id", "item.item_id", "item.edits")
