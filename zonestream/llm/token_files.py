"""Token files: Parquet tables of token ids in document order, and their readers.

One row holds one document: its id, the ids of its tokens as a list, their
number, and where they start in their part.  Token ids are dictionary-encoded,
the numbers delta-encoded, and small pages with page indexes let a reader fetch
a few documents, or only the numbers, without reading the other tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.llm.segments import SegmentTable, list_ends, text_slices
from zonestream.session import run_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10
PAGE_ROWS = 1000
TEXT_BYTES = 4 << 20  # text that is encoded at once

PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encoder of whole texts for a tokenizer file that drops white space.

    Such a tokenizer never joins characters across white space, so the ids of a
    text are those of its words.  Words of plain small letters, which the
    tokenizer's own rewriting leaves as they are, go straight to its merge model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.table = SegmentTable(self._encode_words)
        self.model = self.tokenizer.model
        self.spelling = {}
        for letter in PLAIN_LETTERS:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
            if self.tokenizer.normalizer.normalize_str(letter) == letter and len(split) == 1:
                self.spelling[ord(letter)] = split[0][0]
        self.plain = re.compile(f"[{''.join(map(chr, self.spelling))}]+").fullmatch if self.spelling else bool
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Ab, aB. ", "ab , ab . ")]
        self.folds = ids[0] == ids[1]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        plain = [self.plain(w) for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p],
                                                       add_special_tokens=False))
        spelling, tokenize = self.spelling, self.model.tokenize
        return [[t.id for t in tokenize(w.translate(spelling))] if p else next(others).ids
                for w, p in zip(words, plain)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in turn, and how many there are up to and with each text."""
        texts = pc.fill_null(texts, "")
        if self.folds:  # fewer distinct words: no capitals, and a comma or full stop apart
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])(\s)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        ids, ends = self.table.expand(words.values)
        return ids, list_ends(words, ends)


def _word_encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _encoder(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, 1, TEXT_BYTES):
                ids, ends = _word_encoder(path).encode(rows.column(1))
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                counts = np.diff(ends, prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ends), part, np.int32)),
                     pa.array(start + ends - counts), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them in ascending id order, each closed by ``end_id``.

    ``tokenizer`` is the path of a tokenizer file that drops white space.  A null
    or empty text gives the end id alone.  Null ids come first; rows of one id
    are ordered by the hash of their text.
    """
    order = [F.col("doc_id"), F.col("mark")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("mark"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("mark")
     .mapInArrow(_encoder(tokenizer, end_id),
                 "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#part_start", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts all ids before it.

    A query that leaves out ``ids`` reads none of the tokens.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    # One row for each written part, so its size is bounded by the number of files.
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        flat = np.asarray(lists.values).astype("<u4", copy=False)
        ends = np.asarray(lists.offsets)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: CRC-32 of the ids as little-endian 32-bit numbers."""
    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids and describe what the files hold."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_checksums(read_token_files(spark, path))
