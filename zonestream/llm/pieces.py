"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A model first rewrites a text: its compiled character map replaces the longest
prefix it knows at each place.  The rewriting records where each character came
from, and through that record every piece is projected back to a span of bytes
of the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm.segments import SegmentTable, list_ends, text_slices

SPACE = "▁"  # how a model writes a space
TEXT_BYTES = 2 << 20  # text that is encoded at once
KEPT_IDS = 1_000_000  # ids of repeated words that a task remembers

_CODECS: dict[str, "PieceCodec"] = {}


class PieceCodec:
    """Encoder and decoder of one model file.

    Where a model keeps texts as they are and no piece goes on past a space, the
    pieces of a text are those of its words, each with the space before it, and
    repeated words are looked up.  Texts with runs of spaces, and all texts of
    any other model, are encoded whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        rules = spec.normalizer_spec
        pieces = [p.piece for p in spec.pieces]
        own = {p.type for p in spec.pieces} & {spec.SentencePiece.USER_DEFINED}
        self.by_word = (spec.trainer_spec.model_type == spec.trainer_spec.BPE
                        and spec.trainer_spec.byte_fallback and not own
                        and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                        and rules.add_dummy_prefix and rules.escape_whitespaces
                        and not spec.trainer_spec.treat_whitespace_as_suffix
                        and not any(SPACE in p.lstrip(SPACE) for p in pieces))
        self.is_byte = np.array([p.type == spec.SentencePiece.BYTE for p in spec.pieces])
        self.width = np.where(self.is_byte, 1, [len(p.replace(SPACE, " ").encode()) for p in pieces])
        # The model itself puts a space before a text, and so before each word.
        self.table = SegmentTable(lambda words: self.model.encode(words, num_threads=1), KEPT_IDS)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, first bytes and ends (in bytes of the source) of the pieces of each text."""
        texts = pc.fill_null(texts, "")
        plain = pa.array(np.full(len(texts), self.by_word))
        for odd in ("  ", SPACE):
            plain = pc.and_not(plain, pc.match_substring(texts, odd))
        plain = pc.and_not(plain, pc.match_substring_regex(texts, "^ | \\z|^\\z"))
        words = pc.split_pattern(texts.filter(plain), " ")
        ids, ends = self.table.expand(words.values)
        ends = list_ends(words, ends)
        upto = np.cumsum(self.width[ids])
        found, at = [], 0
        for text, fits in zip(texts, plain.to_pylist()):
            if not fits:
                found.append(self._encode_whole(text.as_py()))
                continue
            rows = slice(ends[at - 1] if at else 0, ends[at])
            last = upto[rows] - (upto[rows.start - 1] if rows.start else 0) - 1
            first = np.maximum(last - self.width[ids[rows]], 0)
            found.append((ids[rows], first, last))
            at += 1
        return found

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rewritten, source = self.model.normalize(text, with_offsets=True)
        source = [*source[:len(rewritten)], len(text)]
        byte_at = np.cumsum([0, *(len(c.encode()) for c in text)])
        ids, pieces = self.model.encode(text), self.model.encode(text, out_type=str)
        starts, ends, at, inside = [], [], 0, 0
        for i, piece in zip(ids, pieces):
            low = byte_at[source[at]]
            if self.is_byte[i]:  # one byte of a character that has no piece
                high = byte_at[source[at + 1]]
                starts.append(min(low + inside, high))
                inside += 1
                if inside == len(rewritten[at].encode()):
                    at, inside = at + 1, 0
                ends.append(min(low + inside, high) if inside else high)
            else:
                at += len(piece)
                starts.append(low)
                ends.append(byte_at[source[at]])
        return np.array(ids, np.int32), np.array(starts, np.int32), np.array(ends, np.int32)


def _codec(path: str) -> PieceCodec:
    if path not in _CODECS:
        _CODECS[path] = PieceCodec(path)
    return _CODECS[path]


def encode_pieces(docs: DataFrame, model: str, end_id: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends`` of every row: piece ids and their byte spans in the text.

    ``model`` is the path of a model file.  ``end_id`` closes every document, with
    an empty span at the end of its text.  A null or empty text has no other piece.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for rows in text_slices(batch, 1, TEXT_BYTES):
                found = codec.encode(rows.column(1))
                ends = np.cumsum([len(ids) for ids, _, _ in found])
                ids, first, last = (np.concatenate(x).astype(np.int32) for x in zip(*found))
                if end_id is not None:
                    length = [x[-1] if len(x) else 0 for _, _, x in found]
                    ids, first, last = (np.insert(a, ends, b) for a, b in
                                        ((ids, end_id), (first, length), (last, length)))
                    ends = ends + np.arange(1, len(ends) + 1)
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, first, last))],
                    ["doc_id", "ids", "starts", "ends"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>"))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: the text that the ids of every row spell."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            lists = batch.column(1)
            ids, offsets = np.asarray(lists.values), np.asarray(lists.offsets)
            texts = [codec.model.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model, end_id=2)
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spelled, 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
