"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of +1 and -1.  A sequence of three is bound into
one vector, the product of its letters' vectors, each rotated by its place.  A
text is the sum of its sequences, a language the sum of its texts, each at unit
length, and a text has the language to which its vector points most closely.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm.segments import text_slices

DIMENSIONS = 1024
TEXT_BYTES = 1 << 20  # text that is worked on at once
KEYS_AT_ONCE = 1 << 14  # sequences whose vectors are held at once
ROWS_AT_ONCE = 256    # texts whose counts are held as one matrix
UNKNOWN = "und"


@lru_cache(maxsize=None)
def _is_letter() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def _letter(code: int) -> np.ndarray:
    """The vector of a character; 0 stands for whatever is no letter."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """One row for each text, at unit length; zero for texts without letters."""
    small = pc.utf8_lower(pc.fill_null(texts, ""))
    codes = np.frombuffer(("\n" + "".join(t + "\n\n" for t in small.to_pylist())).encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    coded = pa.array(np.where(letter, codes, 0)).dictionary_encode()
    alphabet, place = np.asarray(coded.dictionary), np.asarray(coded.indices).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.utf8_length(small)) + 2)[:len(codes) - 2]
    whole = letter[1:-1]  # a sequence may start or end a word, or be a letter alone
    n = len(alphabet)
    grams = pa.array(((place[:-2] * n + place[1:-1]) * n + place[2:])[whole]).dictionary_encode()
    owner, gram = owner[whole], np.asarray(grams.indices)
    keys = np.asarray(grams.dictionary)
    vectors = np.array([_letter(int(c)) for c in alphabet], np.int8).reshape(n, DIMENSIONS)
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(keys), KEYS_AT_ONCE):
        own = keys[start:start + KEYS_AT_ONCE]
        bound = (vectors[own // (n * n)] * np.roll(vectors, 1, 1)[own // n % n] * np.roll(vectors, 2, 1)[own % n]).astype(np.float32)
        here = (gram >= start) & (gram < start + len(own))
        text, key = owner[here], gram[here] - start
        for first in range(0, len(texts), ROWS_AT_ONCE):
            rows = slice(*np.searchsorted(text, [first, first + ROWS_AT_ONCE]))
            height = min(ROWS_AT_ONCE, len(texts) - first)
            counts = np.bincount((text[rows] - first) * len(own) + key[rows], minlength=height * len(own))
            found[first:first + height] += counts.reshape(height, len(own)).astype(np.float32) @ bound
    length = np.linalg.norm(found, axis=1, keepdims=True)
    return np.divide(found, length, out=found, where=length > 0)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in text_slices(batch, 1, TEXT_BYTES):
            vectors = text_vectors(rows.column(1))
            langs = rows.column(0).dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                total[lang] = total.get(lang, 0) + vectors[np.asarray(langs.indices) == i].sum(0, np.float64)
    for lang, vector in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
             pa.array(vector)], ["lang", "place", "value"])


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Names and unit vectors of the languages of labelled texts; rows without label or text teach nothing.

    What reaches the driver is one vector for each language.
    """
    rows = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInArrow(_sums, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    langs = sorted({r["lang"] for r in rows})
    vectors = np.zeros((len(langs), DIMENSIONS))
    for r in rows:
        vectors[langs.index(r["lang"]), r["place"]] = r["value"]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return langs, np.divide(vectors, length, out=vectors, where=length > 0).astype(np.float32)


def language(text: Column, langs: list[str], vectors: np.ndarray) -> Column:
    """``lang_pred`` and ``score`` of a text: the nearest language and the cosine with it, at least 0.

    ``und`` with score 0 for a null text, one without letters, or where no language was learned.
    """
    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for rows in text_slices(batch, 0, TEXT_BYTES):
            found = text_vectors(rows.column(0))
            near = found @ vectors.T if langs else np.zeros((len(found), 1), np.float32)
            best = near.argmax(1)
            known = found.any(1) & bool(langs)
            names += [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores.append(np.where(known, near.max(1).clip(0, 1), 0).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]))],
                                          ["lang_pred", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    langs, vectors = learn_languages(docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", language(F.col("text"), langs, vectors).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
