"""Ranked search against a plain restatement, on documents and items made up here."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from zonestream.llm import lexical_search as L

DOCS = "doc_id long, text string, score string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranked(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("bucket, part_items", [(1024, 2048), (7, 3)])
def test_equals_plain_ranking(spark, monkeypatch, bucket, part_items):
    monkeypatch.setattr(L, "BUCKET", bucket)
    monkeypatch.setattr(L, "PART_ITEMS", part_items)
    r = random.Random(1)
    words = [f"w{int(r.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(r.choices(words, k=r.choice((1, 5, 40, 300))))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " .,!\x7f\n"), (403, "W1—é  Ünï_w2"), (404, docs[5][1]), docs[6], docs[6], (None, docs[7][1])]
    items = [(i, " ".join(r.choices(words, k=12)) + ".") for i in range(40)] + [(50, None), (51, "?"), (52, "unheard"), (53, "ünï W2 É")]
    got = L.best_documents(spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), k=9)
    assert sorted(tuple(x) for x in got.collect()) == sorted(ranked(docs, items, 9))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.best_documents(docs.filter("false"), items).count() == L.best_documents(docs, items.filter("false")).count() == 0
    assert [tuple(x) for x in L.best_documents(docs, items).collect()] == list(ranked([(1, "a b")], [(1, "a")], 50))


def test_stored_blocks_are_few_to_a_file(spark, monkeypatch, tmp_path):
    """However much text a task reads, a file holds no more blocks than a reader can take at once."""
    monkeypatch.setattr(L, "run_dir", lambda *_: str(tmp_path))
    docs = [(i, f"w{i} " * 20) for i in range(40)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"  # each batch is a block of its own
    before = spark.conf.get(batch)
    spark.conf.set(batch, "4")
    got = L.best_documents(spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).coalesce(1),
                           spark.createDataFrame([(1, "w7 w8")], "item_id long, text string"))
    spark.conf.set(batch, before)
    assert [tuple(r) for r in got.collect()] == list(ranked(docs, [(1, "w7 w8")], 50))
    held = [pq.read_metadata(f).num_rows for f in (tmp_path / "blocks").glob("*.parquet")]
    assert sum(held) > L.FILE_BLOCKS >= max(held)
