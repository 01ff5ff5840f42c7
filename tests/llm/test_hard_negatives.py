"""Hard negatives against a plain restatement, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonestream.llm import hard_negatives as H

ROWS = "vec_id long, embedding array<float>, label int, rank string"


def test_scores_equal_inner_products():
    r = np.random.default_rng(3)
    for width, most in ((1, 1), (5, 200), (8, 2), (64, 300), (70, 2**25)):
        rows, anchors = r.integers(-most, most, (50, width)), r.integers(-most, most, (7, width))
        assert (H.scores(H.bit_bytes(rows), H.subset_sums(anchors)) == rows @ anchors.T).all()


def plain(rows, anchor_every, k=5):
    found = []
    rows = [(i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows]
    for anchor, v, label in (r for r in rows if r[0] % anchor_every == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor and len(v) == len(w))
        for positive, pid, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:k]
            found += [(anchor, pid, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return found


@pytest.mark.parametrize("block_rows, part_anchors", [(2048, 128), (40, 3)])
def test_equals_plain_search(spark, monkeypatch, block_rows, part_anchors):
    monkeypatch.setattr(H, "PART_ANCHORS", part_anchors)
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(0.1, 0.2, 9 if i % 5 else 4).astype(np.float32)], i % 3) for i in range(400)]
    for i in range(100, 180):
        rows[i] = (i, rows[40][1], i % 3)  # many ties, among them anchors
    odd = [(400, None, 1), (410, [float("nan")] * 9, 1), (420, [None] * 9, 1), (430, [1.0] * 9, None), (None, [1.0] * 9, 1),
           (440, [float("inf")] * 9, 1), (450, [], 1)]
    table = spark.createDataFrame([(*x, "x") for x in rows + odd + rows[:3]], ROWS)
    got = H.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(tuple(x) for x in got.collect()) == sorted(plain(rows, 10))


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], ROWS), F.col("id") % 10 == 0).count() == 0
