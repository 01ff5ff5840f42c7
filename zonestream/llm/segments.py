"""Token ids of whole texts, put together from segments that are encoded once.

A tokenizer that never merges across a segment's border gives a text the ids of
its segments in turn.  Words repeat a lot, so encoding the distinct ones and
gathering their ids costs a fraction of encoding every text anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 24 << 20  # text that is worked on at once


def text_slices(batch: pa.RecordBatch, column: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto


class SegmentTable:
    """Ids of segments, where those that repeat are kept from batch to batch.

    ``encode`` takes a list of segments and returns one list of ids for each.
    The table starts afresh once it holds ``limit`` ids, which bounds its memory
    and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = 8_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.first = self.count = np.empty(0, np.int64)

    def expand(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the segments in turn, and how many there are up to and with each segment."""
        if len(self.ids) > self.limit:
            self._clear()
        coded = segments.dictionary_encode()
        places, distinct = np.asarray(coded.indices), coded.dictionary.to_pylist()
        rows = np.fromiter((self.rows.get(s, -1) for s in distinct), np.int64, len(distinct))
        unseen = np.flatnonzero(rows < 0)
        if len(unseen):
            lists = list(self.encode([distinct[i] for i in unseen]))
            count = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(count.sum()))
            rows[unseen] = len(self.count) + np.arange(len(unseen))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, flat])
            repeats = unseen[np.bincount(places, minlength=len(distinct))[unseen] > 1]
            self.rows.update((distinct[i], int(rows[i])) for i in repeats)
        rows = rows[places]
        count = self.count[rows]
        ends = np.cumsum(count)
        at = np.repeat(self.first[rows] - ends + count, count)
        at += np.arange(len(at))
        return self.ids[at], ends


def list_ends(lists: pa.ListArray, ends: np.ndarray) -> np.ndarray:
    """Ids up to and with each list of segments, from the ids up to each segment."""
    return np.concatenate([[0], ends])[np.asarray(lists.offsets)[1:]]
