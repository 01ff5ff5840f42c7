"""Running a streaming query, to the end of its input or until it is stopped.

Every streaming job here writes through ``foreachBatch`` with a checkpoint
folder: the source offsets and operator state are committed per micro-batch,
and every sink write is keyed by the micro-batch id or replaces what it
computes anew, so a restart after a stop (or a lost executor) resumes at the
first uncommitted batch and a replayed batch overwrites its own output instead
of adding a copy.

A job takes its way of running as the parameter ``run``: ``run_until_caught_up``,
or what ``run_every`` returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

HandleBatch = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, handle_batch: HandleBatch, checkpoint: str, output_mode: str, **trigger) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
            .outputMode(output_mode).trigger(**trigger).start())


def run_until_caught_up(stream: DataFrame, handle_batch: HandleBatch, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    _start(stream, handle_batch, checkpoint, output_mode, availableNow=True).awaitTermination()


def run_every(interval: str, stopped: Callable[[], bool] = lambda: False, poll_seconds: float = 1.0):
    """Process new input every ``interval`` (such as ``"10 seconds"``) until ``stopped()`` is true.

    The query ends between two micro-batches, or after 60 polls without a pause in
    the middle of one, which a restart runs again.  A failed query raises its error.
    """
    def run(stream: DataFrame, handle_batch: HandleBatch, checkpoint: str, output_mode: str = "append") -> None:
        query = _start(stream, handle_batch, checkpoint, output_mode, processingTime=interval)
        busy = 0
        while not query.awaitTermination(poll_seconds):
            if stopped():
                busy += query.status["isTriggerActive"]
                if busy > 60 or not query.status["isTriggerActive"]:
                    query.stop()

    return run
