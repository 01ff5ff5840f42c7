"""Streaming fold of the zone command log into the stored current-zone table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.operators.zonemerge import merge_slice, stored_versions
from zonestream.streaming.runner import run_until_caught_up


def zone_log(stream: DataFrame, table: str, checkpoint: str, run=run_until_caught_up) -> None:
    """Each micro-batch of commands is merged into the table stored under
    ``table``: its place in the log decides what a command does, not when it comes."""
    run(stream, lambda batch, batch_id: merge_slice(batch.sparkSession, table, batch) and None, checkpoint)


def versions_from_log(commands: Callable[[], DataFrame], table: str, checkpoint: str) -> Callable[[DataFrame], DataFrame]:
    """For jobs that match micro-batches with zones: the versions in force while a batch's rows arrived.

    Before each micro-batch the commands that are new since the last one are merged
    into the stored table; then only versions of the batch's own times are read.
    """
    def versions(batch: DataFrame) -> DataFrame:
        zone_log(commands(), table, checkpoint)
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        return stored_versions(batch.sparkSession, table, first, last)

    return versions
