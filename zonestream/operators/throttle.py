"""Per-device greedy thinning of location events.

An event is sent when it is the device's first or arrives at least
``interval`` after the device's last *sent* event.  Because suppressed events
never move the reference point, the rule is not a window function (a lag
compares with the previous *seen* event).

Distribution: whenever an event arrives ``interval`` or more after the
previous event of its device, it is sent whatever happened before (the last
sent event is no later than that previous event).  Those events cut each
device's stream into independent bursts.  The cut is found with a lag over runs
of equal size (see :mod:`zonestream.operators.sequences`), and the greedy walk then runs per burst in a pandas function over sorted
partitions, where a binary search jumps straight from each sent event to the
next one.  A burst holds only events less than ``interval`` apart, so a device
that sends a third of all events still spreads over many bursts and tasks; a
single burst grows only while a device keeps sending faster than the interval.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream import config
from zonestream.operators.sequences import with_previous

# The grouped pandas function is shipped to executors by value, so the
# executors' Python needs numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greedy_sent(t_us: np.ndarray, interval_us: int) -> np.ndarray:
    """Indexes of sent events in one burst, ``t_us`` sorted ascending."""
    sent = []
    i, n = 0, len(t_us)
    while i < n:
        sent.append(i)
        i = int(np.searchsorted(t_us, t_us[i] + interval_us, side="left"))
    return np.asarray(sent, dtype=np.int64)


def _thin_partitions(interval_us: int, columns: list[str]):
    """Sent rows of sorted partitions.  An Arrow batch may end inside a burst; the
    burst's last sent time is then all that the next batch needs to know."""
    def run(batches):
        open_burst, last_sent = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys, t = pdf["burst"].to_numpy(), pdf["t_us"].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(pdf)]
            keep = np.zeros(len(pdf), dtype=bool)
            keep[starts] = True  # the first event of a burst is sent
            if keys[0] == open_burst:
                keep[0] = False
                starts[0] = np.searchsorted(t[:ends[0]], last_sent + interval_us)
                keep[starts[0]:ends[0]][:1] = True
            longer = ends - starts > 1
            for lo, hi in zip(starts[longer], ends[longer]):
                keep[lo + greedy_sent(t[lo:hi], interval_us)] = True
            own = np.flatnonzero(keep[starts[-1]:]) if starts[-1] < len(pdf) else []
            last_sent = int(t[starts[-1] + own[-1]]) if len(own) else last_sent
            open_burst = keys[-1]
            yield pdf.loc[keep, columns]
    return run


def with_bursts(events: DataFrame, interval_ms: int, ids: list[str]) -> DataFrame:
    """Adds ``burst`` (the ids of the burst's first event) to (ids, device_id, received_at)."""
    interval_us, order = interval_ms * 1000, ["received_at", *ids]
    ev = events.select(*ids, "device_id", "received_at")
    prev = with_previous(ev, "device_id", order, ["received_at"])
    gap = F.unix_micros("received_at") - F.unix_micros("prev.received_at")
    starts = prev.withColumn("_start", F.when(F.col("prev").isNull() | (gap >= interval_us), F.struct(*ids)))
    # The burst of an event is the latest start at or before it, in its run or an earlier one.
    upto = (Window.partitionBy("device_id", "_run").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_start = (starts.groupBy("device_id", "_run")
                  .agg(F.max(F.when(F.col("_start").isNotNull(), F.struct(*order, "_start")))["_start"].alias("_last")))
    before = Window.partitionBy("device_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.select("device_id", "_run", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (starts.withColumn("burst", F.last("_start", ignorenulls=True).over(upto)).join(carry, ["device_id", "_run"], "left")
            .select(*ids, "device_id", "received_at", F.coalesce("burst", "_carry").alias("burst")))


def throttle_locations(events: DataFrame, interval_ms: int = config.THROTTLE_INTERVAL_MS,
                       ids: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Sent location events ``(ids, device_id, received_at)``.  ``ids`` name an event and order those that arrive together."""
    interval_ms = max(int(interval_ms), 0)
    ev = events.select(*ids, "device_id", "received_at")
    if interval_ms == 0:
        return ev
    bursts = with_bursts(ev, interval_ms, list(ids)).withColumn("t_us", F.unix_micros("received_at"))
    # Bursts are hashed over all tasks (a hot device's bursts spread out) and
    # each task walks its bursts in order in one Python call per Arrow batch.
    return (bursts.repartition("device_id", "burst")
            .sortWithinPartitions("device_id", "burst", "t_us", *ids)
            .withColumn("burst", F.concat_ws("|", F.col("device_id"), F.col("burst").cast("string")))
            .mapInPandas(_thin_partitions(interval_ms * 1000, ev.columns), ev.schema))


def throttle_summary(events: DataFrame, sent: DataFrame) -> DataFrame:
    """Per device: events seen, sent and suppressed."""
    seen = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    out = sent.groupBy("device_id").agg(F.count(F.lit(1)).alias("sent"))
    return (seen.join(out, "device_id", "left")
            .select("device_id", "events", F.coalesce("sent", F.lit(0)).alias("sent"),
                    (F.col("events") - F.coalesce("sent", F.lit(0))).alias("suppressed")))
