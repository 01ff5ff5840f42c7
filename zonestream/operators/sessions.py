"""WebSocket sessions from the connect / disconnect / failed-send log.

A session is a half-open interval ``[connected_at, closed_at)`` of a (user,
socket) pair.  For one pair, every connect leaves the session open and every
close (its user's disconnect, or a failed send on the socket, which closes the
socket for every user) leaves it closed, so the state before an event is the
kind of the pair's previous event: a lag over the pair's events decides which
connects open a session and which closes end one.  Windows are partitioned by
(user, socket), so a user with many sockets spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.operators.sequences import running_count_asof


def resolved_user(query_user: Column, header_user: Column) -> Column:
    """Query parameter, else header; empty counts as missing; values as sent."""
    return F.coalesce(F.nullif(query_user, F.lit("")), F.nullif(header_user, F.lit("")))


def resolve_user(log: DataFrame) -> DataFrame:
    """Every connect with its resolved user; rejected when there is none."""
    user = resolved_user(F.col("query_user_id"), F.col("header_user_id"))
    return (log.where(F.col("kind") == "connect")
            .select("seq", "socket_id", user.alias("user_id"), user.isNull().alias("rejected")))


def session_intervals(log: DataFrame) -> DataFrame:
    """One row per session: user_id, socket_id, connected_at, closed_at, close_kind."""
    user = resolved_user(F.col("query_user_id"), F.col("header_user_id"))
    events = log.select("seq", "at", "kind", "socket_id", user.alias("user_id"))
    own = (events.where(F.col("kind").isin("connect", "disconnect") & F.col("user_id").isNotNull())
           .select("user_id", "socket_id", "seq", "at", "kind"))
    pairs = own.where(F.col("kind") == "connect").select("socket_id", "user_id").distinct()
    failed = (events.where(F.col("kind") == "send_failed").select("socket_id", "seq", "at", "kind")
              .join(pairs, "socket_id"))
    pair_events = own.unionByName(failed.select("user_id", "socket_id", "seq", "at", "kind"))
    w = Window.partitionBy("user_id", "socket_id").orderBy("seq")
    opens = F.col("kind") == "connect"
    prev_open = F.coalesce(F.lag(opens).over(w), F.lit(False))
    effective = (pair_events.withColumn("_open", opens).withColumn("_was_open", prev_open)
                 .where(F.col("_open") != F.col("_was_open")))
    # Effective events alternate open, close, open, ...; a session is an open
    # and the close that follows it.
    return (effective
            .withColumn("closed_at", F.lead("at").over(w))
            .withColumn("close_kind", F.lead("kind").over(w))
            .where(F.col("_open"))
            .select("user_id", "socket_id", F.col("at").alias("connected_at"), "closed_at", "close_kind"))


def open_at(intervals: DataFrame, t: Column) -> Column:
    return (F.col("connected_at") <= t) & (F.col("closed_at").isNull() | (t < F.col("closed_at")))


def active_sessions(intervals: DataFrame, t) -> DataFrame:
    """Open sessions per user at instant ``t``; users without any are absent."""
    return (intervals.where(open_at(intervals, F.lit(t).cast("timestamp")))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))


def session_changes(intervals: DataFrame) -> DataFrame:
    """+1 at every connect and -1 at every close: (user_id, t, delta)."""
    opens = intervals.select("user_id", F.col("connected_at").alias("t"), F.lit(1).alias("delta"))
    closes = intervals.where(F.col("closed_at").isNotNull()).select(
        "user_id", F.col("closed_at").alias("t"), F.lit(-1).alias("delta"))
    return opens.unionByName(closes)


def peak_sessions(intervals: DataFrame) -> DataFrame:
    """Per user: the most sessions open at once and the first instant it was reached."""
    changes = session_changes(intervals)
    instants = changes.select("user_id", "t").distinct()
    counts = running_count_asof(changes, instants, "user_id")
    return (counts.groupBy("user_id")
            .agg(F.max("count").alias("peak"),
                 F.min_by("t", F.struct(-F.col("count"), F.col("t"))).alias("peak_at")))


def open_sessions_at(intervals: DataFrame, probes: DataFrame, per_user: bool) -> DataFrame:
    """For probe rows ``(t, ...)`` (and ``user_id`` when ``per_user``), the number
    of sessions open at ``t`` — of that user, or of all users."""
    changes = session_changes(intervals)
    if per_user:
        return running_count_asof(changes, probes, "user_id")
    return running_count_asof(changes.drop("user_id"), probes, None)
