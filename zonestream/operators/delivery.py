"""Delivery of fan-out events to WebSocket sessions.

Alerts go to the open sessions of their own user; location events (after the
per-device throttle) go to every open session.  Recipient counts come from
as-of running counts of session opens and closes
(:func:`zonestream.operators.sequences.running_count_asof`), so counting
never builds (event, session) pairs.  Only :func:`route_alerts`, whose output
*is* the pairs, joins alerts with sessions, a user's alerts in runs of equal size
with the sessions that reach into each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.timefmt import utc_hour
from zonestream.operators.sequences import join_in_force
from zonestream.operators.sessions import open_sessions_at


def route_alerts(alerts: DataFrame, intervals: DataFrame) -> DataFrame:
    """(seq, user_id, socket_id) for every alert and open session of its user."""
    return (join_in_force(alerts.select("seq", "user_id", "received_at"),
                          intervals.select("user_id", "socket_id", "connected_at", "closed_at"),
                          "user_id", "received_at", "connected_at", "closed_at")
            .select("seq", "user_id", "socket_id"))


def alert_recipients(alerts: DataFrame, intervals: DataFrame) -> DataFrame:
    """(seq, user_id, received_at, recipients): open sessions of the alert's user."""
    probes = alerts.select("user_id", F.col("received_at").alias("t"), "seq")
    counted = open_sessions_at(intervals, probes, per_user=True)
    return counted.select("seq", "user_id", F.col("t").alias("received_at"), F.col("count").alias("recipients"))


def location_audience(sent: DataFrame, intervals: DataFrame) -> DataFrame:
    """(seq, device_id, received_at, audience): sessions of all users open at arrival."""
    probes = sent.select(F.col("received_at").alias("t"), "seq", "device_id")
    counted = open_sessions_at(intervals, probes, per_user=False)
    return counted.select("seq", "device_id", F.col("t").alias("received_at"), F.col("count").alias("audience"))


def undelivered_alerts(recipients: DataFrame) -> DataFrame:
    return recipients.where(F.col("recipients") == 0).select("seq", "user_id", "received_at")


def recent_alerts(alerts: DataFrame, k: int = config.RECENT_ALERTS) -> DataFrame:
    """The ``k`` newest alerts per user, newest first (a top-k: Spark keeps only
    k rows per user in each task before the shuffle)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("received_at"), F.desc("seq"))
    return (alerts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "seq", "device_id",
                    "geozone_name", "received_at"))


def deliveries_hourly(parsed: DataFrame, sent_audience: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: event, send and delivery counts of both channels."""
    rows = parsed.select(
        utc_hour(F.col("received_at")).alias("hour"),
        (F.col("ok") & (F.col("channel") == "locations")).cast("long").alias("location_events"),
        (F.col("ok") & (F.col("channel") == "alerts")).cast("long").alias("alerts"),
        (~F.col("ok")).cast("long").alias("bad"))
    base = rows.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ["location_events", "alerts", "bad"]])
    sent = (sent_audience.groupBy(utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("sent"), F.sum("audience").alias("location_deliveries")))
    al = (alert_counts.groupBy(utc_hour(F.col("received_at")).alias("hour"))
          .agg(F.sum("recipients").alias("alert_deliveries"),
               F.count_if(F.col("recipients") == 0).alias("undelivered")))
    out = base.join(sent, "hour", "left").join(al, "hour", "left")
    cols = ["location_events", "sent", "location_deliveries", "alerts", "alert_deliveries", "undelivered", "bad"]
    return out.select("hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def alert_latency(alerts: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: alerts, and the spread of the time from the device's clock to arrival.

    Each quantile is the smallest latency that at least that share of the hour's
    alerts don't exceed.  Alerts are first counted by latency, so what is put in
    order is the distinct latencies of an hour.
    """
    latency = F.unix_micros("received_at") - F.unix_micros("ts")
    counts = (alerts.groupBy(utc_hour(F.col("received_at")).alias("hour"), latency.alias("us"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("alerts"))
    upto = F.sum("n").over(Window.partitionBy("hour").orderBy("us"))
    ranked = counts.withColumn("upto", upto).join(totals, "hour")
    quantiles = [F.min(F.when(F.col("upto") * 100 >= F.col("alerts") * p, F.col("us"))).alias(f"p{p}_us")
                 for p in (50, 95, 99)]
    return ranked.groupBy("hour", "alerts").agg(F.min("us").alias("min_us"), *quantiles, F.max("us").alias("max_us"))
