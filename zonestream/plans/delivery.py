"""Queries over the fan-out channels and WebSocket sessions: parsing, the
per-device throttle, routing, and delivery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream import config
from zonestream.operators import delivery as D
from zonestream.operators import sessions as SS
from zonestream.operators import throttle as TH
from zonestream.session import run_dir
from zonestream.sources import channels as C
from zonestream.sources.sinks import read_back, write_table
from zonestream.sources.tables import read_table

DEFAULT_ACTIVE_AT = "2026-03-29 12:00:00Z"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_events")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_events(_events(spark, data_dir))


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.session_intervals(read_table(spark, data_dir, "session_log"))


def parse_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every captured event re-validated; rows that are not ok are quarantined with reason."""
    out = out or run_dir(spark, "parse_events")
    events = _events(spark, data_dir)
    parsed = C.parse_events(events)
    write_table(parsed, f"{out}/checked")
    checked = read_back(parsed, f"{out}/checked")
    write_table(C.quarantine(checked, events), f"{out}/quarantine")
    return checked


def _sent(spark: SparkSession, data_dir: str, interval_ms: int = config.THROTTLE_INTERVAL_MS) -> DataFrame:
    return TH.throttle_locations(C.ok_locations(_parsed(spark, data_dir)), interval_ms)


def throttle_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sent(spark, data_dir)


def throttle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = C.ok_locations(_parsed(spark, data_dir))
    return TH.throttle_summary(locs, TH.throttle_locations(locs))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.route_alerts(C.ok_alerts(_parsed(spark, data_dir)), _intervals(spark, data_dir))


def route_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    aud = D.location_audience(_sent(spark, data_dir), _intervals(spark, data_dir))
    return aud.select("seq", "device_id", "audience")


def undelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = D.alert_recipients(C.ok_alerts(_parsed(spark, data_dir)), _intervals(spark, data_dir))
    return D.undelivered_alerts(rec)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.recent_alerts(C.ok_alerts(_parsed(spark, data_dir)))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long alerts took from the device's own time to their channel, by hour."""
    return D.alert_latency(C.ok_alerts(_parsed(spark, data_dir)))


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.event_labels(C.ok_alerts(_parsed(spark, data_dir)))


def _delivery_parts(parsed: DataFrame, intervals: DataFrame):
    sent = TH.throttle_locations(C.ok_locations(parsed))
    audience = D.location_audience(sent, intervals)
    alerts = C.ok_alerts(parsed)
    recipients = D.alert_recipients(alerts, intervals)
    return audience, alerts, recipients


def deliveries_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    audience, _, recipients = _delivery_parts(parsed, _intervals(spark, data_dir))
    return D.deliveries_hourly(parsed, audience, recipients)


def deliver_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole delivery job: quarantine of malformed events, throttle of location
    events only, session table from the log, recipients per delivered event.
    Writes the quarantine, the session table and the deliveries under ``out``."""
    out = out or run_dir(spark, "deliver_events")
    events = _events(spark, data_dir)
    parsed = C.parse_events(events)
    write_table(parsed, f"{out}/parsed")
    parsed = read_back(parsed, f"{out}/parsed")
    write_table(C.quarantine(parsed, events), f"{out}/quarantine")
    intervals = _intervals(spark, data_dir)
    write_table(intervals, f"{out}/sessions")
    intervals = read_back(intervals, f"{out}/sessions")
    audience, alerts, recipients = _delivery_parts(parsed, intervals)
    locs = audience.select("seq", F.lit("location").alias("type"), "device_id",
                           F.lit(None).cast("string").alias("user_id"), F.col("audience").alias("recipients"))
    al = (recipients.join(alerts.select("seq", "device_id"), "seq")
          .select("seq", F.lit("alert").alias("type"), "device_id", "user_id", "recipients"))
    deliveries = locs.unionByName(al)
    write_table(deliveries, f"{out}/deliveries")
    return read_back(deliveries, f"{out}/deliveries")


def resolve_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.resolve_user(read_table(spark, data_dir, "session_log"))


def session_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir)


def active_sessions(spark: SparkSession, data_dir: str, t: str = DEFAULT_ACTIVE_AT) -> DataFrame:
    return SS.active_sessions(_intervals(spark, data_dir), t)


def peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.peak_sessions(_intervals(spark, data_dir))


def session_log_to_intervals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole session job: writes the session interval table and the connections
    rejected for a missing user under ``out``; returns the intervals as written."""
    out = out or run_dir(spark, "session_log_to_intervals")
    log = read_table(spark, data_dir, "session_log")
    write_table(SS.resolve_user(log).where("rejected"), f"{out}/rejected")
    intervals = SS.session_intervals(log)
    write_table(intervals, f"{out}/sessions")
    return read_back(intervals, f"{out}/sessions")


# DuckDB statements of what the delivery and session queries return, over
# views named after the landed tables.
EVENTS_PARSED_CTE = r"""
raw as (
  select seq, channel, received_at, body,
    coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false) as obj
  from channel_events
),
fld as (
  select *,
    case when obj and json_type(body, '$.type') = 'VARCHAR' then body ->> '$.type' end as type_,
    case when obj and json_type(body, '$.device_id') = 'VARCHAR' then body ->> '$.device_id' end as device_id_,
    case when obj and json_type(body, '$.user_id') = 'VARCHAR' then body ->> '$.user_id' end as user_id_,
    case when obj and json_type(body, '$.geozone_id') = 'VARCHAR' then body ->> '$.geozone_id' end as geozone_id_,
    case when obj and json_type(body, '$.geozone_name') = 'VARCHAR' then body ->> '$.geozone_name' end as geozone_name_,
    case when obj and json_type(body, '$.latitude') in ('DOUBLE', 'BIGINT', 'UBIGINT')
      then cast(body ->> '$.latitude' as double) end as lat_,
    case when obj and json_type(body, '$.longitude') in ('DOUBLE', 'BIGINT', 'UBIGINT')
      then cast(body ->> '$.longitude' as double) end as lon_,
    case when obj then json_type(body, '$.timestamp') end as ts_type,
    case when obj and json_type(body, '$.timestamp') = 'VARCHAR' then body ->> '$.timestamp' end as ts_raw
  from raw
),
cut as (
  select *,
    coalesce(regexp_full_match(ts_raw,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|z|[+-]\d{2}:\d{2})?'), false)
      and substr(ts_raw, 18, 2) < '60' as shape,
    try_strptime(substr(ts_raw, 1, 19), '%Y-%m-%dT%H:%M:%S') as wall,
    try_cast(rpad(regexp_extract(ts_raw, '^.{19}\.(\d{1,6})', 1), 6, '0') as bigint) as frac_us,
    regexp_extract(ts_raw, '(Z|z|[+-]\d{2}:\d{2})$', 1) as zone
  from fld
),
timed as (
  select *,
    case when not shape or wall is null then null
         when zone = '' then epoch_us(timezone('Europe/Kyiv', wall + to_microseconds(frac_us)))
         when zone in ('Z', 'z') then epoch_us(wall) + frac_us
         when try_cast(substr(zone, 2, 2) as int) < 24 and try_cast(substr(zone, 5, 2) as int) < 60
           then epoch_us(wall) + frac_us - (case when substr(zone, 1, 1) = '-' then -1 else 1 end)
                * (try_cast(substr(zone, 2, 2) as int) * 60 + try_cast(substr(zone, 5, 2) as int)) * 60000000::bigint
    end as parsed_us
  from cut
),
judged as (
  select *,
    case
      when not obj then 'not_json'
      when type_ is null or type_ <> case channel when 'locations' then 'location' when 'alerts' then 'alert' end
        or channel not in ('locations', 'alerts') then 'wrong_type'
      when channel = 'locations' and not (
        device_id_ is not null and length(device_id_) between 1 and 100
        and lat_ is not null and not isnan(lat_) and lat_ between -90 and 90
        and lon_ is not null and not isnan(lon_) and lon_ between -180 and 180
        and (ts_type is null or parsed_us is not null)) then 'bad_field'
      when channel = 'alerts' and not (
        user_id_ is not null and device_id_ is not null and geozone_id_ is not null and geozone_name_ is not null
        and lat_ is not null and lon_ is not null and parsed_us is not null) then 'bad_field'
    end as reason
  from timed
),
parsed as (
  select seq, channel, received_at, reason is null as ok, reason,
    case when reason is null then type_ end as type,
    case when reason is null then device_id_ end as device_id,
    case when reason is null and channel = 'alerts' then user_id_ end as user_id,
    case when reason is null and channel = 'alerts' then geozone_id_ end as geozone_id,
    case when reason is null and channel = 'alerts' then geozone_name_ end as geozone_name,
    case when reason is null then lat_ end as latitude,
    case when reason is null then lon_ end as longitude,
    case when reason is null then
      make_timestamp(case when ts_type is null then epoch_us(received_at) else parsed_us end) end as ts
  from judged
),
locs as (select seq, device_id, received_at, epoch_us(received_at) as t from parsed where ok and channel = 'locations'),
alerts as (select * from parsed where ok and channel = 'alerts'),
sent as (
  select * from locs where seq in (
    with recursive walk(device_id, seq, t) as (
      select device_id, arg_min(seq, (t, seq)), min(t) from locs group by device_id
      union all
      select w.device_id,
        (select arg_min(l.seq, (l.t, l.seq)) from locs l where l.device_id = w.device_id and l.t >= w.t + 200000),
        (select min(l.t) from locs l where l.device_id = w.device_id and l.t >= w.t + 200000)
      from walk w where w.seq is not null
    )
    select seq from walk where seq is not null)
)"""

SESSIONS_CTE = r"""
ev as (
  select seq, "at", kind, socket_id,
    coalesce(nullif(query_user_id, ''), nullif(header_user_id, '')) as user_id
  from session_log
),
pairs as (select distinct socket_id, user_id from ev where kind = 'connect' and user_id is not null),
pair_events as (
  select user_id, socket_id, seq, "at", kind from ev
  where kind in ('connect', 'disconnect') and user_id is not null
  union all
  select p.user_id, e.socket_id, e.seq, e."at", e.kind from ev e join pairs p using (socket_id)
  where e.kind = 'send_failed'
),
marked as (
  select *, kind = 'connect' as opens,
    coalesce(lag(kind = 'connect') over (partition by user_id, socket_id order by seq), false) as was_open
  from pair_events
),
effective as (select * from marked where opens <> was_open),
intervals as (
  select user_id, socket_id, connected_at, closed_at, close_kind from (
    select user_id, socket_id, opens, "at" as connected_at,
      lead("at") over (partition by user_id, socket_id order by seq) as closed_at,
      lead(kind) over (partition by user_id, socket_id order by seq) as close_kind
    from effective) where opens
)"""

PARSE_EVENTS_SQL = "with " + EVENTS_PARSED_CTE + """
select * from parsed"""

THROTTLE_LOCATIONS_SQL = "with " + EVENTS_PARSED_CTE + """
select seq, device_id, received_at from sent"""

THROTTLE_SUMMARY_SQL = "with " + EVENTS_PARSED_CTE + """
select l.device_id, count(*) as events, count(s.seq) as sent, count(*) - count(s.seq) as suppressed
from locs l left join sent s using (seq) group by l.device_id"""

EVENT_LABELS_SQL = "with " + EVENTS_PARSED_CTE + """
select seq, device_id || ' entered ' || geozone_name as label from alerts"""

RECENT_ALERTS_SQL = "with " + EVENTS_PARSED_CTE + """
select user_id, cast(rank as int) as rank, seq, device_id, geozone_name, received_at from (
  select *, row_number() over (partition by user_id order by received_at desc, seq desc) as rank from alerts)
where rank <= 30"""

ALERT_LATENCY_SQL = "with " + EVENTS_PARSED_CTE + """,
latencies as (
  select make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) as hour,
         epoch_us(received_at) - epoch_us(ts) as us from alerts
),
ranked as (
  select *, row_number() over (partition by hour order by us) as place, count(*) over (partition by hour) as n
  from latencies
)
select hour, count(*) as alerts, min(us) as min_us, min(us) filter (place * 100 >= n * 50) as p50_us,
       min(us) filter (place * 100 >= n * 95) as p95_us, min(us) filter (place * 100 >= n * 99) as p99_us,
       max(us) as max_us
from ranked group by hour"""

RESOLVE_USER_SQL = """
select seq, socket_id, coalesce(nullif(query_user_id, ''), nullif(header_user_id, '')) as user_id,
       coalesce(nullif(query_user_id, ''), nullif(header_user_id, '')) is null as rejected
from session_log where kind = 'connect'"""

SESSION_INTERVALS_SQL = "with " + SESSIONS_CTE + """
select * from intervals"""

ACTIVE_SESSIONS_SQL = "with " + SESSIONS_CTE + """
select user_id, count(*) as sessions from intervals
where connected_at <= timestamptz '2026-03-29 12:00:00+00'
  and (closed_at is null or timestamptz '2026-03-29 12:00:00+00' < closed_at)
group by user_id"""

PEAK_SESSIONS_SQL = "with " + SESSIONS_CTE + """,
changes as (
  select user_id, connected_at as t, 1 as d from intervals
  union all select user_id, closed_at, -1 from intervals where closed_at is not null
),
net as (select user_id, t, sum(d) as d from changes group by user_id, t),
running as (select user_id, t, sum(d) over (partition by user_id order by t) as open_now from net)
select user_id, max(open_now) as peak, arg_min(t, (-open_now, t)) as peak_at from running group by user_id"""

ROUTE_ALERTS_SQL = "with " + EVENTS_PARSED_CTE + "," + SESSIONS_CTE + """
select a.seq, a.user_id, i.socket_id from alerts a join intervals i on i.user_id = a.user_id
where i.connected_at <= a.received_at and (i.closed_at is null or a.received_at < i.closed_at)"""

UNDELIVERED_ALERTS_SQL = "with " + EVENTS_PARSED_CTE + "," + SESSIONS_CTE + """
select a.seq, a.user_id, a.received_at from alerts a
where not exists (select 1 from intervals i where i.user_id = a.user_id and i.connected_at <= a.received_at
                  and (i.closed_at is null or a.received_at < i.closed_at))"""

ROUTE_LOCATIONS_SQL = "with " + EVENTS_PARSED_CTE + "," + SESSIONS_CTE + """
select s.seq, s.device_id,
  (select count(*) from intervals i where i.connected_at <= s.received_at
     and (i.closed_at is null or s.received_at < i.closed_at)) as audience
from sent s"""

DELIVER_EVENTS_SQL = "with " + EVENTS_PARSED_CTE + "," + SESSIONS_CTE + """
select s.seq, 'location' as type, s.device_id, cast(null as varchar) as user_id,
  (select count(*) from intervals i where i.connected_at <= s.received_at
     and (i.closed_at is null or s.received_at < i.closed_at)) as recipients
from sent s
union all
select a.seq, 'alert', a.device_id, a.user_id,
  (select count(*) from intervals i where i.user_id = a.user_id and i.connected_at <= a.received_at
     and (i.closed_at is null or a.received_at < i.closed_at))
from alerts a"""
