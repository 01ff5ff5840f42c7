"""Parsing of device timestamp text into UTC instants, as native Spark columns.

Accepted text is exactly ``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to
6 digits and an optional zone designator (``Z``, ``z`` or ``+HH:MM``/``-HH:MM``).
Text without a designator is local wall time of the devices' zone; a skipped
or repeated local time takes the offset in force before the switch.  Nothing
here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonestream import config
from zonestream.functions.once import with_computed_once

TS_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})"
              r"(\.(\d{1,6}))?(Z|z|[+-]\d{2}:\d{2})?\z")


FRACTION = r"^.{19}\.(\d{1,6})"


def _fields(text: Column, tz: str) -> dict[str, Column]:
    """Expressions of the parse, each written against ``text`` only.

    After the shape test the fields sit at fixed places, so they are cut with
    ``substring``; the zone designator is read off the last six characters.
    """
    shape = F.coalesce(text.rlike(TS_PATTERN), F.lit(False))

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    tail = F.substring(text, -6, 6)
    utc_letter = F.substring(text, -1, 1).isin("Z", "z")
    has_offset = F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":")
    zone_h = F.substring(tail, 2, 2).try_cast("int")
    zone_m = F.substring(tail, 5, 2).try_cast("int")
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    frac = F.rpad(F.regexp_extract(text, FRACTION, 1), 6, "0")
    sec = F.concat(F.substring(text, 18, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    args = (part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return {
        "shape": shape & (part(18, 2) < 60) & (~has_offset | ((zone_h < 24) & (zone_m < 60))),
        "naive": ~utc_letter & ~has_offset,
        "zone_minutes": F.when(has_offset, sign * (zone_h * 60 + zone_m)).otherwise(F.lit(0)),
        # The wall time read as if it were UTC, and as local time of ``tz``;
        # null for impossible dates and times.
        "wall_us": F.unix_micros(F.try_make_timestamp(*args, F.lit("UTC"))),
        "local_us": F.when(~utc_letter & ~has_offset, F.unix_micros(F.try_make_timestamp(*args, F.lit(tz)))),
    }


def _finish(f: dict[str, Column]) -> dict[str, Column]:
    utc_us = F.when(f["naive"], f["local_us"]).otherwise(f["wall_us"] - f["zone_minutes"].cast("long") * 60_000_000)
    ok = F.coalesce(f["shape"] & utc_us.isNotNull(), F.lit(False))
    return {
        "ok": ok,
        "naive": F.when(ok, f["naive"]),
        "offset_minutes": F.when(ok, ((f["wall_us"] - utc_us) / 60_000_000).cast("int")),
        "ts": F.when(ok, F.timestamp_micros(utc_us)),
    }


def device_time(text: Column, tz: str = config.DEVICE_TIME_ZONE) -> Column:
    """Struct ``(ok, naive, offset_minutes, ts)`` for one timestamp text, as a
    single expression (for use inside higher-order functions).  ``ok`` is
    false for null text too; callers decide what a null means."""
    out = _finish(_fields(text, tz))
    return F.struct(*[c.alias(name) for name, c in out.items()])


def with_device_time(df: DataFrame, text_col: str, prefix: str = "t_",
                     tz: str = config.DEVICE_TIME_ZONE) -> DataFrame:
    """Adds ``{prefix}ok``, ``{prefix}naive``, ``{prefix}offset_minutes`` and
    ``{prefix}ts`` for the text in ``text_col``.

    The parse runs in two projections, so that the optimizer keeps each
    expensive value (the shape test, the two calendar conversions) computed
    once per row instead of inlining it into every field that uses it.
    """
    tmp = {f"_{prefix}{k}": v for k, v in _fields(F.col(text_col), tz).items()}
    staged = with_computed_once(df, tmp)
    fin = _finish({k: F.col(f"_{prefix}{k}") for k in ["shape", "naive", "zone_minutes", "wall_us", "local_us"]})
    return staged.withColumns({f"{prefix}{k}": v for k, v in fin.items()}).drop(*tmp.keys())


def age_us(received_at: Column, ts: Column) -> Column:
    """Age of a report at arrival, in microseconds (negative when from the future)."""
    return F.unix_micros(received_at) - F.unix_micros(ts)


US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def _floor_to(us: Column, unit: int) -> Column:
    """Largest multiple of ``unit`` not above ``us``, in exact integer arithmetic."""
    return us - F.pmod(us, F.lit(unit))


def _div(us: Column, unit: int) -> Column:
    """Floor division; the quotient of an exact multiple is exact in a double."""
    return (_floor_to(us, unit) / F.lit(unit)).cast("long")


def utc_hour(ts: Column) -> Column:
    """The UTC hour an instant falls in, independent of the session time zone."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), US_PER_HOUR))


def utc_minute(ts: Column) -> Column:
    """The UTC minute an instant falls in (truncated)."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), 60_000_000))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_div(F.unix_micros(ts), US_PER_DAY).cast("int"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds,
    e.g. ``2026-03-28T07:05:31.638189+00:00``, independent of the session time zone."""
    us = F.unix_micros(ts)
    of_day = F.pmod(us, F.lit(US_PER_DAY))
    day = F.date_from_unix_date(_div(us, US_PER_DAY).cast("int"))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(day, "yyyy-MM-dd"),
        (of_day / US_PER_HOUR).cast("int"),
        (F.pmod(of_day, F.lit(US_PER_HOUR)) / 60_000_000).cast("int"),
        (F.pmod(of_day, F.lit(60_000_000)) / 1_000_000).cast("int"),
        F.pmod(of_day, F.lit(1_000_000)).cast("int"))
