"""Validity rules of locations and zone bodies, as boolean columns.

Rules run in a fixed order and the first failing one names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonestream import config


def _finite_in(v: Column, lo: float, hi: float) -> Column:
    # NaN compares above every number in Spark, so ``between`` already rejects
    # it; the explicit test keeps the rule obvious.
    return v.isNotNull() & ~F.isnan(v) & v.between(lo, hi)


def device_id_ok(device_id: Column) -> Column:
    return device_id.isNotNull() & F.char_length(device_id).between(1, config.DEVICE_ID_MAX)


def latitude_ok(lat: Column) -> Column:
    return _finite_in(lat, -90.0, 90.0)


def longitude_ok(lon: Column) -> Column:
    return _finite_in(lon, -180.0, 180.0)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that is not true, or null when all pass."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def location_reject_reason(device_id: Column, lat: Column, lon: Column, ts_ok: Column) -> Column:
    """First failing location rule among device_id, latitude, longitude, timestamp."""
    return first_failure([
        ("device_id", device_id_ok(device_id)),
        ("latitude", latitude_ok(lat)),
        ("longitude", longitude_ok(lon)),
        ("timestamp", ts_ok),
    ])


ZONE_FIELDS = ["name", "latitude", "longitude", "radius_meters"]


def radius_ok(radius: Column) -> Column:
    """Radius within [1.00, 50000.00] metres with at most two decimals."""
    return (radius.isNotNull()
            & radius.between(F.lit(config.ZONE_RADIUS_MIN).cast("decimal(12,3)"),
                             F.lit(config.ZONE_RADIUS_MAX).cast("decimal(12,3)"))
            & (radius == F.round(radius, 2)))


def name_ok(name: Column) -> Column:
    return name.isNotNull() & F.char_length(name).between(1, config.ZONE_NAME_MAX)


def zone_body_reason(op: Column, fields_set: Column, name: Column, lat: Column,
                     lon: Column, radius: Column) -> Column:
    """First failing zone-body rule of a create or update, or null when valid.

    Only supplied fields (those in ``fields_set``) are checked; a create must
    supply all four, and a supplied null is an error of its own.
    """
    def supplied(field: str) -> Column:
        return F.coalesce(F.array_contains(fields_set, field), F.lit(False))

    values = {"name": name, "latitude": lat, "longitude": lon, "radius_meters": radius}
    has_all = F.lit(True)
    for field in ZONE_FIELDS:
        has_all = has_all & supplied(field)
    missing_field = (op == "create") & ~has_all
    null_field = F.lit(False)
    for field in ZONE_FIELDS:
        null_field = null_field | (supplied(field) & values[field].isNull())
    return first_failure([
        ("missing_field", ~missing_field),
        ("null_field", ~null_field),
        ("name", ~supplied("name") | name_ok(name)),
        ("latitude", ~supplied("latitude") | latitude_ok(lat)),
        ("longitude", ~supplied("longitude") | longitude_ok(lon)),
        ("radius_meters", ~supplied("radius_meters") | radius_ok(radius)),
    ])
