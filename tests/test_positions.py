"""Position reports: validation, event time and freshness against DuckDB statements."""

import pytest

from conftest import assert_same_rows
from zonestream.operators import geofence as G
from zonestream.plans import positions as Q

CASES = [
    ("validate_locations", Q.VALIDATE_LOCATIONS_SQL),
    ("drop_stale", Q.DROP_STALE_SQL),
    ("normalize_tz", Q.NORMALIZE_TZ_SQL),
    ("reject_reasons", Q.REJECT_REASONS_SQL),
    ("lateness_profile", Q.LATENESS_PROFILE_SQL),
    ("device_activity", Q.DEVICE_ACTIVITY_SQL),
    ("latest_positions", Q.LATEST_POSITIONS_SQL),
    ("location_events", Q.LOCATION_EVENTS_SQL),
    ("default_timestamp", Q.DEFAULT_TIMESTAMP_SQL),
    ("build_alerts", Q.BUILD_ALERTS_SQL),
    ("geofence_match_asof", Q.GEOFENCE_MATCH_ASOF_SQL),
    ("zone_hit_counts", Q.ZONE_HIT_COUNTS_SQL),
    ("user_alert_counts", Q.USER_ALERT_COUNTS_SQL),
    ("alerts_daily", Q.ALERTS_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), sql, sf001)


def test_only_points_near_zones_are_joined(spark):
    """Points drop cells that no zone touches; with too many cells to send around, all are kept."""
    points = spark.createDataFrame([(1, 46.5, 30.7), (2, 46.5, 31.7), (3, -46.5, 30.7), (4, 90.0, 0.0)],
                                   "request_id long, latitude double, longitude double")
    zones = spark.createDataFrame([("a", 46.5, 30.7, 300.0), ("b", 90.0, 10.0, 50000.0)],
                                  "geozone_id string, latitude double, longitude double, radius_meters double")
    cells = G.zone_cells(zones, ["geozone_id"])
    tiers = [r["tier"] for r in cells.select("tier").distinct().collect()]
    placed = G.point_cells(points, ["request_id"], tiers)
    assert sorted(r["request_id"] for r in G.near_zones(placed, cells).collect()) == [1, 4]
    assert G.near_zones(placed, cells, limit=1).count() == placed.count() == 4 * len(tiers)
    assert sorted(tuple(r) for r in G.match(points, zones, ["request_id"], ["geozone_id"]).collect()) == [(1, "a"), (4, "b")]
