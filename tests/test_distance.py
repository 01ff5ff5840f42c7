"""Distances and zone hits against the geodesic on the ellipsoid, solved here by iteration."""

import math
import random

import pytest
from pyspark.sql import functions as F

from zonestream.functions import geo
from zonestream.operators.geofence import match
from zonestream.operators.overlap import zone_overlap_pairs
from zonestream.plans import positions

A, FLAT = 6378137.0, 1 / 298.257223563
B = A * (1 - FLAT)


def geodesic(lat1, lon1, lat2, lon2):
    """Inverse problem by successive longitudes on the auxiliary sphere; None where it doesn't settle (near antipodes)."""
    u1, u2 = (math.atan2((1 - FLAT) * math.sin(math.radians(x)), math.cos(math.radians(x))) for x in (lat1, lat2))
    turn = math.radians((lon2 - lon1 + 180) % 360 - 180)
    lam = turn
    for _ in range(200):
        across = math.hypot(math.cos(u2) * math.sin(lam),
                            math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        if across == 0:
            return 0.0
        along = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        arc = math.atan2(across, along)
        sin_a = math.cos(u1) * math.cos(u2) * math.sin(lam) / across
        cos2_a = 1 - sin_a ** 2
        mid = along - 2 * math.sin(u1) * math.sin(u2) / cos2_a if cos2_a > 1e-12 else 0.0
        c = FLAT / 16 * cos2_a * (4 + FLAT * (4 - 3 * cos2_a))
        new = turn + (1 - c) * FLAT * sin_a * (arc + c * across * (mid + c * along * (2 * mid ** 2 - 1)))
        if abs(new - lam) < 1e-11:
            break
        lam = new
    else:
        return None
    k = cos2_a * (A ** 2 - B ** 2) / B ** 2
    big = 1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))
    small = k / 1024 * (256 + k * (-128 + k * (74 - 47 * k)))
    rest = small * across * (mid + small / 4 * (along * (2 * mid ** 2 - 1)
                                                - small / 6 * mid * (4 * across ** 2 - 3) * (4 * mid ** 2 - 3)))
    return B * big * (arc - rest)


def near(r, lat, lon, degrees):
    return max(-90.0, min(90.0, lat + r.uniform(-degrees, degrees))), (lon + r.uniform(-1, 1) * degrees / max(
        0.01, math.cos(math.radians(lat))) + 180) % 360 - 180


PLACES = [(0.0, 0.0), (0.0, 180.0), (50.4, 30.5), (-89.9, 10.0), (90.0, 0.0), (66.0, -179.9)]


def test_distance(spark):
    r = random.Random(2)
    pairs = [(*p, *near(r, *p, d)) for p in PLACES for d in (0.0001, 0.1, 0.6) for _ in range(60)]
    pairs += [(r.uniform(-89, 89), r.uniform(-180, 180), r.uniform(-89, 89), r.uniform(-180, 180)) for _ in range(200)]
    got = spark.createDataFrame(pairs, "a double, b double, c double, d double").select(
        "*", geo.distance_m(geo.ecef(F.col("a"), F.col("b")), geo.ecef(F.col("c"), F.col("d"))).alias("m")).collect()
    for row in got:
        want = geodesic(*row[:4])
        if want is not None:
            allowed = {"rel": 0, "abs": 0.002} if want < 100_000 else {"rel": 0.006}
            assert row["m"] == pytest.approx(want, **allowed), row


def test_zone_hits(spark):
    r = random.Random(3)
    zones = [(i, *near(r, *PLACES[i % 6], 0.5), r.choice([20.0, 900.0, 8000.0, 50000.0])) for i in range(90)]
    points = [(i, *near(r, *PLACES[i % 6], 0.7)) for i in range(600)]
    got = match(spark.createDataFrame(points, "p int, latitude double, longitude double"),
                spark.createDataFrame(zones, "z int, latitude double, longitude double, radius_meters double"), ["p"], ["z"])
    got = {tuple(x) for x in got.collect()}
    gaps = {(p, z): geodesic(a, b, c, d) - m for p, a, b in points for z, c, d, m in zones
            if geodesic(a, b, c, d) is not None}  # None: on the other side of the earth
    assert {pair for pair, gap in gaps.items() if gap < -0.01} <= got <= {pair for pair, gap in gaps.items() if gap < 0.01}


def test_large_zones_that_just_touch(spark):
    """Two circles of 50 km on the equator and one on a meridian, a centimetre short of touching and a centimetre over."""
    rows = []
    for user, (lat, lon) in enumerate([(0.0, 1.0), (1.0, 0.0), (0.7, 0.7)]):
        low, high = 0.0, 2.0
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if geodesic(0, 0, lat * mid, lon * mid) < 100_000 else (low, mid)
        for name, metres in (("apart", 0.01), ("over", -0.01)):
            share = low * (1 + metres / 100_000)
            rows += [(f"{user}{name}1", f"{user}{name}", 0.0, 0.0, 50000.0), (f"{user}{name}2", f"{user}{name}", lat * share, lon * share, 50000.0)]
    zones = spark.createDataFrame(rows, "geozone_id string, user_id string, latitude double, longitude double, radius_meters double")
    assert {r["user_id"] for r in zone_overlap_pairs(zones).collect()} == {"0over", "1over", "2over"}


def test_trips(spark, sf0001):
    tracks = {}
    for x in positions.common.valid_reports(spark, sf0001).collect():
        tracks.setdefault(x["device_id"], []).append((x["ts"], x["received_at"], x["request_id"], x["pos"], x["latitude"], x["longitude"]))
    want = {}
    for device, reports in tracks.items():
        last = None
        for x in sorted(reports):
            if last is None or (x[0] - last[0]).total_seconds() > 900:
                trip = want[device, x[0]] = [0, x[4:], None, 0.0, None]
            else:
                trip[3] += geodesic(*last[4:], *x[4:]) or 0.0
            trip[0], trip[2], trip[4], last = trip[0] + 1, x[4:], x[0], x
    got = positions.device_trips(spark, sf0001).collect()
    assert len(got) == len(want) > 100
    for x in got:
        reports, start, end, metres, ended = want[x["device_id"], x["started_at"]]
        assert (x["reports"], x["start_latitude"], x["start_longitude"], x["end_latitude"], x["end_longitude"], x["ended_at"]) == (
            reports, *start, *end, ended)
        assert x["distance_m"] == pytest.approx(metres, rel=0.006, abs=0.01)
