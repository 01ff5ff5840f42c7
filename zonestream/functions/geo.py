"""Geodesy as native columns: earth-centred coordinates, the chord bound of a
circular zone, and the tiered grid cells that turn the point-in-circle range
join into an equi-join.

Containment test.  For distances up to 50 km the geodesic distance ``d`` on
the WGS84 ellipsoid and the straight chord ``c`` between the two earth-centred
points agree through ``c = 2 R sin(d / 2R)`` with ``R`` the mean earth radius
to well under a centimetre, so ``|p - centre|^2 <= (2 R sin(radius / 2R))^2``
decides containment with plain arithmetic and no iteration.  The chord is
measured through the earth, so the date line and the poles need no special
case: longitude 180 and -180 give the same point, and at latitude +-90 every
longitude does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Mean earth radius (m) used to turn a geodesic radius into a chord length.
MEAN_RADIUS = 6371008.8
# Metres per degree of latitude at the equator (the smallest such value); the
# boxes below are drawn with it so that they always cover the circle.
METRES_PER_DEGREE_MIN = 110574.0
BOX_MARGIN = 1.0001

# Grid tiers: number of cells around the full circle of longitude (and over
# 360 degrees of latitude), i.e. cell sizes of 0.01, 0.03, 0.1, 0.3, 1, 3, 10
# and 30 degrees.  Tier POLAR_TIER keys zones near a pole by 1-degree band only.
TIER_CELLS = [36000, 12000, 3600, 1200, 360, 120, 36, 12]
POLAR_TIER = len(TIER_CELLS)
POLAR_LATITUDE = 89.0


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, earth-fixed metres on the WGS84 ellipsoid at height 0."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - WGS84_E2) * sin_phi
    return x, y, z


def chord_limit_sq(radius_m: Column) -> Column:
    """Square of the chord length that corresponds to a geodesic radius."""
    c = F.lit(2 * MEAN_RADIUS) * F.sin(radius_m.cast("double") / F.lit(2 * MEAN_RADIUS))
    return c * c


def chord_sq(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    dx, dy, dz = x1 - x2, y1 - y2, z1 - z2
    return dx * dx + dy * dy + dz * dz


def wkt_point(lat: Column, lon: Column) -> Column:
    """``POINT(longitude latitude)``, longitude first, numbers in plain decimal form."""
    return F.concat(F.lit("POINT("), _plain(lon), F.lit(" "), _plain(lat), F.lit(")"))


def _plain(v: Column) -> Column:
    # Shortest text of the double; tiny values, which Java writes with an
    # exponent, are written out in plain decimals instead.
    short = v.cast("string")
    text = F.regexp_replace(F.format_number(v, 20), ",", "")
    text = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.when(short.rlike("[eE]"), text).otherwise(short)


def zone_box(lat: Column, radius_m: Column) -> tuple[Column, Column]:
    """Half-height and half-width (degrees) of a box that surely holds the circle."""
    r = radius_m.cast("double")
    dlat = r / F.lit(METRES_PER_DEGREE_MIN) * F.lit(BOX_MARGIN)
    reach = F.abs(lat) + dlat
    dlon = r / (F.lit(METRES_PER_DEGREE_MIN) * F.cos(F.radians(F.least(reach, F.lit(90.0))))) * F.lit(BOX_MARGIN)
    return dlat, dlon


def zone_tier(lat: Column, radius_m: Column) -> Column:
    """Smallest grid tier whose cells are big enough that the zone's box spans
    at most 4 x 4 of them, or the polar tier near a pole."""
    dlat, dlon = zone_box(lat, radius_m)
    span = F.greatest(dlat, dlon) * 2
    expr = F.lit(POLAR_TIER)
    for idx in reversed(range(len(TIER_CELLS))):
        expr = F.when(span <= F.lit(3 * 360.0 / TIER_CELLS[idx]), F.lit(idx)).otherwise(expr)
    return F.when(F.abs(lat) + dlat >= F.lit(POLAR_LATITUDE), F.lit(POLAR_TIER)).otherwise(expr)


def _cells_per_circle(tier: Column) -> Column:
    expr = F.lit(360)
    for idx, n in enumerate(TIER_CELLS):
        expr = F.when(tier == idx, F.lit(n)).otherwise(expr)
    return expr


def zone_cells(lat: Column, lon: Column, radius_m: Column, tier: Column) -> Column:
    """Array of ``struct(cy, cx)`` grid cells that the zone's box touches in its tier.

    Polar-tier zones list 1-degree latitude bands with ``cx = 0``.  Longitude
    indexes wrap around the date line; wrapped duplicates are removed.
    """
    dlat, dlon = zone_box(lat, radius_m)
    n = _cells_per_circle(tier)
    scale = n.cast("double") / F.lit(360.0)
    lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
    lat_hi = F.least(lat + dlat, F.lit(90.0))
    cy_lo = F.floor((lat_lo + 90.0) * scale)
    cy_hi = F.floor((lat_hi + 90.0) * scale)
    cx_lo = F.floor((lon - dlon + 180.0) * scale)
    cx_hi = F.floor((lon + dlon + 180.0) * scale)
    polar = tier == F.lit(POLAR_TIER)
    cx_lo = F.when(polar, F.lit(0)).otherwise(cx_lo)
    cx_hi = F.when(polar, F.lit(0)).otherwise(cx_hi)
    ys = F.sequence(cy_lo.cast("long"), cy_hi.cast("long"))
    xs = F.sequence(cx_lo.cast("long"), cx_hi.cast("long"))
    cells = F.flatten(F.transform(ys, lambda cy: F.transform(
        xs, lambda cx: F.struct(cy.alias("cy"), F.pmod(cx, n.cast("long")).alias("cx")))))
    return F.array_distinct(cells)


def point_cell(lat: Column, lon: Column, tier: int) -> Column:
    """``struct(tier, cy, cx)`` of a point in one tier (tier given as a Python int)."""
    n = 360 if tier == POLAR_TIER else TIER_CELLS[tier]
    scale = n / 360.0
    cy = F.floor((lat + 90.0) * F.lit(scale))
    if tier == POLAR_TIER:
        cx = F.lit(0).cast("long")
    else:
        cx = F.pmod(F.floor((lon + 180.0) * F.lit(scale)), F.lit(n)).cast("long")
    return F.struct(F.lit(tier).alias("tier"), cy.cast("long").alias("cy"), cx.alias("cx"))


def approx_distance_m(chord_sq_m2: Column) -> Column:
    """Geodesic distance (m) from a squared chord, on the mean sphere."""
    c = F.sqrt(chord_sq_m2)
    return F.lit(2 * MEAN_RADIUS) * F.asin(F.least(c / F.lit(2 * MEAN_RADIUS), F.lit(1.0)))


def distance_m(p: tuple[Column, Column, Column], q: tuple[Column, Column, Column]) -> Column:
    """Geodesic distance (m) on the ellipsoid between two earth-centred points.

    Up to 500 km the arc follows from the chord and the curvature that the ellipsoid has
    halfway in the chord's direction, to a millimetre at 100 km.  Longer distances follow
    from the angle at the earth's centre and the mean radius, within 0.6 %.
    """
    b2 = WGS84_A ** 2 * (1 - WGS84_E2)
    square = chord_sq(*p, *q)
    steps, middle = [u - v for u, v in zip(p, q)], [(u + v) / 2 for u, v in zip(p, q)]

    def over_axes(v: list[Column], power: int) -> Column:
        return (v[0] * v[0] + v[1] * v[1]) / F.lit(WGS84_A ** (2 * power)) + v[2] * v[2] / F.lit(b2 ** power)

    # Square of curvature times chord; the midpoint is taken out to the surface.
    bent = over_axes(steps, 1) * over_axes(steps, 1) / square * over_axes(middle, 1) / over_axes(middle, 2)
    lengths = [F.sqrt(chord_sq(*v, *[F.lit(0.0)] * 3)) for v in (p, q)]
    apart, along = (F.sqrt(sum((u / lengths[0] + sign * v / lengths[1]) * (u / lengths[0] + sign * v / lengths[1])
                               for u, v in zip(p, q))) for sign in (-1, 1))
    return (F.when(square == 0, F.lit(0.0))
            .when(square < 2.5e11, F.sqrt(square) * (1 + bent / 24 + 3 * bent * bent / 640))
            .otherwise(2 * MEAN_RADIUS * F.atan2(apart, along)))


__all__ = [
    "ecef", "chord_limit_sq", "chord_sq", "wkt_point", "zone_box", "zone_tier",
    "zone_cells", "point_cell", "approx_distance_m", "distance_m", "TIER_CELLS", "POLAR_TIER",
    "MEAN_RADIUS", "WGS84_A", "WGS84_E2",
]
