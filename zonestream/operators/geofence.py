"""Point-in-circle range join of positions with circular zones.

A plain theta join (distance <= radius) has no equality to hash on and plans
as a nested-loop join.  Here it becomes an equi-join on grid cells plus an
exact residual test:

* each zone picks the grid tier whose cells make its bounding box span at
  most 4 x 4 cells (or the polar tier near a pole) and lists those cells;
* each point computes its one cell in every tier that holds some zone;
* the join key is ``(tier, cy, cx)``, and the residual is the chord test of
  :mod:`zonestream.functions.geo`.

A point has exactly one cell per tier and a zone lives in one tier with
distinct cells, so each (point, zone) pair meets at most once: no
de-duplication is needed after the join.

The zone cells are written as Parquet first, so Spark knows their size in bytes:
it broadcasts a small table, and shuffles both sides on the cell key otherwise,
splitting the cells that hold a large share of all positions.  Before that, points
drop their cells that no zone touches, so only those near some zone are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonestream.functions import geo
from zonestream.session import run_dir

CELL_KEY = ["tier", "cy", "cx"]
# Up to this many cells that zones touch, their numbers are sent to every task.
TOUCHED_CELLS = 1 << 21


def zone_cells(zones: DataFrame, zone_cols: list[str]) -> DataFrame:
    """One row per (zone, grid cell) with the zone's centre in earth-centred
    coordinates and its squared chord limit."""
    x, y, z = geo.ecef(F.col("latitude"), F.col("longitude"))
    tier = geo.zone_tier(F.col("latitude"), F.col("radius_meters"))
    return (zones
            .withColumn("_tier", tier)
            .select(*zone_cols,
                    x.alias("zx"), y.alias("zy"), z.alias("zz"),
                    geo.chord_limit_sq(F.col("radius_meters")).alias("lim2"),
                    F.col("_tier").alias("tier"),
                    F.explode(geo.zone_cells(F.col("latitude"), F.col("longitude"),
                                             F.col("radius_meters"), F.col("_tier"))).alias("c"))
            .select(*zone_cols, "zx", "zy", "zz", "lim2", "tier", "c.cy", "c.cx"))


def point_cells(points: DataFrame, point_cols: list[str], tiers: list[int]) -> DataFrame:
    """One row per (point, tier in use) with the point's cell in that tier."""
    x, y, z = geo.ecef(F.col("latitude"), F.col("longitude"))
    cells = F.array(*[geo.point_cell(F.col("latitude"), F.col("longitude"), t) for t in sorted(tiers)])
    return (points
            .select(*point_cols, x.alias("px"), y.alias("py"), z.alias("pz"),
                    F.explode(cells).alias("c"))
            .select(*point_cols, "px", "py", "pz", "c.tier", "c.cy", "c.cx"))


def cell_number() -> Column:
    """The columns of ``CELL_KEY`` as one number, unlike for unlike cells."""
    return (F.col("tier").cast("long") * max(geo.TIER_CELLS) + F.col("cy")) * max(geo.TIER_CELLS) + F.col("cx")


def near_zones(cells_of_points: DataFrame, cells: DataFrame, limit: int = TOUCHED_CELLS) -> DataFrame:
    """Rows whose cell some zone touches; all rows if those cells are more than ``limit``."""
    touched = cells.select(cell_number().alias("_cell")).distinct()
    if touched.count() > limit:
        return cells_of_points
    return cells_of_points.withColumn("_cell", cell_number()).join(F.broadcast(touched), "_cell", "left_semi").drop("_cell")


def match(points: DataFrame, zones: DataFrame, point_cols: list[str], zone_cols: list[str],
          residual: Column | None = None, keys: list[str] | None = None, also: str | None = None) -> DataFrame:
    """All (point, zone) pairs with the point inside the zone's circle.

    ``points`` needs latitude/longitude, ``zones`` latitude/longitude/
    radius_meters; the output holds ``point_cols`` and ``zone_cols``.
    ``residual`` is an extra join condition (e.g. a validity interval);
    ``keys`` are extra equality keys, columns of the same name on both sides.
    ``also`` names one of ``point_cols``, a struct with a second place of the point; the
    column ``{also}_inside`` then tells whether that place is inside the same circle.
    """
    keys = list(keys or [])
    path = run_dir(zones.sparkSession, "zone-cells")
    found = zone_cells(zones, zone_cols)
    found.write.parquet(path)
    cells = zones.sparkSession.read.schema(found.schema).parquet(path)
    tiers = [r["tier"] for r in cells.select("tier").distinct().collect()]
    if not tiers:
        pairs = _empty_pairs(points, zones, point_cols, zone_cols)
        return pairs.withColumn(f"{also}_inside", F.lit(False)) if also else pairs

    def within(*place: Column) -> Column:
        return geo.chord_sq(*place, F.col("zx"), F.col("zy"), F.col("zz")) <= F.col("lim2")

    inside = within(F.col("px"), F.col("py"), F.col("pz"))
    if residual is not None:
        inside = inside & residual
    joined = near_zones(point_cells(points, point_cols, tiers), cells).join(cells, CELL_KEY + keys).where(inside)
    second = [F.coalesce(within(*geo.ecef(F.col(f"{also}.latitude"), F.col(f"{also}.longitude"))), F.lit(False))
              .alias(f"{also}_inside")] if also else []
    return joined.select(*point_cols, *[c for c in zone_cols if c not in keys], *second)


def _empty_pairs(points: DataFrame, zones: DataFrame, point_cols: list[str], zone_cols: list[str]) -> DataFrame:
    from pyspark.sql.types import StructType

    right = [f for f in zones.select(*zone_cols).schema.fields if f.name not in point_cols]
    schema = StructType(list(points.select(*point_cols).schema.fields) + right)
    return points.sparkSession.createDataFrame([], schema)


POINT_COLS = ["request_id", "pos", "device_id", "latitude", "longitude", "ts", "received_at"]


def geofence_hits(fresh: DataFrame, zones: DataFrame, also: str | None = None, **kw) -> DataFrame:
    """Pairs of fresh reports and current zones, with the columns alerts need (``also``: see :func:`match`)."""
    z = zones.select(F.col("geozone_id"), F.col("user_id"), F.col("name").alias("geozone_name"),
                     "latitude", "longitude", "radius_meters")
    cols = [*POINT_COLS, also] if also else POINT_COLS
    return match(fresh.select(*cols), z, cols, ["geozone_id", "user_id", "geozone_name"], also=also, **kw)


def geofence_match(fresh: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """(request_id, pos, geozone_id, user_id) for every report inside a zone."""
    return geofence_hits(fresh, zones, **kw).select("request_id", "pos", "geozone_id", "user_id")


def geofence_hits_asof(fresh: DataFrame, versions: DataFrame, **kw) -> DataFrame:
    """Pairs of fresh reports and zone versions in force at each report's arrival."""
    z = versions.select("geozone_id", "version", "user_id", F.col("name").alias("geozone_name"),
                        "latitude", "longitude", "radius_meters", "valid_from", "valid_to")
    in_force = ((F.col("valid_from") <= F.col("received_at"))
                & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to"))))
    pts = fresh.select(*POINT_COLS)
    return match(pts, z, POINT_COLS, ["geozone_id", "version", "user_id", "geozone_name", "valid_from", "valid_to"],
                 residual=in_force, **kw)


def geofence_match_asof(fresh: DataFrame, versions: DataFrame, **kw) -> DataFrame:
    return geofence_hits_asof(fresh, versions, **kw).select(
        "request_id", "pos", "geozone_id", "version", "user_id", "geozone_name")


def build_alerts(hits: DataFrame) -> DataFrame:
    """Alert event per hit: zone owner and name, the device's coordinates and time."""
    return hits.select("request_id", "pos", F.lit("alert").alias("type"), "user_id", "device_id",
                       "geozone_id", "geozone_name", "latitude", "longitude", "ts")
