"""Zone command log: statuses, versions and the current table.

Checked two ways: against DuckDB statements, and against a plain sequential
fold of the log written here (a dict updated command by command), which
shares no logic with the window-function fold.
"""

import decimal
import math

import pytest

from conftest import assert_same_rows, norm_rows
from zonestream.plans import positions as QP
from zonestream.plans import zones as Q

CASES = [
    ("zone_command_status", Q.ZONE_COMMAND_STATUS_SQL),
    ("validate_zones", Q.VALIDATE_ZONES_SQL),
    ("zones_current", Q.ZONES_CURRENT_SQL),
    ("zone_versions", Q.ZONE_VERSIONS_SQL),
    ("zones_at_time", Q.ZONES_AT_TIME_SQL),
    ("zone_create", Q.ZONE_CREATE_SQL),
    ("zone_update", Q.ZONE_UPDATE_SQL),
    ("zone_delete", Q.ZONE_DELETE_SQL),
    ("scan_zones", Q.SCAN_ZONES_SQL),
    ("user_zones", Q.USER_ZONES_SQL),
    ("user_zone_by_id", Q.USER_ZONE_BY_ID_SQL),
    ("initial_view", Q.INITIAL_VIEW_SQL),
    ("zone_popups", Q.ZONE_POPUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), sql, sf001)


def test_geofence_match_equals_plain_range_join(spark, sf001):
    assert_same_rows(QP.geofence_match(spark, sf001), QP.GEOFENCE_MATCH_SQL, sf001)


FIELDS = ["name", "latitude", "longitude", "radius_meters"]


def _body_ok(c) -> bool:
    given = set(c["fields_set"] or [])
    if c["op"] == "create" and not set(FIELDS) <= given:
        return False
    if any(c[f] is None for f in FIELDS if f in given):
        return False
    if "name" in given and not 1 <= len(c["name"]) <= 255:
        return False
    for f, lim in (("latitude", 90), ("longitude", 180)):
        if f in given and (math.isnan(c[f]) or not -lim <= c[f] <= lim):
            return False
    if "radius_meters" in given:
        r = c["radius_meters"]
        if not decimal.Decimal("1") <= r <= decimal.Decimal("50000") or r != r.quantize(decimal.Decimal("0.01")):
            return False
    return True


def sequential_fold(commands):
    """The zone API applied one command at a time."""
    zones, gone, status = {}, set(), {}
    for c in sorted(commands, key=lambda r: r["seq"]):
        zid = c["geozone_id"].lower()
        user = c["user_id"]
        if not user:
            status[c["seq"]] = 401
            continue
        if c["op"] in ("create", "update") and not _body_ok(c):
            status[c["seq"]] = 422
            continue
        if c["op"] == "create":
            if len(user) > 128:
                status[c["seq"]] = 500
                continue
            status[c["seq"]] = 201
            if zid not in zones and zid not in gone:
                r = c["radius_meters"].quantize(decimal.Decimal("0.01"))
                zones[zid] = dict(user_id=user, name=c["name"], latitude=c["latitude"], longitude=c["longitude"],
                                  radius_meters=r, created_at=c["at"], updated_at=c["at"])
            continue
        z = zones.get(zid)
        if z is None or z["user_id"] != user:
            status[c["seq"]] = 404
            continue
        if c["op"] == "delete":
            del zones[zid]
            gone.add(zid)
            status[c["seq"]] = 204
            continue
        changed = False
        for f in c["fields_set"] or []:
            if f not in FIELDS:
                continue
            v = c[f].quantize(decimal.Decimal("0.01")) if f == "radius_meters" else c[f]
            if f in ("latitude", "longitude") or v != z[f]:
                changed = True
            z[f] = v
        if changed:
            z["updated_at"] = c["at"]
        status[c["seq"]] = 200
    return zones, status


def test_fold_equals_sequential_application(spark, sf001):
    from zonestream.sources.tables import read_table

    commands = [r.asDict() for r in read_table(spark, sf001, "zone_commands").collect()]
    zones, status = sequential_fold(commands)
    got_status = {r["seq"]: r["status"] for r in Q.zone_command_status(spark, sf001).collect()}
    assert got_status == status
    cols = ["geozone_id", "user_id", "name", "latitude", "longitude", "radius_meters", "created_at", "updated_at"]
    want = norm_rows([dict(geozone_id=k, **v) for k, v in zones.items()], cols)
    got = norm_rows([r.asDict() for r in Q.zones_current(spark, sf001).collect()], cols)
    assert got == want


def test_incremental_merge_equals_full_fold(spark, sf001):
    cols = ["geozone_id", "user_id", "name", "latitude", "longitude", "radius_meters", "created_at", "updated_at"]
    full = norm_rows([r.asDict() for r in Q.zones_current(spark, sf001).collect()], cols)
    for cut in ["2026-03-10 00:00:00Z", "2026-03-28 00:00:00Z"]:
        merged = Q.zone_incremental_merge(spark, sf001, cut=cut)
        assert norm_rows([r.asDict() for r in merged.collect()], cols) == full


def test_merge_is_idempotent(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from zonestream.operators.zonemerge import merge_slice
    from zonestream.sources.tables import read_table

    commands = read_table(spark, sf001, "zone_commands")
    table = str(tmp_path / "zones")
    cut = F.lit("2026-03-20 00:00:00").cast("timestamp")
    merge_slice(spark, table, commands.where(F.col("at") < cut))
    once = merge_slice(spark, table, commands.where(F.col("at") >= cut)).collect()
    twice = merge_slice(spark, table, commands.where(F.col("at") >= cut)).collect()
    cols = ["geozone_id", "user_id", "name", "updated_at"]
    assert norm_rows([r.asDict() for r in once], cols) == norm_rows([r.asDict() for r in twice], cols)


@pytest.mark.parametrize("writes", [1, 2])
def test_stopped_merge_keeps_outcomes(spark, sf0001, tmp_path, monkeypatch, writes):
    """A merge that ends between two of its writes is made good by merging the same slice again."""
    from zonestream.operators import zonemerge
    from zonestream.sources import sinks
    from zonestream.sources.tables import read_table

    commands, table, left = read_table(spark, sf0001, "zone_commands"), str(tmp_path / "zones"), [writes]

    def stop(*args):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError
        write_table(*args)

    zonemerge.merge_slice(spark, table, commands.where("seq % 2 = 0"))
    with monkeypatch.context() as m:
        write_table = sinks.write_table
        m.setattr(sinks, "write_table", stop)
        m.setattr(zonemerge, "write_table", stop)
        with pytest.raises(InterruptedError):
            zonemerge.merge_slice(spark, table, commands.where("seq % 2 = 1"))
    merged = zonemerge.merge_slice(spark, table, commands.where("seq % 2 = 1"))
    for got, want in ((merged, Q.zones_current(spark, sf0001)), (zonemerge.stored_outcomes(spark, table), Q.zone_command_status(spark, sf0001))):
        assert norm_rows([r.asDict() for r in got.collect()], want.columns) == norm_rows([r.asDict() for r in want.collect()], want.columns)


def test_answers_to_read_requests(spark):
    """Popups and statuses of requests made up here: found, foreign, unknown and without a caller."""
    from zonestream.operators import zonereads as R

    versions = spark.sql("""select * from values ('z1', 'u', ' Ünï ', 0d, 0d, 500.00, timestamp'2026-01-01', timestamp'2026-01-01',
        timestamp'2026-01-01', timestamp'2026-01-03'), ('z1', 'u', 'new', 0d, 0d, 50000.00, timestamp'2026-01-01', timestamp'2026-01-03',
        timestamp'2026-01-03', null) as t(geozone_id, user_id, name, latitude, longitude, radius_meters, created_at, updated_at, valid_from, valid_to)""")
    requests = spark.sql("""select id as request_id, timestamp(at) as at, kind, user_id, geozone_id from values
        (1, '2026-01-02', 'get', 'u', 'Z1'), (2, '2026-01-03', 'get', 'u', 'z1'), (3, '2026-01-03', 'get', 'U', 'z1'), (4, '2026-01-03', 'get', '', 'z1'),
        (5, '2026-01-03', 'get', 'u', 'z9'), (6, '2026-01-03', 'list', 'u', null), (7, '2026-01-03', 'list', 'v', null), (8, '2026-01-03', 'list', null, null)
        as t(id, at, kind, user_id, geozone_id)""")
    found, failed = R.user_zone_by_id(requests, versions), (None, "Failed to load geozone details.")
    assert {r["request_id"]: (r["title"], r["details"]) for r in R.zone_popups(requests, found).collect()} == {
        1: (" Ünï ", "500.00m"), 2: ("new", "50000.00m"), 3: failed, 4: failed, 5: failed}
    status = R.zone_read_status(requests, R.user_zones(requests, versions), found).collect()
    assert {r["request_id"]: r["status"] for r in status} == {1: 200, 2: 200, 3: 404, 4: 401, 5: 404, 6: 200, 7: 200, 8: 401}
