"""Physical plan shapes: the range join is a hash join on grid cells, filters
and column pruning reach the Parquet scan, and no row-at-a-time Python runs."""

from zonestream.plans import delivery, positions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geofence_match_is_a_hash_join(spark, sf001):
    plan = _plan(positions.geofence_match(spark, sf001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    """Connections are resolved without their times, and only rows of connects leave the scan."""
    scan = next(line for line in _plan(delivery.resolve_user(spark, sf001)).splitlines() if "FileScan parquet" in line)
    read = scan.split("ReadSchema:")[1]
    assert "socket_id" in read and "at:" not in read and "EqualTo(kind,connect)" in scan


def test_no_row_at_a_time_python(spark, sf001):
    for df in [positions.geofence_match(spark, sf001), delivery.throttle_locations(spark, sf001),
               delivery.deliver_events(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan
