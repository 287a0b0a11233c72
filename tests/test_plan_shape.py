"""Physical plans: pruned and pushed-down scans, no Python in the plan,
broadcast zone joins, partial aggregation before the shuffle."""

from geotally.plans import archive, feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_hourly_counts_reads_one_column_and_combines_map_side(spark, sf001):
    plan = _plan(archive.hourly_counts(spark, sf001))
    assert "ReadSchema: struct<dropoff_ts:timestamp>" in plan
    assert plan.count("HashAggregate") >= 2  # partial + final
    _no_python(plan)


def test_type_filter_reaches_the_scan(spark, sf001):
    plan = _plan(archive.filter_taxi_type(spark, sf001))
    assert "PushedFilters: [In(taxi_type" in plan


def test_zone_join_is_a_broadcast_hash_join(spark, sf001):
    plan = _plan(archive.geofence_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    _no_python(plan)


def test_office_counts_are_one_scan_without_join(spark, sf001):
    plan = _plan(archive.zone_pair_arrival_counts(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    _no_python(plan)


def test_line_queries_parse_no_money_fields(spark, sf001):
    assert "decimal(10,2)" in _plan(feed.normalized_trips(spark, sf001))
    for query in (feed.dropoff_coordinates, feed.merged_feeds, feed.line_quality, feed.archive_and_feed_spikes):
        assert "decimal(10,2)" not in _plan(query(spark, sf001)), query.__name__


def test_line_parsing_stays_in_the_jvm(spark, sf001):
    for df in (feed.normalized_trips(spark, sf001), feed.backfill_arrival_spikes(spark, sf001)):
        _no_python(_plan(df))
