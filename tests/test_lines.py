"""Raw line parsing: ragged lines, quoting, times, validation statuses."""

import datetime as dt

from geotally.operators.layouts import dropoff_points, normalize_layouts, prefix_scan
from geotally.sources.landing import read_positional_csv

# Lines made up for the test, in both layouts plus damaged ones.
LINES = [
    "yellow,1,2015-12-01 00:01:00,2015-12-01 00:05:00,1,2.5,-73.9,40.7,1,N,-74.0141,40.7146,1,9,0,0.5,1,0,0.3,10.8",
    "green,2,2015-12-01 00:01:00,2015-12-01 00:06:00,N,1,-73.9,40.7,-74.011,40.721,1,2.5,9,0,0.5,1,0,,0.3,10.8,1,1",
    "yellow,1,x,bad",
    '"green","1",2015-12-01T08:18:25,2015-12-01 08:31:11.000,N,1,-73.97,40.78,-73.95,"N",6,2.71,13.50,0.5,0.5,2.36,0.00,,0.3,17.16,2,1',
    "   ",
    "",
    "Yellow,1,2015-12-01 00:01:00,2015-12-01 00:05:00",
    "yellow,1,2015-12-01 00:01:00,12/01/2015 00:05:00,1,2.5,-73.9,40.7,1,N,-74.0,40.7,1,9.999,0,0.5,1,0,0.3,10.8",
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(LINES)],
                                 "file_name string, line_no int, line string")


def test_prefix_scan(spark):
    rows = {r["line_no"]: r for r in prefix_scan(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 7, 8]
    assert rows[1]["dropoff_lon_yellow"] == -74.0141 and rows[2]["dropoff_lon_green"] == -74.011
    assert rows[3]["pickup_ts"] is None and rows[3]["dropoff_ts"] is None and rows[3]["pickup_lon"] is None
    assert rows[4]["tag"] == "green" and rows[4]["dropoff_lat_green"] is None
    assert rows[4]["pickup_ts"] == dt.datetime(2015, 12, 1, 8, 18, 25)
    assert rows[8]["dropoff_ts"] is None


def test_layouts_and_points(spark):
    rows = {r["line_no"]: r for r in normalize_layouts(_lines(spark)).collect()}
    assert rows[2]["passenger_count"] == 1 and rows[2]["ehail_fee"] is None and rows[2]["trip_type"] == 1
    assert rows[1]["trip_type"] is None and str(rows[1]["total_amount"]) == "10.80"
    assert rows[8]["fare_amount"] is None  # three decimals
    assert rows[7]["vendor_id"] is None  # unknown tag: only the tag is kept
    points = {r["line_no"]: (r["dropoff_lon"], r["dropoff_lat"]) for r in dropoff_points(_lines(spark)).collect()}
    assert points[1] == (-74.0141, 40.7146) and points[2] == (-74.011, 40.721)


def test_positional_csv_reader(spark, tmp_path):
    path = tmp_path / "taxi.csv"
    path.write_text("\n".join(LINES[:3]) + "\n")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = read_positional_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    first, second, third = rows
    assert first["tag"] == "yellow" and first["dropoff_lon_yellow"] == -74.0141
    assert first["dropoff_ts"] == dt.datetime(2015, 12, 1, 0, 5)
    assert second["dropoff_lat_green"] == 40.721
    assert third["pickup_ts"] is None and third["dropoff_ts"] is None and third["pickup_lon"] is None


def test_merge_feeds_matches_columns_by_name(spark):
    from geotally.operators.feeds import merge_feeds
    yellow = spark.createDataFrame([("yellow", 1), ("green", 2)], "taxi_type string, line_no int")
    green = spark.createDataFrame([(3, "green"), (4, "Green")], "line_no int, taxi_type string")
    mixed = spark.createDataFrame([("yellow", 5), ("green", 6), ("fhv", 7)], "taxi_type string, line_no int")
    rows = merge_feeds({"yellow": yellow, "green": green, "mixed": mixed}).orderBy("line_no").collect()
    assert [(r["feed"], r["line_no"], r["taxi_type"]) for r in rows] == [
        ("yellow", 1, "yellow"), ("green", 3, "green"), ("mixed", 5, "yellow"), ("mixed", 6, "green")]


def test_numbering_leaves_the_lines_where_they_were_read(spark, tmp_path):
    from geotally.sources.landing import read_landing_lines
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n".join(LINES[:3]) + "\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be sent unmeasured
    try:
        lines = read_landing_lines(spark, str(tmp_path))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert [r["line_no"] for r in lines.orderBy("file_name", "line_no").collect()] == [1, 2, 3, 1, 2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
