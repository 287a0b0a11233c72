"""Line numbers, snapshots and the jobs that watch the feed, over small landing files made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from geotally.operators.geofence import join_zones
from geotally.operators.sizes import broadcast_if_small, table_bytes
from geotally.sources.landing import read_landing_lines
from geotally.streaming import jobs, sinks

DAY = "2015-12-01"
ZONES = "zone string, label string, ring array<struct<lon: double, lat: double>>"


@pytest.fixture(autouse=True)
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def trip(clock: str, lon: float = -74.0, fare: int = 9) -> str:
    return f"yellow,1,{DAY} 00:00:00,{DAY} {clock},1,1.0,-73.9,40.7,1,N,{lon},40.7,1,{fare},0,0.5,1,0,0.3,10.8"


def publish(landing, name: str, lines: list[str], feed: str = "mixed") -> None:
    folder = landing / feed / "SPOOL"
    folder.mkdir(parents=True, exist_ok=True)
    (landing / f".{name}").write_text("\n".join(lines) + "\n")
    os.rename(landing / f".{name}", folder / f"{name}.csv")


def clock(row, name):
    return row[name].strftime("%H:%M")


def test_lines_of_files_in_many_blocks_are_numbered(spark, tmp_path):
    texts = {"long": [f"line {i} " + "x" * (i % 37) for i in range(1, 900)], "short": ["", "only", ""], "windows": ["a\r", "b\r"]}
    for name, lines in texts.items():
        publish(tmp_path, name, lines)
    small = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        rows = read_landing_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "mixed" / "SPOOL" / "long.csv")).rdd.getNumPartitions() > 10
        found = {(r.file_name, r.line_no): r.line for r in rows.collect()}
        query = jobs.start_line_store(spark, str(tmp_path), str(tmp_path / "store"), str(tmp_path / "ckpt"), lambda lines: lines, None)
        query.processAllAvailable()
        query.stop()
        streamed = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(str(tmp_path / "store")).collect()}
    finally:
        for key in small:
            spark.conf.unset(key)
    expected = {(f"mixed/SPOOL/{name}.csv", i): line.rstrip("\r") for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert found == streamed == expected


def test_snapshots_stay_bounded_across_restarts(spark, tmp_path):
    for batch in range(7):
        store = sinks.snapshot_store(str(tmp_path / "store"), keep=2)  # a new callback, as after a restart
        store(spark.range(batch + 1), batch)
        rows = sinks.read_batch_store(spark, str(tmp_path / "store"), spark.range(1).schema)
        assert sinks.latest_snapshot(rows).count() == batch + 1
    assert len([p for p in os.listdir(tmp_path / "store") if "=" in p]) == 2


def test_a_line_delivered_again_counts_once_also_after_a_restart(spark, tmp_path):
    again = trip("01:10:00")
    files = [[again, trip("01:20:00"), again], [again, trip("01:10:00", fare=8), trip("02:30:00")],
             [trip("05:00:00")], [again, trip("02:30:00"), trip("05:10:00"), trip("09:00:00")]]
    for i, lines in enumerate(files):
        counts = jobs.unique_hourly_counts(jobs.landing_stream(spark, str(tmp_path / "landing")) if i else first_stream(spark, tmp_path))
        query = jobs.start_to_parquet(counts, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        publish(tmp_path / "landing", f"f{i}", lines)
        query.processAllAvailable()
        query.stop()
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("window_start").collect()
    assert [(clock(r, "window_start"), r.event_count) for r in rows] == [("01:00", 3), ("02:00", 1), ("05:00", 2)]


def first_stream(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return jobs.landing_stream(spark, str(tmp_path / "landing"))


def test_surges_join_into_episodes(spark, tmp_path):
    """Alerts end at 01:10, 01:30, 02:00 (30 minutes on) and 02:40 (40 minutes on) in one zone."""
    bursts = {"01:05:00": 10, "01:25:00": 12, "01:55:00": 12, "02:35:00": 11}
    zones = spark.createDataFrame([("box", None, [{"lon": x, "lat": y} for x, y in ((-75.0, 40.0), (-73.5, 40.0), (-73.5, 41.0), (-75.0, 41.0))])], ZONES)
    lines = first_stream(spark, tmp_path)
    query = jobs.start_to_parquet(jobs.zone_surge_episodes(lines, zones, "1 hour"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    seen = []
    for i, burst in enumerate([*bursts, "04:00:00", "04:09:59", "04:10:00"]):
        publish(tmp_path / "landing", f"f{i}", [trip(burst, fare=n) for n in range(bursts.get(burst, 1))])
        query.processAllAvailable()
        rows = spark.read.schema("zone string, episode_start timestamp, episode_end timestamp, alerts long, peak_arrivals long, peak_end timestamp").parquet(str(tmp_path / "out")).orderBy("episode_start").collect()
        seen.append([(clock(r, "episode_start"), clock(r, "episode_end"), r.alerts, r.peak_arrivals, clock(r, "peak_end")) for r in rows])
    query.stop()
    first, second = ("01:00", "02:00", 3, 12, "01:30"), ("02:30", "02:40", 1, 11, "02:40")
    assert seen == [[], [], [], [], [first], [first], [first, second]]


def test_a_silent_feed_is_reported_before_its_next_file(spark, tmp_path):
    at = lambda minute: dt.datetime(2015, 12, 1, 10, minute)
    steps = [([("a", 0), ("b", 0)], []), ([("b", 9)], []), ([("b", 10)], [("a", 0)]), ([("a", 12), ("b", 20)], [("b", 10)]),
             ([("a", 21), ("b", 22)], []), ([("b", 31)], [("a", 21)])]
    known = set()
    for arrivals, alerts in steps:  # stopped and started again each time
        spark.createDataFrame([(f, at(m)) for f, m in arrivals], "feed string, arrived_at timestamp").write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("feed string, arrived_at timestamp").parquet(str(tmp_path / "in"))
        query = jobs.start_to_parquet(jobs.silent_feed_alerts(stream), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        query.processAllAvailable()
        query.stop()
        rows = spark.read.schema("feed string, silent_since timestamp, alert_at timestamp").parquet(str(tmp_path / "out")).collect()
        assert all(r.alert_at - r.silent_since == dt.timedelta(minutes=10) for r in rows)
        found = [(r.feed, r.silent_since.minute) for r in rows]
        known |= set(alerts)
        assert sorted(found) == sorted(known)


def test_silence_is_noticed_while_no_file_comes_at_all(spark, tmp_path):
    publish(tmp_path / "landing", "f0", [trip("01:00:00")], feed="green")
    query = jobs.start_silent_feed_alerts(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"), None, limit_seconds=3)
    rows, end = [], time.time() + 90
    while not rows and time.time() < end:
        time.sleep(1)
        rows = spark.read.schema("feed string, silent_since timestamp").parquet(str(tmp_path / "out")).collect() if (tmp_path / "out").exists() else []
    query.stop()
    assert [r.feed for r in rows] == ["green"]


def test_console_shows_every_row(spark, tmp_path):
    publish(tmp_path / "landing", "f0", [trip(f"{h:02}:00:00") for h in range(23)])
    counts = jobs.hourly_line_counts(jobs.landing_stream(spark, str(tmp_path / "landing")), None)
    query = sinks.to_console(sinks.stream_writer(counts, str(tmp_path / "ckpt"), "complete", "availableNow"))
    query.awaitTermination(120)
    assert "ConsoleTable" in query.lastProgress["sink"]["description"]
    assert max(p["sink"]["numOutputRows"] for p in query.recentProgress) == 23


def test_closed_hours_go_to_a_named_table(spark, tmp_path):
    publish(tmp_path / "landing", "f0", [trip("01:00:00"), trip("01:30:00"), trip("05:00:00")])
    spark.sql(f"CREATE DATABASE named_sink LOCATION '{tmp_path}/warehouse'")
    for _ in range(2):  # the second run finds the table and adds nothing
        counts = jobs.hourly_line_counts(jobs.landing_stream(spark, str(tmp_path / "landing")))
        sinks.to_table(counts, "named_sink.hours", str(tmp_path / "ckpt"), "availableNow", location=f"{tmp_path}/hours").awaitTermination(120)
    rows = spark.table("named_sink.hours").collect()
    spark.sql("DROP DATABASE named_sink CASCADE")
    assert [(clock(r, "window_start"), r.event_count) for r in rows] == [("01:00", 2)]


def test_table_sizes_grow_with_their_values(spark):
    small = spark.createDataFrame([("a", [1.0])], "s string, v array<double>")
    large = spark.createDataFrame([("a" * 1000, [1.0] * 500)], "s string, v array<double>")
    size = lambda df: df.agg(table_bytes(df)).first()[0]
    assert size(small.limit(0)) == 0 < size(small) < 200 and 5000 < size(large) < 6000
    assert "broadcast" in broadcast_if_small(large)._jdf.queryExecution().toString()
    assert "broadcast" not in broadcast_if_small(large, 100)._jdf.queryExecution().toString()


def test_hot_points_near_an_open_ring_are_dealt_out(spark):
    """Above the broadcast limit, points of one latitude band go to many keys and find the same zones."""
    open_ring = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": None}, {"lon": 0.0, "lat": 1.0}]
    zones = spark.createDataFrame([("open", None, open_ring)], ZONES)
    points = spark.range(2000).select("id", F.lit(-3.0).alias("dropoff_lon"), F.lit(0.5).alias("dropoff_lat"))
    for how in ("inner", "left"):
        plain, dealt = (join_zones(points, zones, how=how, broadcast_limit=limit) for limit in (1 << 20, 0))
        assert sorted(plain.select("id", "zone").where("zone is not null").collect()) == sorted(dealt.select("id", "zone").where("zone is not null").collect())
    assert dealt.where("zone = 'open'").count() == 2000
