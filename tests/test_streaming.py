"""Streaming jobs over small hand-made landing files, one file per trigger."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators.geofence import NamedZone
from geotally.sources.landing import read_landing_lines
from geotally.streaming import jobs, sinks

HOURLY = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("window_end", T.TimestampType()),
                       T.StructField("event_count", T.LongType())])

# Drop-off times of four files that land in this order (made up for the test).
FILES = [["00:10", "03:30"], ["03:40"], ["00:20", "02:10"], ["06:00"]]


def _line(hhmm: str, lon: float = -74.0, lat: float = 40.7) -> str:
    return (f"yellow,1,2015-12-01 00:00:00,2015-12-01 {hhmm}:00,1,1.0,-73.9,40.7,1,N,"
            f"{lon},{lat},1,9,0,0.5,1,0,0.3,10.8")


def _publish(landing: str, index: int, lines: list[str]) -> None:
    folder = os.path.join(landing, "mixed", "SPOOL")
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(landing, f".tmp-{index}")
    with open(tmp, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.rename(tmp, os.path.join(folder, f"taxi-2015-12-01-{index:04d}.csv"))


def _hours(rows):
    return [(r["window_start"].hour, r["event_count"]) for r in rows]


def _run(spark, mode, files=FILES, stop_after=None):
    base = tempfile.mkdtemp(prefix="run-")
    landing, store, ckpt = f"{base}/landing", f"{base}/store", f"{base}/ckpt"
    os.makedirs(landing)
    start = lambda: jobs.start_hourly_counts_store(spark, landing, store, ckpt, trigger=None,
                                                   output_mode=mode)
    query = start()
    for i, times in enumerate(files):
        if stop_after is not None and i == stop_after:
            query.stop()
            query = start()
        _publish(landing, i, [_line(t) for t in times])
        query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    return sinks.read_batch_store(spark, store, HOURLY)


@pytest.fixture(autouse=True)
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_append_drops_late_rows_and_waits_for_closed_hours(spark):
    rows = _run(spark, "append").orderBy("window_start").collect()
    assert _hours(rows) == [(0, 1), (2, 1), (3, 2)]


def test_update_emits_changed_hours(spark):
    rows = _run(spark, "update").orderBy("batch_id", "window_start").collect()
    assert sorted(_hours(rows)) == [(0, 1), (2, 1), (3, 1), (3, 2), (6, 1)]


def test_complete_mode_counts_everything(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    zones = [NamedZone("box", None, [(-75.0, 40.0), (-73.0, 40.0), (-73.0, 41.0), (-75.0, 41.0)])]
    query = jobs.start_office_hourly_counts(spark, landing, zones, f"{base}/ckpt", store=f"{base}/store",
                                            trigger=None)
    for i, times in enumerate(FILES):
        _publish(landing, i, [_line(t) for t in times])
        query.processAllAvailable()
    query.stop()
    table = sinks.latest_snapshot(sinks.read_batch_store(spark, f"{base}/store", HOURLY))
    assert _hours(table.orderBy("window_start").collect()) == [(0, 2), (2, 1), (3, 2), (6, 1)]
    kept = [d for d in os.listdir(f"{base}/store") if "=" in d]
    assert 1 <= len(kept) <= 2


def test_restart_loses_and_repeats_nothing(spark):
    whole = _hours(_run(spark, "append").orderBy("window_start").collect())
    resumed = _hours(_run(spark, "append", stop_after=2).orderBy("window_start").collect())
    assert resumed == whole


def test_landing_lines_keep_numbers_and_blank_lines(spark):
    base = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(base, "yellow", "SPOOL")
    os.makedirs(folder)
    with open(os.path.join(folder, "taxi-a.csv"), "w", newline="") as fh:
        fh.write("a,1\r\n\r\n  \r\nb,2\r\n")
    rows = read_landing_lines(spark, base).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in rows] == [
        ("yellow/SPOOL/taxi-a.csv", 1, "a,1"), ("yellow/SPOOL/taxi-a.csv", 2, ""),
        ("yellow/SPOOL/taxi-a.csv", 3, "  "), ("yellow/SPOOL/taxi-a.csv", 4, "b,2")]


def test_alerts_are_emitted_once_after_the_interval_closes(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    zones = [NamedZone("box", "The Box", [(-75.0, 40.0), (-73.0, 40.0), (-73.0, 41.0), (-75.0, 41.0)])]
    query = jobs.start_office_alerts(spark, landing, zones, f"{base}/ckpt", f"{base}/alerts", f"{base}/log",
                                     trigger=None, delay="1 hour")
    burst = [f"08:1{i % 10}" for i in range(12)]
    for i, lines in enumerate([burst, ["08:35"], ["10:00"]]):
        _publish(landing, i, [_line(t) for t in lines])
        query.processAllAvailable()
    query.stop()
    log = [r["value"] for r in spark.read.text(f"{base}/log").collect()]
    assert log == ["The number of arrivals to The Box has doubled from 0 to 12 at 2015-12-01 08:20:00"]


def test_streams_keep_the_users_partition_count_and_stop_in_time(spark, tmp_path):
    from geotally.streaming import jobs
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("yellow,1,2015-12-01 00:01:00,2015-12-01 00:05:00\n")
    query = jobs.run(jobs.start_hourly_trip_counts, spark, str(tmp_path / "in"), str(tmp_path / "out"),
                     str(tmp_path / "chk"), trigger="1 second", run_seconds=8)
    assert not query.isActive
    assert len([p for p in (tmp_path / "chk" / "state" / "0").iterdir() if p.name.isdigit()]) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_folder_table_streams_from_a_uri(spark, sf001, tmp_path):
    from geotally.plans import archive, archive_stream
    spark.read.parquet(f"{sf001}/trips.parquet").repartition(3).write.parquet(str(tmp_path / "trips.parquet"))
    got = archive_stream.stream_archive_hourly_counts(spark, f"file://{tmp_path}").count()
    assert got == archive_stream.stream_archive_hourly_counts(spark, str(tmp_path)).count() > 0


def test_blank_lines_at_the_end_of_a_file_are_numbered(spark, tmp_path):
    from geotally.sources.landing import read_landing_lines
    (tmp_path / "a.csv").write_text("x,1\n\n\n")
    for numbered in (True, False):
        assert read_landing_lines(spark, str(tmp_path), numbered=numbered).count() == 3
