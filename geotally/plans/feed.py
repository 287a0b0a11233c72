"""Batch queries over the raw landing lines (``trip_lines``): scans, layout
alignment, validation, feed merging and backfills of the streaming jobs.

A backfill reads every line at once, so nothing is late: it gives what the
corresponding stream would report with an unlimited watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.feeds import union_feeds
from geotally.operators.geofence import inside_any
from geotally.operators.lateness import delivery_gaps, late_lines_per_file
from geotally.operators.layouts import (CANONICAL_COLUMNS, KNOWN_TYPES, POINT_FIELDS, dropoff_points, normalize_layouts,
                                        prefix_dropoff_points, prefix_scan)
from geotally.operators.sizes import broadcast_if_small
from geotally.operators.spikes import audit_alerts
from geotally.operators.validation import clean_trips, line_quality_counts, quarantine_lines
from geotally.operators.windows import HOUR, count_by_window, count_matching_by_window
from geotally.plans.archive import (POINT_COLUMNS, _office_window_counts, arrivals, office_alerts,
                                    office_zones)
from geotally.session import new_run_dir
from geotally.sources.tables import read_feed_files, read_trip_lines, read_trips


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trip_lines(spark, tables_dir)


def line_arrivals(scanned: DataFrame) -> DataFrame:
    """From prefix-scanned lines: yellow/green lines with a drop-off time, with
    the drop-off point their layout uses."""
    points = prefix_dropoff_points(scanned)
    return points.where(F.col("taxi_type").isin(*KNOWN_TYPES) & F.col("dropoff_ts").isNotNull())


# --- scans ------------------------------------------------------------------

def csv_prefix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twelve fields of every non-blank line, by fixed position."""
    return prefix_scan(_lines(spark, tables_dir))


def normalized_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both layouts aligned into the canonical typed trip columns."""
    return normalize_layouts(_lines(spark, tables_dir))


def dropoff_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off time and point of each yellow or green line."""
    return dropoff_points(_lines(spark, tables_dir))


def merged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow, green and mixed feeds merged, keeping tags that fit their feed."""
    return union_feeds(_lines(spark, tables_dir), read_feed_files(spark, tables_dir))


# --- validation -------------------------------------------------------------

def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, lines per validation status."""
    return line_quality_counts(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every failing line with its reason to a quarantine table and read it back."""
    out_dir = out_dir or new_run_dir(spark, "quarantine") + "/table"
    quarantine_lines(_lines(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- backfills --------------------------------------------------------------

def backfill_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per drop-off hour over the whole landing directory, any tag."""
    return count_by_window(prefix_scan(_lines(spark, tables_dir), only=["dropoff_ts"]), "dropoff_ts", HOUR)


def _line_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_arrivals(prefix_scan(_lines(spark, tables_dir), only=POINT_FIELDS))


def backfill_geofence_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, yellow/green lines ending inside either office building."""
    rows = _line_points(spark, tables_dir)
    return count_matching_by_window(rows, "dropoff_ts", HOUR, inside_any(office_zones(spark, tables_dir)))


def backfill_zone_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute office-building arrivals over the whole landing directory."""
    rows = _line_points(spark, tables_dir)
    return _office_window_counts(rows, office_zones(spark, tables_dir))


def backfill_arrival_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge alerts at the office buildings over the whole landing directory."""
    rows = _line_points(spark, tables_dir)
    return office_alerts(rows, office_zones(spark, tables_dir))


def surge_alert_audit(spark: SparkSession, tables_dir: str, live: DataFrame, delay: str = "4 hours") -> DataFrame:
    """Check the alerts that a stream raised (``live``) against a recount of every landing line.

    Intervals that end after the stream's last watermark, the latest drop-off time less
    ``delay``, are still open in the stream and left out.
    """
    closed = _line_points(spark, tables_dir).agg(F.max("dropoff_ts") - F.expr(f"interval {delay}")).scalar()
    full = backfill_arrival_spikes(spark, tables_dir)
    return audit_alerts(live, full.where(F.col("window_end") <= closed))


# --- delivery lateness ------------------------------------------------------

# Lateness buckets: (label, upper bound in seconds, exclusive) in ascending order.
LAG_BUCKETS = [("negative", 0), ("under_5m", 300), ("under_1h", 3600), ("under_4h", 14400),
               ("under_1d", 86400), ("under_2d", 172800)]


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and lateness bucket, how many lines with a drop-off time landed
    that long after the drop-off (file arrival minus drop-off time). The
    profile tells how large a watermark delay must be to keep a share of rows.
    """
    listing = broadcast_if_small(read_feed_files(spark, tables_dir).select("file_name", "feed", "arrived_at"))
    timed = (prefix_scan(_lines(spark, tables_dir), only=["dropoff_ts"])
             .where(F.col("dropoff_ts").isNotNull()).select("file_name", "dropoff_ts"))
    lag = F.unix_micros("arrived_at") - F.unix_micros("dropoff_ts")
    bucket = F.lit("later")
    for label, bound in reversed(LAG_BUCKETS):
        bucket = F.when(lag < F.lit(bound * 1_000_000), F.lit(label)).otherwise(bucket)
    return (timed.join(listing, "file_name").groupBy("feed", bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("lines")))



def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: the watermark the hourly append stream (one file per
    trigger in arrival order, one-hour delay) meets it with, and how many of its
    lines with a drop-off time that stream counts and drops as late. Shows
    which deliveries arrive too late for the stream to use."""
    listing = read_feed_files(spark, tables_dir)
    timed = (prefix_scan(_lines(spark, tables_dir), only=["dropoff_ts"])
             .where(F.col("dropoff_ts").isNotNull())
             .select("file_name", F.col("dropoff_ts").alias("event_ts")))
    return late_lines_per_file(spark, timed, listing, window_seconds=3600, delay_seconds=3600)


def feed_delivery_gaps(spark: SparkSession, tables_dir: str, min_gap_minutes: int = 10) -> DataFrame:
    """Per feed, every stretch of ``min_gap_minutes`` or more in which no file
    landed: stalled deliveries, which hold the streams' watermarks back."""
    return delivery_gaps(spark, read_feed_files(spark, tables_dir), min_gap_minutes * 60)

# --- archive and feed together ----------------------------------------------

def archive_feed_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts over archive trips and landing lines together, any type."""
    archive = read_trips(spark, tables_dir).select("dropoff_ts")
    feed = prefix_scan(_lines(spark, tables_dir), only=["dropoff_ts"]).select("dropoff_ts")
    return count_by_window(archive.unionByName(feed), "dropoff_ts", HOUR)


def archive_and_feed_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge alerts over archive and feed together, so intervals across the
    seam between them compare."""
    archive = read_trips(spark, tables_dir).select(*POINT_COLUMNS)
    feed = normalize_layouts(_lines(spark, tables_dir), only=POINT_COLUMNS).select(*POINT_COLUMNS)
    rows = arrivals(archive.unionByName(feed))
    return office_alerts(rows, office_zones(spark, tables_dir))


def refresh_trip_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the valid landing lines into the trip archive and return the new archive.

    Trips that agree in every column are one trip, however often they were delivered, so
    loading a feed again adds nothing. The new archive is written to ``out_dir``, which must
    not exist yet, and read back; the old one stays as it is.
    """
    out_dir = out_dir or new_run_dir(spark, "archive") + "/trips"
    archive = read_trips(spark, tables_dir).select(*CANONICAL_COLUMNS)
    loaded = clean_trips(_lines(spark, tables_dir)).select(*CANONICAL_COLUMNS)
    archive.unionByName(loaded).distinct().write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(archive.schema).parquet(out_dir)
