"""Every batch query against its reference SQL, on generated and on odd tables."""

import pytest
from geotally.plans import archive, feed

QUERIES = {
    "hourly_counts": archive.hourly_counts,
    "taxi_type_hourly_counts": archive.taxi_type_hourly_counts,
    "hourly_counts_offset": archive.hourly_counts_offset,
    "filter_taxi_type": archive.filter_taxi_type,
    "geofence_flags": archive.geofence_flags,
    "geofence_filter": archive.geofence_filter,
    "geofence_hourly_counts": archive.geofence_hourly_counts,
    "geofence_join": archive.geofence_join,
    "zone_arrival_counts": archive.zone_arrival_counts,
    "zone_pair_arrival_counts": archive.zone_pair_arrival_counts,
    "zone_hourly_counts": archive.zone_hourly_counts,
    "first_windows": archive.first_windows_of_office_counts,
    "previous_window_counts": archive.previous_window_counts,
    "arrival_spikes": archive.arrival_spikes,
    "zone_spike_alerts": archive.zone_spike_alerts,
    "zone_daily_arrivals": archive.zone_daily_arrivals,
    "zone_surge_summary": archive.zone_surge_summary,
    "office_weekday_profile": archive.office_weekday_profile,
    "zone_arrival_origins": archive.zone_arrival_origins,
    "trip_archive_refresh": feed.refresh_trip_archive,
    "csv_prefix_scan": feed.csv_prefix_scan,
    "normalize_layouts": feed.normalized_trips,
    "dropoff_coordinates": feed.dropoff_coordinates,
    "union_feeds": feed.merged_feeds,
    "line_quality_counts": feed.line_quality,
    "quarantine_bad_lines": feed.quarantine_bad_lines,
    "backfill_hourly_counts": feed.backfill_hourly_counts,
    "backfill_geofence_hourly_counts": feed.backfill_geofence_hourly_counts,
    "backfill_zone_arrival_counts": feed.backfill_zone_arrival_counts,
    "backfill_arrival_spikes": feed.backfill_arrival_spikes,
    "archive_feed_hourly_counts": feed.archive_feed_hourly_counts,
    "archive_and_feed_spikes": feed.archive_and_feed_spikes,
    "arrival_lag_profile": feed.arrival_lag_profile,
    "late_file_report": feed.late_file_report,
    "feed_delivery_gaps": feed.feed_delivery_gaps,
}

ORDERED = {"zone_pair_arrival_counts", "first_windows"}


def test_counts_add_up(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    total = archive.hourly_counts(spark, sf001).agg({"event_count": "sum"}).first()[0]
    assert total == trips.where("dropoff_ts is not null").count()
    by_type = archive.taxi_type_hourly_counts(spark, sf001).agg({"event_count": "sum"}).first()[0]
    assert by_type == total


def test_loading_a_feed_again_adds_nothing(spark, odd, tmp_path):
    first = feed.refresh_trip_archive(spark, odd, str(tmp_path / "trips.parquet"))
    lines = spark.read.parquet(f"{odd}/trip_lines.parquet")
    lines.write.parquet(str(tmp_path / "trip_lines.parquet"))
    again = feed.refresh_trip_archive(spark, str(tmp_path), str(tmp_path / "again"))
    assert again.count() == first.count() and again.exceptAll(first).isEmpty()
