"""Streaming jobs over the landing directory of raw trip files.

Each job reads new CSV files as they land (each file once, by the checkpoint),
parses them with the same expressions as the batch queries, and keeps its
counts in Spark's state store. ``delay`` is the watermark: the latest drop-off
time seen in earlier triggers minus ``delay``; a row whose window has already
ended by then is late and dropped, and in append mode a window is written once,
when it closes. Complete mode re-emits the whole table every trigger (nothing
is late, state is never evicted); update mode emits changed windows only.

Filters that decide which lines take part are applied before the watermark,
and everything else (zone membership, non-empty windows) is decided in or
after the aggregate, so every taking-part line moves the watermark.

Every ``start_*`` function returns a started ``StreamingQuery``;
``run_job`` runs one for a given length and stops it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.operators.geofence import (NamedZone, inside_any, join_zones, matched_zone_names,
                                         zone_labels)
from geotally.operators.layouts import (CANONICAL_COLUMNS, KNOWN_TYPES, LINE_KEY, POINT_FIELDS,
                                        prefix_dropoff_points, prefix_scan)
from geotally.operators.lateness import silent_feeds
from geotally.operators.spikes import EPISODE_GAP, INTERVAL, interval_pairs, spike_alerts, surge_episodes
from geotally.operators.validation import OK, STATUSES, with_status
from geotally.operators.windows import (HOUR, TEN_MINUTES, count_by_window, count_flags_by_window,
                                        count_matching_by_window, flat_window)
from geotally.sources.landing import landing_arrivals, number_lines, read_landing_lines
from geotally.sources.tables import read_table, table_path
from geotally.streaming import sinks

HOURLY_DELAY = "1 hour"
TRENDING_DELAY = "4 hours"
SILENCE_SECONDS = 600


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                   numbered: bool = False) -> DataFrame:
    """New files of the landing directory as ``file_name, line_no, line``.

    Counting jobs need no line numbers (``line_no`` null). Jobs keyed by line
    ask for ``numbered=True`` and pass each micro-batch through ``number_lines``.
    """
    return read_landing_lines(spark, landing, stream=True, max_files_per_trigger=max_files_per_trigger,
                              numbered=numbered)


def _watermarked(df: DataFrame, delay: str | None, ts: str = "dropoff_ts") -> DataFrame:
    return df.withWatermark(ts, delay) if delay else df


def timed_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed drop-off time, any tag."""
    return prefix_scan(lines, only=["tag", "dropoff_ts"]).select(*LINE_KEY, "tag", "dropoff_ts")


def arrival_lines(lines: DataFrame) -> DataFrame:
    """Lines tagged exactly yellow or green with a drop-off time, with the
    drop-off point of their layout: the lines that count as arrivals."""
    points = prefix_dropoff_points(prefix_scan(lines, only=POINT_FIELDS))
    return points.where(F.col("taxi_type").isin(*KNOWN_TYPES) & F.col("dropoff_ts").isNotNull())


# --- transforms (stream or batch) -------------------------------------------

def hourly_line_counts(lines: DataFrame, delay: str | None = HOURLY_DELAY) -> DataFrame:
    """Lines per drop-off hour, any tag."""
    rows = timed_lines(lines).where(F.col("dropoff_ts").isNotNull())
    return count_by_window(_watermarked(rows, delay), "dropoff_ts", HOUR)


def unique_hourly_counts(lines: DataFrame, delay: str | None = HOURLY_DELAY) -> DataFrame:
    """Different lines per drop-off hour, any tag: a line delivered again counts once.

    The lines seen are kept as digests, each until its hour closes. A later copy is late anyway.
    """
    known = lines.withColumn("trip", F.unhex(F.sha2(F.col("line").cast("binary"), 256)))
    rows = prefix_scan(known, only=["dropoff_ts"], keep=["trip"]).where(F.col("dropoff_ts").isNotNull())
    trips = _watermarked(rows, delay).select("trip", F.window("dropoff_ts", HOUR).alias("window")).dropDuplicates(["trip", "window"])
    return trips.groupBy("window").agg(F.count(F.lit(1)).alias("event_count")).select(*flat_window(), "event_count")


def office_hourly_counts(lines: DataFrame, zones: Sequence[NamedZone],
                         delay: str | None = None) -> DataFrame:
    """Per hour, arrivals inside any of the named zones (each line once)."""
    rows = _watermarked(arrival_lines(lines), delay)
    return count_matching_by_window(rows, "dropoff_ts", HOUR, inside_any(zones))


def office_window_counts(lines: DataFrame, zones: Sequence[NamedZone],
                         delay: str | None = None, duration: str = TEN_MINUTES) -> DataFrame:
    """Per ten-minute window with any arrival, a count per named zone."""
    rows = _watermarked(arrival_lines(lines), delay)
    flags = {f"{z.zone}_count": z.contains(F.col("dropoff_lon"), F.col("dropoff_lat")) for z in zones}
    return count_flags_by_window(rows, "dropoff_ts", duration, flags)


def zone_hourly_arrivals(lines: DataFrame, zones: DataFrame, delay: str | None = HOURLY_DELAY) -> DataFrame:
    """Per zone of the zone table and hour, arrivals inside it (no zero rows)."""
    rows = _watermarked(arrival_lines(lines), delay)
    tagged = join_zones(rows, zones, how="left")
    # count(zone) skips the unmatched rows; filtering the aggregate output (not
    # the key) keeps the outer join outer and the watermark fed by every line.
    counts = (tagged.groupBy("zone", F.window("dropoff_ts", HOUR).alias("window"))
              .agg(F.count("zone").alias("arrivals")))
    return counts.where(F.col("arrivals") > 0).select("zone", *flat_window(), "arrivals")


def office_alerts(lines: DataFrame, zones: Sequence[NamedZone], delay: str | None = TRENDING_DELAY,
                  interval: str = INTERVAL) -> DataFrame:
    """Surge alerts at the named zones."""
    rows = _watermarked(arrival_lines(lines), delay)
    tagged = rows.select("dropoff_ts", F.explode_outer(matched_zone_names(zones)).alias("zone"))
    pairs = interval_pairs(tagged, "dropoff_ts", "zone", interval)
    return spike_alerts(pairs, zone_labels(zones)[F.col("zone")])


def zone_alerts(lines: DataFrame, zones: DataFrame, delay: str | None = TRENDING_DELAY,
                interval: str = INTERVAL) -> DataFrame:
    """Surge alerts for every zone of the zone table."""
    rows = _watermarked(arrival_lines(lines), delay)
    tagged = join_zones(rows, zones, keep=("zone", "label"), how="left")
    pairs = interval_pairs(tagged, "dropoff_ts", "zone", interval, extra_keys=("label",))
    return spike_alerts(pairs, F.coalesce(F.col("label"), F.col("zone")))


def zone_surge_episodes(lines: DataFrame, zones: DataFrame, delay: str | None = TRENDING_DELAY,
                        gap: str = EPISODE_GAP, interval: str = INTERVAL) -> DataFrame:
    """Surges at every zone of the zone table, one row each once it is over."""
    tagged = join_zones(_watermarked(arrival_lines(lines), delay), zones, how="left")
    pairs = interval_pairs(tagged, "dropoff_ts", "zone", interval, event_time="alert_time")
    return surge_episodes(pairs, "alert_time", gap, interval)


def silent_feed_alerts(arrivals: DataFrame, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Feeds that delivered no file for ``limit_seconds``, told while they are still silent."""
    return silent_feeds(arrivals.withWatermark("arrived_at", "0 seconds"), limit_seconds)


def zone_tagged_lines(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow and green lines, one row per zone containing the drop-off point."""
    points = prefix_dropoff_points(prefix_scan(lines, only=POINT_FIELDS)).where(F.col("taxi_type").isin(*KNOWN_TYPES))
    return join_zones(points, zones)


# --- jobs --------------------------------------------------------------------

def start_hourly_trip_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             trigger: str | None = "10 seconds", delay: str = HOURLY_DELAY,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Closed hourly trip counts appended to CSV files as each hour closes."""
    counts = hourly_line_counts(landing_stream(spark, landing, max_files_per_trigger), delay)
    return sinks.to_csv(sinks.stream_writer(counts, checkpoint, "append", trigger), output)


def start_hourly_counts_store(spark: SparkSession, landing: str, store: str, checkpoint: str,
                              trigger: str | None = "10 seconds", delay: str = HOURLY_DELAY,
                              output_mode: str = "append",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly trip counts handed batch by batch to an idempotent store."""
    counts = hourly_line_counts(landing_stream(spark, landing, max_files_per_trigger), delay)
    writer = sinks.stream_writer(counts, checkpoint, output_mode, trigger)
    return sinks.to_batches(writer, sinks.batch_store(store))


def start_office_hourly_counts(spark: SparkSession, landing: str, zones: Sequence[NamedZone],
                               checkpoint: str, store: str | None = None,
                               trigger: str | None = "10 minutes", delay: str | None = None,
                               output_mode: str = "complete",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly office-building arrivals. Complete mode (the default) re-emits
    the whole table each trigger; with ``delay`` and append mode each closed
    hour is written once. Without ``store`` the table goes to the console."""
    counts = office_hourly_counts(landing_stream(spark, landing, max_files_per_trigger), zones, delay)
    return _emit(counts, checkpoint, store, trigger, output_mode, order_by="window_start")


def start_office_window_counts(spark: SparkSession, landing: str, zones: Sequence[NamedZone],
                               checkpoint: str, store: str | None = None,
                               trigger: str | None = "10 minutes", delay: str | None = None,
                               output_mode: str = "complete",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ten-minute office-building arrivals, one column per building."""
    counts = office_window_counts(landing_stream(spark, landing, max_files_per_trigger), zones, delay)
    return _emit(counts, checkpoint, store, trigger, output_mode, order_by="window_start")


def _emit(df: DataFrame, checkpoint: str, store: str | None, trigger: str | None, output_mode: str,
          order_by: str | None = None) -> StreamingQuery:
    if store is None:
        if output_mode == "complete" and order_by:
            df = df.orderBy(order_by)
        return sinks.to_console(sinks.stream_writer(df, checkpoint, output_mode, trigger))
    writer = sinks.stream_writer(df, checkpoint, output_mode, trigger)
    callback = sinks.snapshot_store(store) if output_mode == "complete" else sinks.batch_store(store)
    return sinks.to_batches(writer, callback)


def start_to_parquet(df: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                     output_mode: str = "append") -> StreamingQuery:
    """Append a stream's rows to a Parquet folder with a commit log."""
    return sinks.to_files(sinks.stream_writer(df, checkpoint, output_mode, trigger), "parquet", output)


def start_alerts(alerts: DataFrame, checkpoint: str, alerts_store: str, log: str,
                 trigger: str | None = "10 minutes") -> StreamingQuery:
    """Alerts in append mode (each emitted once, never retracted): full rows to
    a Parquet store and the sentences to a text log, from one checkpoint."""
    writer = sinks.stream_writer(alerts, checkpoint, "append", trigger)
    store = sinks.split_store({"alerts": lambda b: b, "log": lambda b: b.select("message")},
                              {"alerts": alerts_store, "log": log})
    return sinks.to_batches(writer, store)


def start_office_alerts(spark: SparkSession, landing: str, zones: Sequence[NamedZone], checkpoint: str,
                        alerts_store: str, log: str, trigger: str | None = "10 minutes",
                        delay: str = TRENDING_DELAY,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    alerts = office_alerts(landing_stream(spark, landing, max_files_per_trigger), zones, delay)
    return start_alerts(alerts, checkpoint, alerts_store, log, trigger)


def start_alert_log(spark: SparkSession, landing: str, zones: Sequence[NamedZone], log: str,
                    checkpoint: str, trigger: str | None = "10 minutes", delay: str = TRENDING_DELAY,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert sentences appended to a text-file folder, one line per alert."""
    alerts = office_alerts(landing_stream(spark, landing, max_files_per_trigger), zones, delay)
    writer = sinks.stream_writer(alerts.select("message"), checkpoint, "append", trigger)
    return sinks.to_files(writer, "text", log)


def start_silent_feed_alerts(spark: SparkSession, landing: str, output: str, checkpoint: str, trigger: str | None = "10 seconds",
                             limit_seconds: int = SILENCE_SECONDS) -> StreamingQuery:
    """Alerts for silent feeds of a live landing directory, appended to Parquet.

    A tick a second joins the arrivals as a clock, so alerts also come while every feed is silent.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    clock = ticks.select(F.lit(None).cast("string").alias("feed"), F.col("timestamp").alias("arrived_at"))
    arrivals = landing_arrivals(spark, landing).select("feed", "arrived_at").unionByName(clock)
    return start_to_parquet(silent_feed_alerts(arrivals, limit_seconds), output, checkpoint, trigger)


def start_ingest(spark: SparkSession, landing: str, trips: str, quarantine: str, checkpoint: str,
                 trigger: str | None = "10 seconds",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Typed trips to a Parquet table, failing lines with their reason to a
    quarantine table; blank lines go to neither. One checkpoint, so each file
    is ingested once across restarts."""
    lines = landing_stream(spark, landing, max_files_per_trigger, numbered=True)
    store = sinks.split_store(
        {"trips": lambda b: b.where(F.col("status") == OK).select(*LINE_KEY, *CANONICAL_COLUMNS),
         "quarantine": lambda b: b.where(F.col("status").isin(*STATUSES[1:-1]))
                                  .select(*LINE_KEY, "line", F.col("status").alias("reason"))},
        {"trips": trips, "quarantine": quarantine}, lambda b: with_status(number_lines(b)))
    return sinks.to_batches(sinks.stream_writer(lines, checkpoint, "append", trigger), store)


def start_line_store(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     derive: Callable[[DataFrame], DataFrame], trigger: str | None = "10 seconds",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """What ``derive`` makes of the numbered lines of each trigger, in a batch store."""
    lines = landing_stream(spark, landing, max_files_per_trigger, numbered=True)
    return sinks.to_batches(sinks.stream_writer(lines, checkpoint, "append", trigger),
                            sinks.batch_store(store, lambda b: derive(number_lines(b))))


def run_job(query: StreamingQuery, run_seconds: float | None = 600) -> StreamingQuery:
    """Run a started job for ``run_seconds`` and stop it cleanly."""
    return sinks.run_for(query, run_seconds)


def run(start: Callable[..., StreamingQuery], *args, run_seconds: float | None = 600, **options) -> StreamingQuery:
    """Start a job of this module with its own arguments (input path, outputs, checkpoint,
    trigger), run it for ``run_seconds`` (None: until it ends by itself) and stop it cleanly."""
    return run_job(start(*args, **options), run_seconds)


# --- the typed archive as a stream ------------------------------------------

def table_stream(spark: SparkSession, tables_dir: str, table: str = "trips",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of the tables folder read as a stream (schema taken from
    the table, never inferred per file)."""
    schema = read_table(spark, tables_dir, table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(tables_dir, table)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    # A single-file table: stream its folder, taking only that file.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def archive_hourly_counts(trips: DataFrame, delay: str | None = HOURLY_DELAY) -> DataFrame:
    """Trips per drop-off hour, any taxi type, from a trips table or stream."""
    return count_by_window(_watermarked(trips.select("dropoff_ts"), delay), "dropoff_ts", HOUR)


def start_archive_hourly_counts(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                                trigger: str | None = None, delay: str = HOURLY_DELAY) -> StreamingQuery:
    """Closed hourly counts of the archive streamed as Parquet, appended to Parquet."""
    counts = archive_hourly_counts(table_stream(spark, tables_dir), delay)
    return start_to_parquet(counts, output, checkpoint, trigger)
