"""Which landing files a watermarked stream loses lines from.

A stream that reads one landing file per trigger, in arrival order, meets
file ``j`` with the watermark ``max(event time of every earlier file) -
delay``; a line of file ``j`` is dropped when its window ends at or before
that watermark. In batch this is an *exclusive running maximum* over the
files in arrival order.

A running maximum over a global order is often written as one unpartitioned
window, which moves every row into a single task. Here the per-file table is
range-partitioned on the order instead (balanced by sampling, and the order
key is unique, so no partition can hold more than its share), and the maximum
is taken in two levels: within each range partition, and across partitions
from one maximum per partition. The partition table has as many rows as there
are partitions - a bound set by configuration, not by the data - so it alone
is broadcast and ordered in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.session import scratch_root


def exclusive_running_max(spark: SparkSession, rows: DataFrame, order: Sequence[str], value: str,
                          out: str, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``out``: the largest non-null ``value`` of all rows before
    this one in ``order`` (unique within ``by``) among rows with the same
    ``by`` keys, null when there is none.

    The range-partitioned table is checkpointed before it is read twice, so
    both reads see the same partition of every row even when a lost executor
    forces a recomputation, and the lineage above it is cut. Without ``by`` the
    per-partition table has one row per partition and is broadcast; with
    ``by`` it has at most one row per partition and key (keys are contiguous
    in the range order), so its join is left to the planner.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scratch_root(spark)
    ranged = (rows.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in [*by, *order]])
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    before_in_part = (Window.partitionBy("_part", *by).orderBy(*order)
                      .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.max(value).over(before_in_part))
    earlier_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = (ranged.groupBy("_part", *by).agg(F.max(value).alias("_part_max"))
                .select("_part", *by, F.max("_part_max").over(earlier_parts).alias("_before")))
    if not by:
        per_part = F.broadcast(per_part)
    return (local.join(per_part, ["_part", *by])
            .withColumn(out, F.greatest(F.col("_local"), F.col("_before")))
            .drop("_part", "_local", "_before"))


def delivery_gaps(spark: SparkSession, listing: DataFrame, min_gap_seconds: int) -> DataFrame:
    """Per feed, each stretch of at least ``min_gap_seconds`` without a file
    arriving: the previous arrival, the arrival that ends the gap, the file
    that ended it and the gap length in seconds.

    Arrival times never decrease along the arrival order, so the previous
    arrival is the running maximum of all earlier arrivals of the feed, which
    spreads a feed holding most files over every range partition.
    """
    marked = exclusive_running_max(spark, listing.select("feed", "file_name", "arrived_at"),
                                   ["arrived_at", "file_name"], "arrived_at", "gap_start", by=["feed"])
    gap = (F.unix_micros("arrived_at") - F.unix_micros("gap_start")) / F.lit(1_000_000)
    return (marked.where(gap >= min_gap_seconds)
            .select("feed", "gap_start", F.col("arrived_at").alias("gap_end"), "file_name",
                    gap.alias("gap_seconds")))


def silent_feeds(arrivals: DataFrame, limit_seconds: int) -> DataFrame:
    """Per feed, each file after which none followed for ``limit_seconds``: ``feed, silent_since, alert_at``.

    ``arrivals`` has ``feed`` and ``arrived_at``. A session window holds the files of a feed that
    follow each other sooner than that; it is a microsecond shorter, since sessions that touch
    are one. On a stream with a watermark without delay it closes, and
    the alert is written, as soon as any feed's arrival shows that the time is over. Rows with a
    null feed only move the clock.
    """
    session = F.session_window("arrived_at", f"{limit_seconds - 1} seconds 999999 microseconds")
    last = arrivals.groupBy("feed", session.alias("session")).agg(F.count("feed").alias("files"), F.max("arrived_at").alias("silent_since"))
    return last.where("files > 0").select("feed", "silent_since", (F.col("silent_since") + F.expr(f"INTERVAL {limit_seconds} SECONDS")).alias("alert_at"))


def late_lines_per_file(spark: SparkSession, timed: DataFrame, listing: DataFrame, window_seconds: int,
                        delay_seconds: int) -> DataFrame:
    """Per listed file: the watermark it met and how many of its timed lines a
    one-file-per-trigger stream counts and drops.

    ``timed`` holds (file_name, event_ts) for lines with an event time;
    ``listing`` holds (file_name, feed, arrived_at), one row per file. Lines
    are first reduced to (file, window end) counts, so a file holding a third
    of all lines costs one partial count per task; only those counts and the
    one-row-per-file table are joined. The counts are checkpointed, since both
    the watermarks and the result need them: the lines are read once.
    """
    scratch_root(spark)
    window_end = ((F.floor(F.unix_seconds("event_ts") / window_seconds) + 1) * window_seconds)
    per_window = (timed.groupBy("file_name", F.timestamp_seconds(window_end).alias("window_end"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.max("event_ts").alias("latest"))
                  .checkpoint(eager=True))
    per_file = per_window.groupBy("file_name").agg(F.max("latest").alias("latest"))
    files = listing.select("file_name", "feed", "arrived_at").join(per_file, "file_name", "left")
    marked = exclusive_running_max(spark, files, ["arrived_at", "file_name"], "latest", "_seen")
    marked = marked.withColumn(
        "watermark", F.col("_seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    late = F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    counted = (per_window.join(marked.select("file_name", "watermark"), "file_name")
               .groupBy("file_name")
               .agg(F.sum("lines").alias("dated_lines"),
                    F.sum(F.when(late, F.col("lines")).otherwise(0)).alias("late_lines")))
    zero = F.lit(0).cast("bigint")
    return (marked.join(counted, "file_name", "left")
            .select("file_name", "feed", "arrived_at", "watermark",
                    F.coalesce(F.col("dated_lines"), zero).alias("dated_lines"),
                    F.coalesce(F.col("dated_lines") - F.col("late_lines"), zero).alias("counted_lines"),
                    F.coalesce(F.col("late_lines"), zero).alias("late_lines")))
