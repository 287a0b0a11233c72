"""Event-time window counts.

Windows are half-open ``[start, end)`` intervals aligned to the epoch in UTC
(optionally shifted by ``offset``, e.g. ``"30 minutes"`` for half-hour time
zones). Rows with a null event time fall in no window. Results always carry
flat ``window_start`` / ``window_end`` columns, which every sink can store.

The counts are ordinary grouped aggregates, so Spark combines partial counts
map-side before the shuffle: a key holding a third of all rows costs no more
than any other, and only one row per (task, window) crosses the network. On a
stream the same functions become stateful aggregations once the input carries
a watermark.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = "1 hour"
DAY = "1 day"
TEN_MINUTES = "10 minutes"


def window_of(ts: str, duration: str, offset: str | None = None) -> Column:
    if offset:
        return F.window(ts, duration, duration, offset)
    return F.window(ts, duration)


def flat_window(col: str = "window") -> list[Column]:
    return [F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end")]


def count_by_window(df: DataFrame, ts: str, duration: str, by: Sequence[str] = (),
                    offset: str | None = None, name: str = "event_count") -> DataFrame:
    """Rows per window (and per ``by`` key): ``*by, window_start, window_end, name``."""
    return (df.groupBy(*by, window_of(ts, duration, offset).alias("window"))
            .agg(F.count(F.lit(1)).alias(name))
            .select(*by, *flat_window(), name))


def count_flags_by_window(df: DataFrame, ts: str, duration: str, flags: Mapping[str, Column],
                          offset: str | None = None) -> DataFrame:
    """One row per window holding any row, with a conditional count per flag
    (0 when no row of the window has the flag)."""
    aggs = [F.count_if(cond).alias(name) for name, cond in flags.items()]
    return (df.groupBy(window_of(ts, duration, offset).alias("window")).agg(*aggs)
            .select(*flat_window(), *flags.keys()))


def count_matching_by_window(df: DataFrame, ts: str, duration: str, condition: Column,
                             name: str = "event_count", offset: str | None = None) -> DataFrame:
    """Rows per window that satisfy ``condition``; windows with none are left out.

    The condition is counted inside the aggregate instead of filtering first.
    On a stream this keeps every input row advancing the watermark (a filter
    would be pushed below it), and when the condition is built on parsed
    columns it is evaluated once per row rather than inlined into a filter.
    """
    counted = (df.groupBy(window_of(ts, duration, offset).alias("window"))
               .agg(F.count_if(condition).alias(name)))
    return counted.where(F.col(name) > 0).select(*flat_window(), name)


def windows_with_zeros(counted: DataFrame, names: Column, key: str = "zone",
                       value: str = "arrivals") -> DataFrame:
    """Every (window, name) pair for the windows in ``counted``, with the count
    or 0.

    ``counted`` holds (window_start, window_end, key, value) rows; a null key
    marks a window that saw rows but none for any name. Rows are gathered per
    window (at most one per name, so bounded by the dimension, not by the data),
    the names missing from ``names``, an array column, are added with 0, and all
    are spread out again - one pipeline, no join back to the counts, and work
    that grows with the number of names.
    """
    entries = F.filter(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).cast("bigint").alias("v"))),
                       lambda e: e["k"].isNotNull())
    per_window = counted.groupBy("window_start", "window_end").agg(entries.alias("_e")).withColumn("_names", names)
    absent = F.transform(F.array_except("_names", F.col("_e.k")), lambda k: F.struct(k.alias("k"), F.lit(0).cast("bigint").alias("v")))
    grid = per_window.select("window_start", "window_end", F.explode(F.concat("_e", absent)).alias("_e"))
    return grid.select("window_start", "window_end", F.col("_e.k").alias(key), F.col("_e.v").alias(value))


def first_windows(df: DataFrame, n: int = 100, order: str = "window_start") -> DataFrame:
    """The ``n`` earliest windows in window order (a top-k, not a full sort)."""
    return df.orderBy(order).limit(n)


def late_line_report(all_counts: DataFrame, counted: DataFrame) -> DataFrame:
    """Per window: all lines with an event time, those a stream counted, and
    the difference (lines dropped as late). Windows the stream never counted
    report 0 counted lines."""
    counted = counted.select("window_start", F.col("event_count").alias("counted_lines"))
    joined = all_counts.withColumnRenamed("event_count", "all_lines").join(counted, "window_start", "left")
    counted_col = F.coalesce(F.col("counted_lines"), F.lit(0)).cast("bigint")
    return joined.select("window_start", "window_end", "all_lines", counted_col.alias("counted_lines"),
                         (F.col("all_lines") - counted_col).alias("late_lines"))
