"""Taxi-type filters and merging of the separate landing feeds."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.layouts import GREEN, KNOWN_TYPES, LINE_KEY, YELLOW, dropoff_points
from geotally.operators.sizes import BROADCAST_BYTES, broadcast_if_small

# Which tags each feed may carry; anything else in a feed (a stray line of the
# other layout, a header, junk) is lost when the feeds are merged.
FEED_TAGS = {"yellow": (YELLOW,), "green": (GREEN,), "mixed": (YELLOW, GREEN)}


def filter_taxi_types(df: DataFrame, types: Iterable[str] = KNOWN_TYPES,
                      column: str = "taxi_type") -> DataFrame:
    """Rows whose type tag is exactly one of ``types`` (case and spaces count)."""
    return df.where(F.col(column).isin(list(types)))


def tag_fits_feed(feed: str = "feed", tag: str = "taxi_type") -> F.Column:
    cond = F.lit(False)
    for name, tags in FEED_TAGS.items():
        cond = cond | ((F.col(feed) == name) & F.col(tag).isin(*tags))
    return cond


def merge_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Merge separately read feeds (name -> rows with ``taxi_type``) into one
    frame with a ``feed`` column, matching columns by name whatever order each
    feed produces them in, and keeping only the tags each feed may carry.
    Works for streams as well (a union of streams is a stream)."""
    merged = None
    for name, frame in feeds.items():
        tagged = frame.withColumn("feed", F.lit(name)).where(F.col("taxi_type").isin(*FEED_TAGS[name]))
        merged = tagged if merged is None else merged.unionByName(tagged)
    return merged


def union_feeds(lines: DataFrame, feed_files: DataFrame,
                broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Lines of all feeds as one trip stream, keeping only tags their feed may
    carry: feed, file_name, line_no, taxi_type, dropoff_ts, dropoff_lon,
    dropoff_lat.

    The feed of a file comes from the directory listing. The listing has one
    row per file, far fewer than lines; it is broadcast when its checked size
    allows, so the lines are never shuffled, and joined by key otherwise.
    """
    listing = broadcast_if_small(feed_files.select("file_name", "feed"), broadcast_limit)
    points = dropoff_points(lines)
    return (points.join(listing, "file_name", "inner")
            .where(tag_fits_feed())
            .select("feed", *LINE_KEY, "taxi_type", "dropoff_ts", "dropoff_lon", "dropoff_lat"))
