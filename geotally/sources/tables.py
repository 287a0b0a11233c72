"""Readers for the tables the library works on, each stored as Parquet.

``tables_dir`` is a folder holding ``<name>.parquet`` for each table:

* ``trips``      - typed trip archive (canonical layout of both taxi types);
* ``trip_lines`` - raw landing-file lines: ``file_name, line_no, line``;
* ``feed_files`` - landing-directory listing: ``file_name, feed, arrived_at``;
* ``zones``      - geofence polygons: ``zone, label, ring``.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Use every core for line parsing on a narrow input.

    Parsing a raw line (split, validate and convert up to 22 fields) costs far
    more than reading it. A lines table stored as a few large row groups scans
    as a few tasks; when it has fewer partitions than the cluster's default
    parallelism, lines are hash-partitioned by their unique key first. A large
    input already scans in parallel and is left alone - no shuffle is added.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target, "file_name", "line_no")
    return lines


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def read_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_lines(read_table(spark, tables_dir, "trip_lines"))


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")
