"""The landing directory: raw trip CSV files dropped in atomically, one per minute.

Two ways in:

* ``read_landing_lines`` gives every line with its file (``file_name,
  line_no, line``). Spark's splittable line reader spreads large files over
  many tasks. Exact 1-based line numbers come from ``number_lines``, which
  counts the lines of each file block and adds up those of earlier blocks; a
  stream numbers the lines of each micro-batch. Parsing then uses the same
  expressions as the batch path (``geotally.operators.layouts``), so a stream
  and a backfill agree.
* ``read_positional_csv`` is Spark's own CSV reader with a fixed positional
  schema (no header, no inference, ``PERMISSIVE``); it is the lightest way to
  read the first fields of ragged lines when line identity is not needed.

Both work as a batch read or as a stream (``stream=True``). As a stream, the
file source records every file it has taken in the checkpoint, so a file is
read once across restarts; ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators.sizes import broadcast_if_small
from geotally.session import scratch_root

# The first twelve fields of a raw line as the counting jobs read them. Both
# layouts share positions 0-7; 8-9 are the green drop-off point and 10-11 the
# yellow one.
PREFIX_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("dropoff_ts", T.TimestampType()),
    T.StructField("unused_feature1", T.StringType()),
    T.StructField("unused_feature2", T.StringType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("dropoff_lon_green", T.DoubleType()),
    T.StructField("dropoff_lat_green", T.DoubleType()),
    T.StructField("dropoff_lon_yellow", T.DoubleType()),
    T.StructField("dropoff_lat_yellow", T.DoubleType()),
])


def _relative_name(file_path: F.Column, root: str) -> F.Column:
    """Path of a file relative to the landing root, e.g. ``mixed/SPOOL/x.csv``."""
    marker = "/" + root.strip("/").split("://")[-1].lstrip("/") + "/"
    return F.substring_index(file_path, marker, -1)


def read_landing_lines(spark: SparkSession, root: str, stream: bool = False,
                       max_files_per_trigger: int | None = None,
                       path_glob: str | None = "*.csv", numbered: bool = True) -> DataFrame:
    """Lines of every file under ``root``: ``file_name, line_no, line``.

    Blank lines are kept (validation counts them); a trailing line break does
    not make an extra line. With ``numbered=False`` ``line_no`` is null; jobs
    that only count lines use that. A numbered stream has ``block``, the place
    of the line's file block, instead: its micro-batches go through
    ``number_lines``.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", True)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not numbered:
        return reader.load(root).select(
            _relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
            F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    blocks = reader.option("lineSep", "\n").load(root).select(
        _relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    return blocks if stream else number_lines(blocks)


def number_lines(blocks: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` for lines read from file blocks, in the order they were read.

    Lines of one block follow each other within a task. The first place and the number of lines
    of each block are counted, and a running sum over a file's blocks turns places into line
    numbers. Only the table of blocks is joined; it is kept and measured, so that a small one goes
    to every executor and the lines stay where they were read.
    """
    scratch_root(blocks.sparkSession)
    placed = blocks.withColumn("place", F.monotonically_increasing_id())
    counted = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counted.select("file_name", "block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift")).checkpoint()
    return placed.join(broadcast_if_small(shifts), ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def landing_arrivals(spark: SparkSession, root: str, path_glob: str = "*.csv") -> DataFrame:
    """New files of the landing directory as a stream of ``feed, file_name, arrived_at``.

    The feed is the first folder below ``root``. The files are listed, not read.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
             .option("pathGlobFilter", path_glob).load(root))
    name = _relative_name(F.col("path"), root)
    return files.select(F.substring_index(name, "/", 1).alias("feed"), name.alias("file_name"), F.col("modificationTime").alias("arrived_at"))


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType = PREFIX_SCHEMA,
                        stream: bool = False, max_files_per_trigger: int | None = None,
                        timestamp_format: str | None = None) -> DataFrame:
    """Spark's CSV reader with a fixed positional schema: fields past a line's
    end are null, extra fields are ignored, unparseable values become null."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.schema(schema).option("sep", ",").option("header", False)
              .option("mode", "PERMISSIVE").option("timeZone", "UTC")
              .option("recursiveFileLookup", True))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(path)
