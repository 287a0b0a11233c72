"""Raw trip lines -> typed rows.

A raw line is a tagged union chosen by field 0: ``yellow`` lines carry 20
fields and ``green`` lines 22, with the same facts at different positions.
These operators take a DataFrame of lines (``file_name, line_no, line``) -
a batch table or a stream - and return typed columns, using only Spark SQL
expressions (one scan, no Python in the plan).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.fields import field_text, is_blank, parse_as, split_fields

YELLOW, GREEN = "yellow", "green"
KNOWN_TYPES = (YELLOW, GREEN)
FIELD_COUNTS = {YELLOW: 20, GREEN: 22}

# Positional schema of the counting jobs: (column, zero-based field, type).
PREFIX_FIELDS = [
    ("tag", 0, "string"),
    ("vendor_id", 1, "string"),
    ("pickup_ts", 2, "timestamp"),
    ("dropoff_ts", 3, "timestamp"),
    ("unused_feature1", 4, "string"),
    ("unused_feature2", 5, "string"),
    ("pickup_lon", 6, "double"),
    ("pickup_lat", 7, "double"),
    ("dropoff_lon_green", 8, "double"),
    ("dropoff_lat_green", 9, "double"),
    ("dropoff_lon_yellow", 10, "double"),
    ("dropoff_lat_yellow", 11, "double"),
]

# Canonical trip columns: (column, type, field in a yellow line, field in a green line).
# Yellow lines have no e-hail fee or trip type.
CANONICAL_LAYOUT = [
    ("taxi_type", "string", 0, 0),
    ("vendor_id", "string", 1, 1),
    ("pickup_ts", "timestamp", 2, 2),
    ("dropoff_ts", "timestamp", 3, 3),
    ("passenger_count", "int", 4, 10),
    ("trip_distance", "double", 5, 11),
    ("pickup_lon", "double", 6, 6),
    ("pickup_lat", "double", 7, 7),
    ("rate_code", "int", 8, 5),
    ("store_and_fwd", "string", 9, 4),
    ("dropoff_lon", "double", 10, 8),
    ("dropoff_lat", "double", 11, 9),
    ("payment_type", "int", 12, 20),
    ("fare_amount", "decimal(10,2)", 13, 12),
    ("extra", "decimal(10,2)", 14, 13),
    ("mta_tax", "decimal(10,2)", 15, 14),
    ("tip_amount", "decimal(10,2)", 16, 15),
    ("tolls_amount", "decimal(10,2)", 17, 16),
    ("ehail_fee", "decimal(10,2)", None, 17),
    ("improvement_surcharge", "decimal(10,2)", 18, 18),
    ("total_amount", "decimal(10,2)", 19, 19),
    ("trip_type", "int", None, 21),
]

CANONICAL_COLUMNS = [name for name, *_ in CANONICAL_LAYOUT]
DROPOFF_COLUMNS = ["taxi_type", "dropoff_ts", "dropoff_lon", "dropoff_lat"]
LINE_KEY = ["file_name", "line_no"]


def computed_once(df: DataFrame) -> DataFrame:
    """Fix the parsed columns of ``df`` so each is evaluated once per row.

    Catalyst pushes a later filter (``dropoff_ts IS NOT NULL``, a tag test)
    below the projection that parses a line, substituting the parse into the
    filter - the line would be split and converted again for every reference.
    Rows passed through a generator cannot be filtered below it, so later
    filters read the parsed values instead of recomputing them.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def tag_of(fields: Column) -> Column:
    """Field 0 as text: the taxi type tag exactly as written (quotes unwrapped)."""
    return field_text(fields, 0)


POINT_FIELDS = ("tag", "dropoff_ts", "dropoff_lon_green", "dropoff_lat_green",
                "dropoff_lon_yellow", "dropoff_lat_yellow")


def prefix_scan(lines: DataFrame, only: Sequence[str] | None = None, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """First twelve fields of every non-blank line, by the fixed positional
    schema; ``only`` limits parsing to the named columns, and ``keep`` names
    the columns of ``lines`` that stay beside them."""
    fields = split_fields("line")
    cols = [parse_as(field_text(F.col("_f"), pos), typ).alias(name) for name, pos, typ in PREFIX_FIELDS
            if only is None or name in only]
    return computed_once(lines.where(~is_blank("line"))
                         .select(*keep, fields.alias("_f"))
                         .select(*keep, *cols))


def _layout_value(fields: Column, tag: Column, typ: str, yellow_pos, green_pos) -> Column:
    raw = None
    for known, pos in ((YELLOW, yellow_pos), (GREEN, green_pos)):
        if pos is None:
            continue
        branch = field_text(fields, pos)
        raw = F.when(tag == known, branch) if raw is None else raw.when(tag == known, branch)
    return parse_as(raw, typ)


def canonical_columns(fields: Column, tag: Column, only: Sequence[str] = CANONICAL_COLUMNS) -> list[Column]:
    """Canonical trip columns of a split line; all but taxi_type are null
    unless the tag is exactly yellow or green. ``only`` limits parsing to
    taxi_type and the named columns."""
    out = [tag.alias("taxi_type")]
    for name, typ, ypos, gpos in CANONICAL_LAYOUT[1:]:
        if name in only:
            out.append(_layout_value(fields, tag, typ, ypos, gpos).alias(name))
    return out


def normalize_layouts(lines: DataFrame, only: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """One canonical trip row per non-blank line, keyed by file_name, line_no;
    ``only`` limits parsing to taxi_type and the named columns."""
    split = lines.where(~is_blank("line")).select(*LINE_KEY, split_fields("line").alias("_f"))
    split = split.withColumn("_tag", tag_of(F.col("_f")))
    return computed_once(split.select(*LINE_KEY, *canonical_columns(F.col("_f"), F.col("_tag"), only)))


def dropoff_points(lines: DataFrame) -> DataFrame:
    """Drop-off time and point of each yellow or green line, from the fields its
    layout uses (10-11 for yellow, 8-9 for green)."""
    return (normalize_layouts(lines, only=DROPOFF_COLUMNS)
            .where(F.col("taxi_type").isin(*KNOWN_TYPES))
            .select(*LINE_KEY, *DROPOFF_COLUMNS))


def prefix_dropoff_points(scanned: DataFrame) -> DataFrame:
    """From ``prefix_scan`` rows: tag, drop-off time and the layout's drop-off
    point (null point for other tags)."""
    tag = F.col("tag")
    lon = F.when(tag == YELLOW, F.col("dropoff_lon_yellow")).when(tag == GREEN, F.col("dropoff_lon_green"))
    lat = F.when(tag == YELLOW, F.col("dropoff_lat_yellow")).when(tag == GREEN, F.col("dropoff_lat_green"))
    return scanned.select(*LINE_KEY, tag.alias("taxi_type"), "dropoff_ts",
                          lon.alias("dropoff_lon"), lat.alias("dropoff_lat"))
