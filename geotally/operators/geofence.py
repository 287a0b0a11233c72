"""Geofencing: which polygon zones contain a trip's drop-off point.

Two strategies, one rule (``geotally.functions.geometry``):

* **Named zones -> flag columns.** For a few zones known by name (the office
  buildings watched for surges) the rings are read from the zone table and
  compiled into literal expressions: one boolean column per zone, a pure
  projection with no join and no shuffle, streaming-safe.

* **Zone table -> join.** For all zones of a table, each zone is indexed on a
  grid of ``cell`` degrees: a zone emits one index row per grid cell its
  bounding box touches, a point looks up its own cell, and the ray-casting
  test runs only on the candidates. The index is broadcast when its measured bytes
  are under the limit, so the large side is never shuffled and a hot drop-off
  spot costs nothing extra; above the limit it becomes a shuffled equi-join
  whose skewed partitions AQE splits.

  The bounding-box pre-test is exact: a crossing needs the point's y inside an
  edge's y-range and x not east of the edge, and for a closed ring a point
  west of every edge sees crossings in pairs. Rings with a null vertex are not
  closed (their broken edges are skipped), so they - and rings too wide for a
  reasonable number of cells - are indexed by latitude band only, with no
  western bound. Both kinds share one broadcast hash join. Few latitude
  bands hold many points, so a shuffled join deals the points of a band to
  ``SALTS`` keys and repeats the band's zones for each.
"""

from __future__ import annotations

import json
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import (EDGE_TYPE, WEST_MARGIN, Vertex, edges_contain, edges_extent,
                                         literal_edges,
                                         ring_contains, ring_edges, ring_is_closed, vertices_of)
from geotally.operators.sizes import BROADCAST_BYTES, table_bytes

# The two office buildings whose arrivals are counted and watched for surges.
OFFICE_ZONES = ("meridian_tower", "quayside_center")

DEFAULT_CELL = 0.01            # degrees; city zones touch one to four cells
MAX_CELLS_PER_ZONE = 4096      # wider zones are indexed by latitude band
COMPILED_VERTICES = 1_000      # longer rings are tested as an array instead of an expression per edge
BAND = -(2 ** 62)              # x-cell key shared by all band-indexed zones
SALTS = 64                     # parts of the points near such zones when both sides are shuffled


class NamedZone:
    """A zone read from the zone table: name, display label and ring."""

    def __init__(self, zone: str, label: str | None, vertices: Sequence[Vertex]):
        self.zone, self.label, self.vertices = zone, label, list(vertices)

    @property
    def display(self) -> str:
        return self.label if self.label is not None else self.zone

    def contains(self, x: Column, y: Column) -> Column:
        if len(self.vertices) <= COMPILED_VERTICES:
            return ring_contains(x, y, self.vertices)
        edges = json.dumps([dict(zip(("x1", "y1", "x2", "y2"), e)) for e in literal_edges(self.vertices)])
        return edges_contain(x, y, F.from_json(F.lit(edges), EDGE_TYPE))


def named_zones(zones: DataFrame, names: Iterable[str] = OFFICE_ZONES) -> list[NamedZone]:
    """Fetch a few zones by name. Zone names are unique, so this reads at most
    ``len(names)`` rows."""
    names = list(names)
    rows = (zones.where(F.col("zone").isin(names))
            .select("zone", "label", "ring").collect())
    found = {row["zone"]: NamedZone(row["zone"], row["label"], vertices_of(row["ring"])) for row in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"zones not in the zone table: {missing}")
    return [found[n] for n in names]


def flag_name(zone: str) -> str:
    return f"in_{zone}"


def with_zone_flags(df: DataFrame, zones: Sequence[NamedZone], x: str = "dropoff_lon",
                    y: str = "dropoff_lat") -> DataFrame:
    """Add one never-null boolean column ``in_<zone>`` per named zone."""
    return df.withColumns({flag_name(z.zone): z.contains(F.col(x), F.col(y)) for z in zones})


def inside_any(zones: Sequence[NamedZone], x: str = "dropoff_lon", y: str = "dropoff_lat") -> Column:
    """True when the point lies in at least one of the named zones."""
    out = F.lit(False)
    for z in zones:
        out = out | z.contains(F.col(x), F.col(y))
    return out


def matched_zone_names(zones: Sequence[NamedZone], x: str = "dropoff_lon",
                       y: str = "dropoff_lat") -> Column:
    """Array of the names of the named zones containing the point."""
    hits = F.array(*[F.when(z.contains(F.col(x), F.col(y)), F.lit(z.zone)) for z in zones])
    return F.filter(hits, lambda name: name.isNotNull())


def zone_labels(zones: Sequence[NamedZone]) -> Column:
    """Map from zone name to display text (label, or the name when unlabeled)."""
    pairs = []
    for z in zones:
        pairs += [F.lit(z.zone), F.lit(z.display)]
    return F.create_map(*pairs)


# ---------------------------------------------------------------------------
# Zone table join


def zone_index(zones: DataFrame, cell: float = DEFAULT_CELL,
               max_cells: int = MAX_CELLS_PER_ZONE) -> DataFrame:
    """Grid index of a zone table: one row per (zone, cell_x, cell_y).

    Columns: zone, label, edges, min_x, max_x, min_y, max_y, west (null when
    the ring is not closed), cell_x (``BAND`` for band-indexed zones), cell_y.
    Zones that can contain nothing (fewer than three usable edges) are left out.
    """
    prepared = zones.select("zone", "label", ring_edges(F.col("ring")).alias("edges"),
                            ring_is_closed(F.col("ring")).alias("closed"))
    prepared = prepared.where(F.size("edges") > 0)
    extent = edges_extent(F.col("edges"))
    prepared = prepared.select("*", *[c.alias(k) for k, c in extent.items()])
    prepared = prepared.withColumn(
        "west", F.when(F.col("closed"), F.col("min_x") - F.lit(WEST_MARGIN)))
    cx0, cx1 = F.floor(F.col("west") / cell), F.floor(F.col("max_x") / cell)
    cy0, cy1 = F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell)
    n_cells = (cx1 - cx0 + 1) * (cy1 - cy0 + 1)
    on_grid = F.col("west").isNotNull() & (n_cells <= max_cells)
    x_cells = F.when(on_grid, F.sequence(cx0, cx1)).otherwise(F.array(F.lit(BAND).cast("bigint")))
    return (prepared
            .withColumn("cell_x", F.explode(x_cells))
            .withColumn("cell_y", F.explode(F.sequence(cy0, cy1)))
            .drop("closed"))


def join_zones(points: DataFrame, zones: DataFrame, x: str = "dropoff_lon", y: str = "dropoff_lat",
               keep: Sequence[str] = ("zone",), cell: float = DEFAULT_CELL,
               broadcast_limit: int = BROADCAST_BYTES, how: str = "inner",
               max_cells: int = MAX_CELLS_PER_ZONE) -> DataFrame:
    """Every (point row, zone containing it) pair: the point's columns plus ``keep``.

    A point inside two overlapping zones gives two rows; with ``how="inner"`` a
    point in no zone, or with a null coordinate, gives none. ``how="left"``
    also lets every point through at least once with null zone columns (a
    point may then show up both matched and unmatched); streams use it so that
    no filter inferred from the join slips below their watermark, and drop the
    null-zone rows after aggregating.
    """
    index = zone_index(zones, cell, max_cells).drop("min_x", *({"label"} - set(keep)))
    in_band = F.col("cell_x") == BAND
    stats = index.agg(table_bytes(index).alias("bytes"),
                      F.min(F.when(in_band, F.col("min_y"))).alias("south"),
                      F.max(F.when(in_band, F.col("max_y"))).alias("north"),
                      F.max(F.when(in_band, F.col("max_x"))).alias("east")).first()
    small, has_band = stats["bytes"] <= broadcast_limit, stats["south"] is not None
    salts = 1 if small else SALTS
    if has_band and not small:
        index = index.withColumn("cell_x", F.explode(F.when(in_band, F.sequence(F.lit(BAND), F.lit(BAND + salts - 1))).otherwise(F.array("cell_x"))))
    index = index.select(*[F.col(k).alias(f"_z_{k}") for k in keep if k != "zone"],
                         F.col("zone").alias("_z_zone"), F.col("edges").alias("_z_edges"),
                         F.col("min_y").alias("_z_min_y"), F.col("max_y").alias("_z_max_y"),
                         F.col("max_x").alias("_z_max_x"), F.col("west").alias("_z_west"),
                         F.col("cell_x").alias("_z_cx"), F.col("cell_y").alias("_z_cy"))
    if small:
        index = F.broadcast(index)

    # Null coordinates become NaN so the keys are never null (NaN matches no zone).
    nan = F.lit(float("nan"))
    keyed = points.withColumns({"_px": F.coalesce(F.col(x).cast("double"), nan),
                                "_py": F.coalesce(F.col(y).cast("double"), nan)})
    px, py = F.col("_px"), F.col("_py")
    own_cell = F.coalesce(F.floor(px / cell), F.lit(0).cast("bigint"))
    keyed = keyed.withColumn("_p_cy", F.coalesce(F.floor(py / cell), F.lit(0).cast("bigint")))
    if has_band:
        # Only points that a band-indexed zone may contain look it up as well.
        near_band = (py > stats["south"]) & (py <= stats["north"]) & (px <= stats["east"])
        both = F.array(own_cell, F.lit(BAND) + F.pmod(F.xxhash64(*points.columns), F.lit(salts)))
        keyed = keyed.withColumn("_p_cx", F.explode(F.when(near_band, both).otherwise(F.array(own_cell))))
    else:
        keyed = keyed.withColumn("_p_cx", own_cell)
    exact = ((F.col("_p_cx") == F.col("_z_cx")) & (F.col("_p_cy") == F.col("_z_cy"))
             & ~F.isnan(px) & ~F.isnan(py)
             & (py > F.col("_z_min_y")) & (py <= F.col("_z_max_y")) & (px <= F.col("_z_max_x"))
             & (F.col("_z_west").isNull() | (px >= F.col("_z_west")))
             & edges_contain(px, py, F.col("_z_edges")))
    joined = keyed.join(index, exact, how)
    out = joined.select(*points.columns, *[F.col(f"_z_{k}").alias(k) for k in keep])
    if how == "left" and has_band:
        # Points near a band-indexed zone are probed twice; keep one unmatched copy.
        out = joined.where(F.col("_z_zone").isNotNull() | (F.col("_p_cx") >= BAND + salts)) \
                    .select(*points.columns, *[F.col(f"_z_{k}").alias(k) for k in keep])
    return out


def with_zones_at(points: DataFrame, zones: DataFrame, name: str, x: str, y: str, cell: float = DEFAULT_CELL,
                  broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add the array ``name`` of all zones containing the point (``x``, ``y``), empty for none.

    Every row comes out exactly once. The index holds one row per cell with the cell's
    zones, so each lookup finds at most one row.
    """
    index = zone_index(zones, cell)
    facts = ("zone", "edges", "min_y", "max_y", "max_x", "west")
    cells = index.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct(*facts)).alias("held"))
    small = index.agg(table_bytes(index)).first()[0] <= broadcast_limit
    px, py = F.col(x).cast("double"), F.col(y).cast("double")

    def holds(z: Column) -> Column:
        return ((py > z["min_y"]) & (py <= z["max_y"]) & (px <= z["max_x"]) & (z["west"].isNull() | (px >= z["west"]))
                & edges_contain(px, py, z["edges"]))

    out, found = points, []
    for kind, rows in (("grid", cells.where(F.col("cell_x") != BAND)), ("band", cells.where(F.col("cell_x") == BAND))):
        keys = [F.col("cell_y").alias(f"_{kind}_y"), F.col("cell_x").alias(f"_{kind}_x")]
        rows = rows.select(*keys, F.col("held").alias(f"_{kind}"))
        same = F.floor(py / cell) == F.col(f"_{kind}_y")
        if kind == "grid":
            same &= F.floor(px / cell) == F.col("_grid_x")
        out = out.join(F.broadcast(rows) if small else rows, same, "left")
        inside = F.transform(F.filter(f"_{kind}", holds), lambda z: z["zone"])
        found.append(F.coalesce(inside, F.array().cast("array<string>")))
    return out.select(*points.columns, F.concat(*found).alias(name))


def zone_names(zones: DataFrame) -> Column:
    """All zone names as an array, for outputs that list every zone. They are read
    when the query runs, as one value."""
    return zones.agg(F.collect_list("zone")).scalar()


def zone_display(zones: DataFrame) -> DataFrame:
    """zone -> display text (label, or the name when the label is null)."""
    return zones.select("zone", F.coalesce(F.col("label"), F.col("zone")).alias("display"))
