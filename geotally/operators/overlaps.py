"""Zones that overlap, contain or touch each other.

Spark finds the pairs of zones whose bounding boxes meet, by an equi-join on grid cells. Each pair
is then compared exactly, in rational numbers: horizontal lines through all corners and crossings
cut the plane into slabs in which no edges cross, so one line through the middle of a slab shows
which zones have ground there and whether they share it. Ground follows the same even-odd rule as
the test of single points; a ring with a missing vertex can thus hold an endless strip.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import ring_is_closed, ring_segments

CELL = 0.01
MOST_CELLS = 4096   # boxes over more cells are compared with all boxes that meet their latitudes
WIDE = -(2 ** 62)   # column of cells that such boxes share

Edge = tuple[Fraction, Fraction, Fraction, Fraction]


def side(edge: Edge, x: Fraction, y: Fraction) -> int:
    """On which side of the line through an edge a point lies: -1, 0 or 1."""
    x1, y1, x2, y2 = edge
    turn = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (turn > 0) - (turn < 0)


def meet(a: Edge, b: Edge) -> bool:
    """Whether two edges have a point in common."""
    for i in (0, 1):
        if max(min(a[i], a[i + 2]), min(b[i], b[i + 2])) > min(max(a[i], a[i + 2]), max(b[i], b[i + 2])):
            return False
    return side(a, *b[:2]) * side(a, *b[2:]) <= 0 and side(b, *a[:2]) * side(b, *a[2:]) <= 0


def crossing_height(a: Edge, b: Edge) -> Fraction | None:
    """The height at which two edges that meet cross, unless they are parallel."""
    across = (a[2] - a[0]) * (b[3] - b[1]) - (a[3] - a[1]) * (b[2] - b[0])
    if across == 0:
        return None
    along = ((b[0] - a[0]) * (b[3] - b[1]) - (b[1] - a[1]) * (b[2] - b[0])) / across
    return a[1] + along * (a[3] - a[1])


def shared_ground(a: list[Edge], b: list[Edge]) -> tuple[bool, bool, bool]:
    """Whether there is ground in both, only in the first, and only in the second."""
    edges = [e for e in a + b if e[1] != e[3]]
    heights = {y for e in edges for y in (e[1], e[3])}
    for i, e in enumerate(edges):
        heights.update(crossing_height(e, other) for other in edges[i + 1:] if meet(e, other))
    heights = sorted(heights - {None})
    found = set()
    for low, high in zip(heights, heights[1:]):
        middle = (low + high) / 2
        crossed = [sorted(x1 + (middle - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in ring if min(y1, y2) < middle < max(y1, y2))
                   for ring in (a, b)]
        inside = [False, False]
        ends = sorted({x for ring in crossed for x in ring}, reverse=True)
        for x in ends:  # from the east, where nothing is inside
            for i in (0, 1):
                inside[i] ^= crossed[i].count(x) % 2 == 1
            found.add(tuple(inside))
        if len(found - {(False, False)}) == 3:
            break
    return (True, True) in found, (True, False) in found, (False, True) in found


def zone_relation(a: list[tuple[float, ...]], b: list[tuple[float, ...]]) -> str | None:
    """``nested``, ``overlapping``, ``touching`` or nothing, for the edges of two rings."""
    a, b = ([tuple(map(Fraction, e)) for e in ring] for ring in (a, b))
    both, only_a, only_b = shared_ground(a, b)
    if both:
        return "overlapping" if only_a and only_b else "nested"
    return "touching" if any(meet(e, f) for e in a for f in b) else None


def related(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        edges = ([[(e["x1"], e["y1"], e["x2"], e["y2"]) for e in ring] for ring in batch[c]] for c in ("edges_a", "edges_b"))
        batch["relation"] = [zone_relation(a, b) for a, b in zip(*edges)]
        yield batch.loc[batch["relation"].notna(), ["zone_a", "zone_b", "relation"]]


def zone_overlaps(zones: DataFrame, cell: float = CELL, most_cells: int = MOST_CELLS) -> DataFrame:
    """``zone_a, zone_b, relation`` for all pairs of zones that share ground or touch.

    ``relation`` is ``nested`` if one has no ground outside the other, equal grounds included,
    ``overlapping`` if they share ground otherwise, and ``touching`` if only their edges meet.
    """
    edges = zones.select("zone", ring_segments(F.col("ring")).alias("edges"), ring_is_closed(F.col("ring")).alias("closed")).where(F.size("edges") > 0)
    box = edges.select("*", *[pick(one(f"edges.{k}1"), one(f"edges.{k}2")).alias(f"{name}_{k}") for k in "xy"
                              for name, pick, one in (("low", F.least, F.array_min), ("high", F.greatest, F.array_max))])
    box = box.withColumn("low_x", F.when(F.col("closed"), F.col("low_x")).otherwise(float("-inf")))  # open rings reach west
    (x0, x1), (y0, y1) = ((F.floor(F.col(f"low_{k}") / cell), F.floor(F.col(f"high_{k}") / cell)) for k in "xy")
    narrow = F.col("closed") & ((x1 - x0 + 1).cast("double") * (y1 - y0 + 1) <= most_cells)
    shared = F.array(F.lit(WIDE).cast("bigint"))
    columns = F.when(narrow, F.concat(F.sequence(x0, x1), shared)).otherwise(shared)
    placed = box.select("zone", "low_x", "high_x", "low_y", "high_y", (~narrow).alias("wide"), F.explode(columns).alias("cx"), F.sequence(y0, y1).alias("rows"))
    placed = placed.select("*", F.explode("rows").alias("cy")).drop("rows")
    a, b = placed.alias("a"), placed.alias("b")
    close = (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")) & (F.col("a.zone") < F.col("b.zone"))
    close &= (F.col("a.cx") != WIDE) | F.col("a.wide") | F.col("b.wide")
    for k in "xy":
        close &= (F.col(f"a.low_{k}") <= F.col(f"b.high_{k}")) & (F.col(f"b.low_{k}") <= F.col(f"a.high_{k}"))
    pairs = a.join(b, close).select(F.col("a.zone").alias("zone_a"), F.col("b.zone").alias("zone_b")).distinct()
    for end in "ab":
        pairs = pairs.join(edges.select(F.col("zone").alias(f"zone_{end}"), F.col("edges").alias(f"edges_{end}")), f"zone_{end}")
    return pairs.mapInPandas(related, "zone_a string, zone_b string, relation string")
