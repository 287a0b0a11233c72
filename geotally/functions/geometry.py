"""Point-in-polygon tests as native Spark expressions (even-odd ray casting).

A point (x, y) is inside a ring when a ray from it towards +x crosses an odd
number of the ring's edges (each vertex to the next, the last back to the
first). Edge (x1, y1)-(x2, y2) is crossed when

    min(y1, y2) < y <= max(y1, y2)  and  x <= max(x1, x2)  and
    (x1 == x2  or  x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1)

evaluated in doubles in exactly that order, so boundary points are decided the
same way everywhere: for an axis-aligned box the top and right sides are inside
and the bottom and left sides outside. Null point coordinates are outside,
edges with a null end are skipped, and rings of fewer than three vertices
contain nothing. Horizontal edges can never be crossed and are dropped up
front, which also keeps the division away from a zero divisor.

Two forms of the same test:

* ``ring_contains(x, y, vertices)`` unrolls a small literal ring into one
  expression (used for a handful of named zones);
* ``edges_contain(x, y, edges)`` evaluates an ``array<struct<x1,y1,x2,y2>>``
  column built by ``ring_edges`` (used when zones arrive as a table).
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("x1", T.DoubleType()), T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()), T.StructField("y2", T.DoubleType()),
]))

# Widening applied to the west side of a closed ring's bounding box. Points
# further west than this can only see crossings in pairs, so they are outside;
# the margin absorbs rounding of the crossing abscissa.
WEST_MARGIN = 1e-9

Vertex = tuple[float | None, float | None]
Edge = tuple[float, float, float, float]


def edge_crosses(x: Column, y: Column, x1, y1, x2, y2) -> Column:
    """True when the rightward ray from (x, y) crosses the edge."""
    x1, y1, x2, y2 = (c if isinstance(c, Column) else F.lit(float(c)) for c in (x1, y1, x2, y2))
    crossing_x = F.try_divide((y - y1) * (x2 - x1), y2 - y1) + x1
    return ((y > F.least(y1, y2)) & (y <= F.greatest(y1, y2)) & (x <= F.greatest(x1, x2))
            & ((x1 == x2) | (x <= crossing_x)))


def literal_edges(vertices: Sequence[Vertex]) -> list[Edge]:
    """Edges of a ring given as (lon, lat) pairs that can ever be crossed."""
    n = len(vertices)
    if n < 3:
        return []
    edges = []
    for i in range(n):
        (x1, y1), (x2, y2) = vertices[i], vertices[(i + 1) % n]
        if None in (x1, y1, x2, y2) or y1 == y2:
            continue
        edges.append((float(x1), float(y1), float(x2), float(y2)))
    return edges


def is_closed(vertices: Sequence[Vertex]) -> bool:
    return len(vertices) >= 3 and all(v is not None and None not in v for v in vertices)


def ring_contains(x: Column, y: Column, vertices: Sequence[Vertex]) -> Column:
    """Never-null boolean: is (x, y) inside the literal ring?"""
    edges = literal_edges(vertices)
    if not edges:
        return F.lit(False)
    crossings = reduce(add, [F.when(edge_crosses(x, y, *e), 1).otherwise(0) for e in edges])
    # Exact pre-test: a crossing needs y inside some edge's y-range and x not
    # east of it; for a closed ring a point west of every edge is outside too.
    box = ((y > min(min(e[1], e[3]) for e in edges)) & (y <= max(max(e[1], e[3]) for e in edges))
           & (x <= max(max(e[0], e[2]) for e in edges)))
    if is_closed(vertices):
        box = box & (x >= min(min(e[0], e[2]) for e in edges) - WEST_MARGIN)
    inside = x.isNotNull() & y.isNotNull() & box & (crossings % 2 == 1)
    return F.coalesce(inside, F.lit(False))


def ring_segments(ring: Column) -> Column:
    """Edges of a ring column ``array<struct<lon,lat>>`` that have both ends; none for under three vertices."""
    n = F.size(ring)

    def edge(i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, (i + 1) % n)
        return F.struct(a["lon"].cast("double").alias("x1"), a["lat"].cast("double").alias("y1"),
                        b["lon"].cast("double").alias("x2"), b["lat"].cast("double").alias("y2"))

    all_edges = F.transform(F.sequence(F.lit(0), n - 1), edge)
    usable = F.filter(all_edges, lambda e: e["x1"].isNotNull() & e["y1"].isNotNull()
                      & e["x2"].isNotNull() & e["y2"].isNotNull())
    return F.when(n >= 3, usable).otherwise(F.array().cast(EDGE_TYPE))


def ring_edges(ring: Column) -> Column:
    """Crossable edges of a ring column: those that aren't horizontal."""
    return F.filter(ring_segments(ring), lambda e: e["y1"] != e["y2"])


def ring_is_closed(ring: Column) -> Column:
    """Three or more vertices, none with a null coordinate."""
    return (F.size(ring) >= 3) & F.forall(ring, lambda v: v["lon"].isNotNull() & v["lat"].isNotNull())


def edges_contain(x: Column, y: Column, edges: Column) -> Column:
    """Never-null boolean: is (x, y) inside the ring whose edges are given?"""
    crossed = F.size(F.filter(edges, lambda e: edge_crosses(x, y, e["x1"], e["y1"], e["x2"], e["y2"])))
    return F.coalesce(x.isNotNull() & y.isNotNull() & (crossed % 2 == 1), F.lit(False))


def edges_extent(edges: Column) -> dict[str, Column]:
    """Bounding box of an edge array: min_x, max_x, min_y, max_y."""
    def over(fn, pick):
        return F.array_min(F.transform(edges, pick)) if fn == "min" else F.array_max(F.transform(edges, pick))
    return {
        "min_x": over("min", lambda e: F.least(e["x1"], e["x2"])),
        "max_x": over("max", lambda e: F.greatest(e["x1"], e["x2"])),
        "min_y": over("min", lambda e: F.least(e["y1"], e["y2"])),
        "max_y": over("max", lambda e: F.greatest(e["y1"], e["y2"])),
    }


def vertices_of(ring: Iterable) -> list[Vertex]:
    """(lon, lat) pairs from a collected ring value (rows or dicts)."""
    out = []
    for v in ring or []:
        if v is None:
            out.append((None, None))
        elif isinstance(v, dict):
            out.append((v.get("lon"), v.get("lat")))
        else:
            out.append((v["lon"], v["lat"]))
    return out
