"""Point-in-polygon rule: boundaries, degenerate rings, and literal vs table forms."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions.geometry import ring_contains
from geotally.operators.geofence import join_zones

SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
ZONE_SCHEMA = "zone string, label string, ring array<struct<lon:double,lat:double>>"
POINT_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()),
                             T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def _f(v):
    return None if v is None else float(v)


def _points(spark, points):
    return spark.createDataFrame([(i, _f(x), _f(y)) for i, (x, y) in enumerate(points)], POINT_SCHEMA)


def _flags(spark, ring, points):
    df = _points(spark, points)
    rows = df.select("id", ring_contains(F.col("x"), F.col("y"), ring).alias("inside")).collect()
    return {r["id"]: r["inside"] for r in rows}


def _zones(spark, rings):
    rows = [(name, None, [{"lon": _f(x), "lat": _f(y)} for x, y in ring]) for name, ring in rings.items()]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def _joined(spark, rings, points):
    df = _points(spark, points)
    out = join_zones(df, _zones(spark, rings), x="x", y="y")
    return sorted((r["id"], r["zone"]) for r in out.collect())


def test_square_boundaries(spark):
    inside = [(0.5, 0.5), (1, 0.5), (0.5, 1), (1, 1)]
    outside = [(0, 0.5), (0.5, 0), (0, 0), (1, 0), (0, 1)]
    got = _flags(spark, SQUARE, inside + outside)
    assert [got[i] for i in range(len(inside))] == [True] * 4
    assert [got[i] for i in range(len(inside), len(inside) + len(outside))] == [False] * 5


def test_null_point_is_outside(spark):
    got = _flags(spark, SQUARE, [(None, 0.5), (0.5, None), (None, None)])
    assert list(got.values()) == [False, False, False]


def test_degenerate_rings_contain_nothing(spark):
    assert set(_flags(spark, [(0.0, 0.0), (1.0, 1.0)], [(0.5, 0.5), (0.2, 0.8)]).values()) == {False}
    assert set(_flags(spark, [], [(0.5, 0.5)]).values()) == {False}


def test_concave_ring(spark):
    # A "U": the notch between the arms is outside.
    ring = [(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)]
    got = _flags(spark, ring, [(0.5, 2), (1.5, 2), (2.5, 2), (1.5, 0.5)])
    assert got == {0: True, 1: False, 2: True, 3: True}


def test_repeated_closing_vertex_changes_nothing(spark):
    points = [(0.5, 0.5), (1, 1), (0, 0), (1.5, 0.5)]
    assert _flags(spark, SQUARE, points) == _flags(spark, SQUARE + [SQUARE[0]], points)


def test_overlapping_zones_give_one_row_each(spark):
    rings = {"a": SQUARE, "b": [(0.5, 0.5), (2, 0.5), (2, 2), (0.5, 2)]}
    got = _joined(spark, rings, [(0.75, 0.75), (0.25, 0.25), (1.5, 1.5), (5, 5), (None, 1.0)])
    assert got == [(0, "a"), (0, "b"), (1, "a"), (2, "b")]


def test_ring_with_null_vertex_skips_broken_edges(spark):
    # The only usable edges are the bottom (horizontal, never crossed) and the
    # west side, so points west of it on its latitude range count as inside.
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, None), (0.0, 1.0)]
    points = [(-5.0, 0.5), (0.5, 0.5), (-5.0, 2.0)]
    assert _flags(spark, ring, points) == {0: True, 1: False, 2: False}
    assert _joined(spark, {"z": ring}, points) == [(0, "z")]


coords = st.floats(min_value=-1.0, max_value=2.0, allow_nan=False).map(lambda v: round(v * 8) / 8)


@settings(max_examples=15, deadline=None)
@given(points=st.lists(st.tuples(coords, coords), min_size=1, max_size=30),
       shift=st.integers(min_value=0, max_value=7))
def test_literal_and_table_forms_agree_and_rotation_is_irrelevant(spark, points, shift):
    ring = [(0, 0), (1, 0), (1, 1), (0.5, 0.5), (0, 1), (-0.5, 0.5), (0.25, 0.25), (0, 0.1)]
    rotated = ring[shift:] + ring[:shift]
    flags = _flags(spark, ring, points)
    literal = sorted(i for i, v in flags.items() if v)
    joined = [i for i, _ in _joined(spark, {"z": rotated}, points)]
    assert literal == joined
    assert _flags(spark, rotated, points) == flags


def _join_ids(spark, rings, points, **kw):
    out = join_zones(_points(spark, points), _zones(spark, rings), x="x", y="y", **kw)
    return sorted((r["id"], r["zone"]) for r in out.collect()), out


def test_fallback_paths_give_the_same_pairs(spark):
    rings = {"a": SQUARE, "b": [(0.5, 0.5), (2, 0.5), (2, 2), (0.5, 2)],
             "open": [(0.0, 0.0), (1.0, 0.0), (1.0, None), (0.0, 1.0)]}
    points = [(0.75, 0.75), (0.25, 0.25), (1.5, 1.5), (5, 5), (-3.0, 0.5), (1, 1), (0, 0), (None, 0.5)]
    expected, default = _join_ids(spark, rings, points)
    assert "BroadcastHashJoin" in default._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled, plan = _join_ids(spark, rings, points, broadcast_limit=0)
        physical = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in physical
    banded, _ = _join_ids(spark, rings, points, max_cells=1, cell=0.25)
    assert expected == shuffled == banded
    assert (0, "a") in expected and (4, "open") in expected


def test_long_named_rings_are_tested_whole(spark):
    import math
    from pyspark.sql import functions as F
    from geotally.operators.geofence import NamedZone
    n = 12_000
    ring = [(math.cos(2 * math.pi * i / n), math.sin(2 * math.pi * i / n)) for i in range(n)]
    points = spark.createDataFrame([(0.0, 0.1), (0.99, 0.01), (0.8, 0.8), (None, 0.0)], "x double, y double")
    inside = NamedZone("disc", None, ring).contains(F.col("x"), F.col("y"))
    assert [r[0] for r in points.select(inside).collect()] == [True, True, False, False]


def test_only_points_near_an_open_ring_are_looked_up_twice(spark):
    """A ring with a null vertex is found by latitude; points north or east of it are probed once."""
    square = [(0.0, 0.0), (0.0, 0.1), (0.1, 0.1), (0.1, 0.0), (0.0, 0.0)]
    broken = [(5.0, 5.0), (5.0, 5.1), (None, None), (5.1, 5.1), (5.1, 5.0), (5.0, 5.0)]
    points = _points(spark, [(0.05, 0.05), (0.05, 9.0), (9.0, 5.05), (5.05, 5.05)])
    zones = _zones(spark, {"square": square, "broken": broken})
    rows = join_zones(points, zones, x="x", y="y", how="left").collect()
    unmatched = [(r["x"], r["y"]) for r in rows if r["zone"] is None]
    assert len(unmatched) == len(set(unmatched)) and {(0.05, 9.0), (9.0, 5.05)} <= set(unmatched)
    assert (0.05, 0.05, "square") in {(r["x"], r["y"], r["zone"]) for r in rows}
