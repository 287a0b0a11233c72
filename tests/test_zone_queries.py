"""Queries about the zones against reference SQL, and overlaps against hand-made rings and sampled points."""

import random

import pytest

from compare import _norm, duckdb_rows, spark_rows
from geotally.operators.geofence import join_zones
from geotally.operators.overlaps import zone_overlaps
ZONES = "zone string, label string, ring array<struct<lon: double, lat: double>>"


def assert_close(df, tables_dir, sql, tolerance=1e-3):
    """Equal rows, in any order, but for the last column, which may differ a little."""
    columns, rows = spark_rows(df)
    expected_columns, expected = duckdb_rows(tables_dir, sql)
    assert columns == expected_columns and len(rows) == len(expected) > 0
    order = lambda r: str([_norm(v) for v in r[:-1]])
    for own, other in zip(sorted(rows, key=order), sorted(expected, key=order)):
        assert order(own) == order(other)
        assert own[-1] == pytest.approx(other[-1], abs=tolerance)


def ring(*corners):
    return [{"lon": None if x is None else float(x), "lat": None if y is None else float(y)} for x, y in corners]


def box(x, y, width, height):
    return ring((x, y), (x + width, y), (x + width, y + height), (x, y + height))


def test_relations_of_hand_made_zones(spark):
    rings = {
        "a_big": box(0, 0, 4, 4), "b_inner": box(1, 1, 1, 1), "c_same": box(0, 0, 4, 4)[::-1], "d_right": box(4, 0, 2, 4),
        "e_corner": box(6, 4, 1, 1), "f_across": box(3, 3, 2, 0.5), "g_far": box(20, 20, 1, 1), "h_line": ring((0, 0), (1, 1)),
        "i_strip": ring((21, 20), (22, 20), (22, None), (21, 20.5)), "j_empty": [], "k_bow": ring((10, 0), (12, 2), (12, 0), (10, 2)),
        "l_notch": ring((10.9, 0), (11.1, 0), (11, 0.5)),  # touches nothing of the bow, whose sides cross at (11, 1)
    }
    zones = spark.createDataFrame([(z, None, r) for z, r in rings.items()], ZONES)
    found = {(r.zone_a, r.zone_b): r.relation for r in zone_overlaps(zones, cell=1.0).collect()}
    assert found == {
        ("a_big", "b_inner"): "nested", ("a_big", "c_same"): "nested", ("b_inner", "c_same"): "nested", ("a_big", "d_right"): "touching",
        ("c_same", "d_right"): "touching", ("d_right", "e_corner"): "touching", ("a_big", "f_across"): "overlapping",
        ("c_same", "f_across"): "overlapping", ("d_right", "f_across"): "overlapping", ("g_far", "i_strip"): "overlapping"}
    turned = spark.createDataFrame([(z, None, (r[2:] + r[:2])[::-1]) for z, r in rings.items()], ZONES)
    assert {(r.zone_a, r.zone_b): r.relation for r in zone_overlaps(turned, cell=0.3, most_cells=9).collect()} == found


def test_shared_points_mean_shared_ground(spark):
    """Random triangles on a coarse lattice, so that many touch or share sides."""
    draw = random.Random(5)
    rings = {f"t{i:02}": ring(*[(draw.randint(0, 6), draw.randint(0, 6)) for _ in range(3)]) for i in range(24)}
    zones = spark.createDataFrame([(z, None, r) for z, r in rings.items()], ZONES)
    step = [i / 7 + 0.013 for i in range(42)]
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate((x, y) for x in step for y in step)], "p int, dropoff_lon double, dropoff_lat double")
    held = {}
    for row in join_zones(points, zones).select("p", "zone").collect():
        held.setdefault(row.zone, set()).add(row.p)
    relations = {(r.zone_a, r.zone_b): r.relation for r in zone_overlaps(zones, cell=2.0).collect()}
    for a in held:
        for b in held:
            if a < b and held[a] & held[b]:
                assert relations[a, b] == ("overlapping" if held[a] - held[b] and held[b] - held[a] else relations[a, b])
            if a < b and relations.get((a, b)) == "nested":
                assert not (held[a] - held[b] and held[b] - held[a])
