"""Point-in-zone join: hand-built shapes with boundaries, holes and parts."""

from geoincidents.operators import nearest_edges
from geoincidents.operators.spatial_join import build_zone_index, join_points
from geoincidents.plans import spatial

from conftest import duck, rows_of


def _ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _zones(spark):
    rows = [
        ("00601", [_ring((0, 0), (0, 4), (4, 4), (4, 0)), _ring((1, 1), (3, 1), (3, 3), (1, 3))]),  # square with hole
        ("00602", [_ring((1, 1), (1, 3), (3, 3), (3, 1))]),  # fills the hole exactly
        ("00603", [_ring((4, 0), (4, 4), (8, 4))]),  # triangle sharing the square's right side
        ("00604", [_ring((10, 0), (10, 2), (11, 2), (11, 0)), _ring((12, 0), (12, 2), (13, 2), (13, 0))]),
        ("00605", None),
        ("00606", [list(reversed(_ring((20, 0), (20, 4), (22, 4), (22, 2), (24, 2), (24, 0))))]),  # concave, anticlockwise
    ]
    return spark.createDataFrame(rows, "ZCTA5CE10 string, geometry array<array<struct<x:double,y:double>>>")


POINTS = [
    ("vertex", 0.0, 0.0), ("edge", 0.0, 2.0), ("inside", 0.5, 0.5), ("hole", 2.0, 2.0),
    ("hole_edge", 1.0, 2.0), ("shared_side", 4.0, 2.0), ("corner_shared", 4.0, 4.0),
    ("triangle", 5.0, 1.0), ("gap", 11.5, 1.0), ("part2", 12.5, 1.0), ("outside", 30.0, 30.0),
    ("concave_notch", 23.0, 3.0), ("concave_in", 23.0, 1.0), ("ray_through_vertex", 2.0, 4.0),
    ("nan", float("nan"), 1.0), ("inf", float("inf"), 1.0), ("null", None, 1.0),
]

EXPECTED = {
    ("vertex", "00601"), ("edge", "00601"), ("inside", "00601"), ("hole", "00602"),
    ("hole_edge", "00601"), ("hole_edge", "00602"), ("shared_side", "00601"), ("shared_side", "00603"),
    ("corner_shared", "00601"), ("corner_shared", "00603"), ("triangle", "00603"),
    ("part2", "00604"), ("concave_in", "00606"), ("ray_through_vertex", "00601"),
}


def _pairs(spark, **opts):
    pts = spark.createDataFrame(POINTS, "name string, x double, y double")
    index = build_zone_index(_zones(spark), **opts)
    return {(r["name"], r["ZIPCode"]) for r in join_points(pts, index).collect()}


def test_hand_built_shapes(spark):
    assert _pairs(spark) == EXPECTED


def test_result_independent_of_cell_size_and_broadcast(spark):
    for cell in (0.25, 0.7, 3.0, 50.0):
        assert _pairs(spark, cell_size=cell) == EXPECTED
    assert _pairs(spark, cell_size=0.5, broadcast_limit=0) == EXPECTED


def test_no_nested_loop_or_python_in_plan(spark):
    pts = spark.createDataFrame(POINTS, "name string, x double, y double")
    plan = join_points(pts, build_zone_index(_zones(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_matches_brute_force_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        got = rows_of(spatial.point_in_zone_pairs(spark, data_dir))
        want = sorted((tuple(r) for r in duck(data_dir).execute(spatial.POINT_IN_ZONE_PAIRS_SQL).fetchall()),
                      key=repr)
        assert got == want


def test_nearest_zone_in_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest_edges, "POINTS", 2)
    expected = {"far": ("00606", 740 ** 0.5), "gap": ("00604", 0.5), "tie": ("00601", 1.0), "below": ("00601", 5.0),
                "right": ("00606", 6.0), "again": ("00601", 5.0)}
    at = {"far": (30.0, 30.0), "gap": (11.5, 1.0), "tie": (4.0, 5.0), "below": (-3.0, -4.0), "right": (30.0, 1.0), "again": (-3.0, -4.0)}
    points = spark.createDataFrame([(name, *place) for name, place in at.items()], "name string, x double, y double")
    found = nearest_edges.nearest_zone(points, _zones(spark)).collect()
    assert len(found) == len(at)
    for row in found:
        zone, distance = expected[row["name"]]
        assert row["ZIPCode"] == zone and abs(row["distance"] - distance) < 1e-9
