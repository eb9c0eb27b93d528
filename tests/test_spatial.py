import pytest
from pyspark.sql import functions as F

from ridegap.operators.spatial import build_zone_index, paths_touching_zones, points_in_zones, segments_touching_zones
from ridegap.operators.zones import zone_centroids
from ridegap.plans.model import Model
from ridegap.schemas import MULTIPOLYGON


def _zones(spark, rows):
    polys = [(zid, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in parts]) for zid, parts in rows]
    df = spark.createDataFrame(polys, f"location_id long, polygons {MULTIPOLYGON.simpleString()}")
    return df.withColumn("zone", F.lit("z")).withColumn("borough", F.lit("b"))


def _sq(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Zone 1: a square with a hole, plus a second (island) part. Zone 2: a concave "U".
ZONES = [
    (1, [[_sq(0, 0, 10, 10), _sq(4, 4, 6, 6)], [_sq(20, 0, 22, 2)]]),
    (2, [[[(30, 0), (40, 0), (40, 10), (37, 10), (37, 3), (33, 3), (33, 10), (30, 10), (30, 0)]]]),
]


@pytest.fixture()
def index(spark):
    return build_zone_index(_zones(spark, ZONES), cell=3.0, band=1.0)


def test_point_cases(spark, index):
    pts = [
        ("inside", 1.0, 1.0),
        ("edge", 10.0, 5.0),
        ("vertex", 0.0, 0.0),
        ("hole", 5.0, 5.0),
        ("hole_edge", 4.0, 5.0),
        ("island", 21.0, 1.0),
        ("notch", 35.0, 8.0),
        ("u_arm", 31.0, 8.0),
        ("outside", -5.0, -5.0),
    ]
    df = spark.createDataFrame(pts, "name string, x double, y double")
    got = {(r.name, r.location_id) for r in points_in_zones(df, index, ["name"]).collect()}
    assert got == {("inside", 1), ("island", 1), ("u_arm", 2)}


def test_segment_cases(spark, index):
    segs = [
        ("diagonal_crossing", -2.0, -1.0, 3.0, 4.0),
        ("corner_touch", -1.0, 1.0, 1.0, -1.0),
        ("along_edge", 0.0, 12.0, 0.0, 11.0),
        ("on_edge_line", 10.0, 2.0, 10.0, 3.0),
        ("wholly_inside", 1.0, 1.0, 2.0, 2.0),
        ("inside_hole", 4.5, 4.5, 5.5, 5.5),
        ("bbox_only", 35.0, 5.0, 36.0, 9.0),
        ("zero_length_inside", 21.0, 1.0, 21.0, 1.0),
        ("far", 100.0, 100.0, 101.0, 101.0),
    ]
    df = spark.createDataFrame(segs, "name string, x1 double, y1 double, x2 double, y2 double")
    got = {(r.name, r.location_id) for r in segments_touching_zones(df, index, ["name"]).collect()}
    assert got == {
        ("diagonal_crossing", 1),
        ("corner_touch", 1),
        ("on_edge_line", 1),
        ("wholly_inside", 1),
        ("zero_length_inside", 1),
    }


def test_centroid_square_with_hole(spark):
    zones = _zones(spark, [(7, [[_sq(0, 0, 4, 4), _sq(0.5, 0.5, 1.5, 1.5)[::-1]]])]).withColumn(
        "bbox", F.struct(F.lit(0.0).alias("xmin"), F.lit(0.0).alias("ymin"), F.lit(4.0).alias("xmax"), F.lit(4.0).alias("ymax"))
    )
    r = zone_centroids(zones).collect()[0]
    assert r.area_sqft == pytest.approx(15.0)
    assert r.cx == pytest.approx(31 / 15) and r.cy == pytest.approx(31 / 15)


# Brute-force reference for the grid joins over the real tables.
def _orient(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _onseg(p, a, b):
    return _orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _edges(poly):
    for ring in poly:
        for i in range(len(ring)):
            yield ring[i], ring[(i + 1) % len(ring)]


def _strictly_in(p, poly):
    c = 0
    for a, b in _edges(poly):
        if _onseg(p, a, b):
            return False
        if (a[1] > p[1]) != (b[1] > p[1]) and ((a[0] - p[0]) * (b[1] - a[1]) + (p[1] - a[1]) * (b[0] - a[0])) * (b[1] - a[1]) > 0:
            c += 1
    return c % 2 == 1


def _cross(a, b, c, d):
    d1, d2, d3, d4 = _orient(c, d, a), _orient(c, d, b), _orient(a, b, c), _orient(a, b, d)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return (d1 == 0 and _onseg(a, c, d)) or (d2 == 0 and _onseg(b, c, d)) or (d3 == 0 and _onseg(c, a, b)) or (d4 == 0 and _onseg(d, a, b))


def _touches(a, b, poly):
    return any(_cross(a, b, c, d) for c, d in _edges(poly)) or _strictly_in(a, poly)


def test_grid_joins_equal_brute_force(spark, sf01):
    m = Model(spark, sf01)
    zones = [(r.location_id, [[[(p.x, p.y) for p in ring] for ring in poly] for poly in r.polygons]) for r in m.zones.collect()]
    stations = m.stations.collect()
    exp = {(s.feed, s.stop_id, z) for s in stations for z, polys in zones if any(_strictly_in((s.x, s.y), p) for p in polys)}
    assert {(r.feed, r.stop_id, r.location_id) for r in m.station_hits.collect()} == exp
    owners = {(r.feed, r.shape_id): r.route_id for r in m.owners.collect()}
    segs = m.segments.collect()
    hub = [p for z, polys in zones if z == 132 for p in polys]
    routes = {
        (s.feed, owners[(s.feed, s.shape_id)])
        for s in segs
        if owners.get((s.feed, s.shape_id)) and any(_touches((s.x1, s.y1), (s.x2, s.y2), p) for p in hub)
    }
    assert {(r.feed, r.route_id) for r in m.hub_routes.collect()} == routes
    cover = set()
    for s in segs:
        key = (s.feed, owners.get((s.feed, s.shape_id)))
        if key not in routes:
            continue
        for z, polys in zones:
            if (*key, z) not in cover and any(_touches((s.x1, s.y1), (s.x2, s.y2), p) for p in polys):
                cover.add((*key, z))
    assert {(r.feed, r.route_id, r.location_id) for r in m.route_zones.collect()} == cover


def test_spatial_plans_have_no_nested_loop(spark, sf01):
    m = Model(spark, sf01)
    for df in (m.station_hits, m.route_zones):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


from hypothesis import given, settings
from hypothesis import strategies as st


def _rect(x, y, w, h):
    return _sq(x, y, x + w, y + h)


@settings(max_examples=12, deadline=None)
@given(
    cell=st.sampled_from([0.7, 1.0, 2.5, 7.0, 50.0]),
    band=st.sampled_from([0.3, 1.0, 4.0]),
    pts=st.lists(st.tuples(st.integers(-2, 14), st.integers(-2, 14)), min_size=1, max_size=25),
    segs=st.lists(st.tuples(st.integers(-2, 14), st.integers(-2, 14), st.integers(-2, 14), st.integers(-2, 14)), min_size=1, max_size=15),
)
def test_grid_joins_equal_brute_force_at_any_cell_size(spark, cell, band, pts, segs):
    layer = [
        (1, [[_rect(0, 0, 6, 6), _rect(2, 2, 2, 2)]]),
        (2, [[[(6, 0), (12, 0), (12, 6), (9, 3), (6, 6), (6, 0)]], [_rect(0, 8, 3, 3)]]),
        (3, [[_rect(4, 4, 6, 6)]]),
    ]
    index = build_zone_index(_zones(spark, layer), cell=cell, band=band)
    geo = {z: [[[(float(x), float(y)) for x, y in ring] for ring in poly] for poly in parts] for z, parts in layer}
    pdf = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    got = {(r.id, r.location_id) for r in points_in_zones(pdf, index, ["id"]).collect()}
    exp = {(i, z) for i, (x, y) in enumerate(pts) for z, polys in geo.items() if any(_strictly_in((x, y), p) for p in polys)}
    assert got == exp
    sdf = spark.createDataFrame(
        [(i, float(a), float(b), float(c), float(d)) for i, (a, b, c, d) in enumerate(segs)],
        "id int, x1 double, y1 double, x2 double, y2 double",
    )
    got = {(r.id, r.location_id) for r in segments_touching_zones(sdf, index, ["id"]).collect()}
    exp = {
        (i, z)
        for i, (a, b, c, d) in enumerate(segs)
        for z, polys in geo.items()
        if any(_touches((a, b), (c, d), p) for p in polys)
    }
    assert got == exp


def test_route_stop_coverage_equals_brute_force(spark, sf01):
    from ridegap.plans import transit as T

    m = Model(spark, sf01)
    zones = [(r.location_id, [[[(p.x, p.y) for p in ring] for ring in poly] for poly in r.polygons]) for r in m.zones.collect()]
    from ridegap.operators.coverage import stop_points

    stop_zone = {}
    for s in stop_points(m.gtfs("stops")).collect():
        inside = [z for z, polys in zones if any(_strictly_in((s.x, s.y), p) for p in polys)]
        if inside:
            stop_zone[(s.feed, s.stop_id)] = min(inside)
    hub = {(r.feed, r.route_id) for r in m.hub_routes.collect()}
    trip_route = {(r.feed, r.trip_id): r.route_id for r in m.gtfs("trips").collect()}
    stops_by = {}
    for r in m.gtfs("stop_times").select("feed", "trip_id", "stop_id").collect():
        route = trip_route.get((r.feed, r.trip_id))
        z = stop_zone.get((r.feed, r.stop_id))
        if route is not None and (r.feed, route) in hub and z is not None:
            stops_by.setdefault((r.feed, route, z), set()).add(r.stop_id)
    exp = {(k[0], k[1], k[2], len(v)) for k, v in stops_by.items()}
    got = {(r.feed, r.route_id, r.location_id, r.stop_count) for r in T.route_stop_coverage(spark, sf01).collect()}
    assert got == exp and got


def test_paths_meet_the_zones_that_their_segments_meet(spark, index):
    paths = {
        "inside": [(1, 1), (2, 2), (3, 1)],
        "leaves": [(1, 1), (2, 2), (25, 1), (31, 8)],
        "hole": [(4.5, 4.5), (5.5, 5.5), (5, 4.5)],
        "broken": [(-5, -5), (-4, -5), None, (31, 8), (31, 7)],
        "stray": [(21, 1), (1e9, -1e9)],
        "outside": [(-5, -5), (-4, -5)],
    }
    rows = [
        (name, i, *(map(float, a) if a else (None, None)), *map(float, b))
        for name, pts in paths.items()
        for i, (a, b) in enumerate(zip(pts, pts[1:]), 1)
        if b
    ]
    segs = spark.createDataFrame(rows, "name string, seg_no int, x1 double, y1 double, x2 double, y2 double")
    got = {tuple(r) for r in paths_touching_zones(segs, index, ["name"]).collect()}
    assert got == {("inside", 1), ("leaves", 1), ("leaves", 2), ("broken", 2), ("stray", 1)}
    each = segments_touching_zones(segs, index, ["name", "seg_no"]).select("name", "location_id").distinct()
    assert got == {tuple(r) for r in each.collect()}
