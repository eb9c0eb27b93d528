"""Small tables with results worked out by hand."""

import pytest

from ridegap.operators import coverage as C
from ridegap.operators import gaps as G
from ridegap.operators import layers as L
from ridegap.operators import shapes as S

CENTROIDS = [(1, 10.0, 20.0), (2, 30.0, 40.0), (3, 50.0, 60.0)]


@pytest.fixture()
def centroids(spark):
    return spark.createDataFrame(CENTROIDS, "location_id long, cx double, cy double")


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "Y")], "location_id long, zone string, borough string")


@pytest.fixture()
def stations(spark, zones):
    hits = spark.createDataFrame([("f", "s1", 2), ("f", "s2", 2), ("g", "s1", 2), ("f", "s1", 2)], "feed string, stop_id string, location_id long")
    return C.station_coverage(zones, hits)


def test_station_coverage_keeps_zones_without_stations(stations):
    got = {(r.location_id, r.has_subway, r.station_count) for r in stations.collect()}
    assert got == {(1, False, 0), (2, True, 3), (3, False, 0)}


def test_station_markers(zones, stations, centroids):
    (row,) = L.station_markers(zones, stations, centroids).collect()
    assert (row.location_id, row.station_count, row.cx, row.cy, row.marker_size) == (2, 3, 30.0, 40.0, 65)


def test_zone_map_layer_status(spark, zones, stations, centroids):
    demand = spark.createDataFrame([(1, 7), (9, 5)], "do_location_id long, trip_count long")
    buses = spark.createDataFrame([(1, 2), (2, 1)], "location_id long, bus_route_count long")
    layer = L.zone_map_layer(zones, demand, buses, stations, centroids, hub_id=3)
    got = {(r.location_id, r.trip_count, r.transit_status, r.is_hub) for r in layer.collect()}
    assert got == {(1, 7, "bus_only", False), (2, 0, "both", False), (3, 0, "desert", True)}


def test_route_sketches_follow_zone_order(spark, centroids):
    rows = [("f", "R", 3), ("f", "R", 1), ("f", "R", 3), ("f", "single", 2), ("f", "unmapped", 9)]
    (row,) = L.route_sketches(spark.createDataFrame(rows, "feed string, route_id string, location_id long"), centroids).collect()
    assert (row.route_id, row.zone_count, [tuple(p) for p in row.points]) == ("R", 2, [(10.0, 20.0), (50.0, 60.0)])


def test_borough_bus_pivot_and_summary(spark):
    rows = [("A", "X", 5, 10.0, True), ("B", "X", 3, 20.0, False), (None, "X", 1, 40.0, False), ("C", "Y", 2, 30.0, True), ("D", None, 9, 1.0, True)]
    gaps = spark.createDataFrame(rows, "zone string, borough string, trip_count long, avg_fare double, has_bus_route boolean")
    assert {tuple(r) for r in G.borough_bus_pivot(gaps).collect()} == {("X", 5, 4), ("Y", 2, 0)}
    got = [tuple(r) for r in G.coverage_summary_bus(gaps).collect()]
    assert got == [("covered", 3, 3, 16, pytest.approx(41 / 3)), ("uncovered", 1, 2, 4, 30.0)]


def test_shape_segments_and_lines_follow_the_sequence(spark):
    points = spark.createDataFrame(
        [("f", "S", 10, 3.0, 4.0), ("f", "S", 2, 0.0, 0.0), ("f", "S", 11, 3.0, 10.0), ("f", "dot", 1, 1.0, 1.0)],
        "feed string, shape_id string, seq int, x double, y double",
    )
    segments = sorted(tuple(r)[2:] for r in S.shape_segments(points).collect())
    assert segments == [(1, 0.0, 0.0, 3.0, 4.0), (2, 3.0, 4.0, 3.0, 10.0)]
    (line,) = S.shape_lines(points).collect()
    assert tuple(line) == ("f", "S", 3, 11.0, 0.0, 0.0, 3.0, 10.0)


def test_subway_stations_are_parent_stations(spark):
    stops = spark.createDataFrame(
        [("f", "a", "A", "1", "-74.0", "40.7"), ("f", "b", "B", "0", "-74.0", "40.7"), ("f", "c", "C", None, "-74.0", "40.7"), ("f", "d", "D", "01", "-74.0", "40.7")],
        "feed string, stop_id string, stop_name string, location_type string, stop_lon string, stop_lat string",
    )
    (row,) = C.subway_stations(stops).collect()
    assert (row.stop_id, row.lon, row.lat) == ("a", -74.0, 40.7)
    assert row.x == pytest.approx(984250.0)
