import pytest

from ridegap.operators import gaps as G
from ridegap.operators import layers as L
from ridegap.plans import gaps as P

GAP_COLS = (
    "do_location_id long, zone string, borough string, trip_count long, avg_fare double, "
    "has_bus_route boolean, bus_route_count long, has_subway boolean, station_count long, transit_status string"
)


def _gap(spark, rows):
    full = []
    for zid, zone, borough, trips, fare, bus, rail in rows:
        status = "both" if bus and rail else "bus_only" if bus else "subway_only" if rail else "desert"
        full.append((zid, zone, borough, trips, fare, bus > 0, bus, rail > 0, rail, status))
    return spark.createDataFrame(full, GAP_COLS)


ROWS = [
    (1, "A", "Q", 100, 10.0, 0, 0),
    (2, None, None, 90, 20.0, 0, 0),
    (3, "Outside of NYC", None, 80, 30.0, 0, 0),
    (4, "B", "Q", 80, 40.0, 0, 0),
    (5, "C", "K", 70, 50.0, 2, 0),
    (6, "D", "K", 60, 60.0, 0, 3),
    (7, "E", "M", 50, 70.0, 1, 1),
    (8, "F", "M", 40, 80.0, 0, 0),
]


def test_status_and_summary(spark):
    g = _gap(spark, ROWS)
    s = {r.transit_status: r for r in G.coverage_summary_status(g).collect()}
    assert s["desert"].zone_count == 4 and s["desert"].zone_rows == 5
    assert s["desert"].total_trips == 390
    assert s["desert"].avg_fare == pytest.approx((10 + 20 + 30 + 40 + 80) / 5)
    assert sum(r.total_trips for r in s.values()) == sum(r[3] for r in ROWS)
    b = {r.coverage: r for r in G.coverage_summary_bus(g).collect()}
    assert b["covered"].total_trips == 120 and b["uncovered"].zone_rows == 6


def test_borough_pivot_has_every_status_and_drops_null_boroughs(spark):
    got = {r.borough: r.asDict() for r in G.borough_status_pivot(_gap(spark, ROWS)).collect()}
    assert set(got) == {"Q", "K", "M"}
    assert got["Q"] == {"borough": "Q", "both": 0, "bus_only": 0, "subway_only": 0, "desert": 180}
    assert got["M"]["both"] == 50 and got["M"]["desert"] == 40


def test_transit_gaps_filter_before_limit(spark):
    got = [(r.demand_rank, r.do_location_id) for r in G.transit_gaps(_gap(spark, ROWS), n=3).collect()]
    assert got == [(1, 1), (2, 4), (3, 8)]


def test_bus_gaps_limit_before_filter(spark):
    got = [(r.demand_rank, r.do_location_id) for r in G.bus_gaps(_gap(spark, ROWS), n=3).collect()]
    # Top three without a bus route are 1, 2 and 3; 2 and 3 are placeholders.
    assert got == [(1, 1)]


def test_ties_break_by_zone_id(spark):
    rows = [(9, "X", "Q", 80, 1.0, 0, 0), (4, "B", "Q", 80, 40.0, 0, 0)]
    got = [r.do_location_id for r in G.transit_gaps(_gap(spark, rows)).collect()]
    assert got == [4, 9]


def test_priority_brief_line(spark):
    rows = [(1, "Jamaica Bay", "Queens", 12345, 61.005, 0, 0)]
    ranked = G.transit_gaps(_gap(spark, rows))
    line = G.priority_brief(ranked).collect()[0].line
    assert line == "Jamaica Bay (Queens): 12,345 trips, average fare $61.01, 0 bus routes" or line.endswith(
        "average fare $61.00, 0 bus routes"
    )


def test_gap_table_counts_add_up(spark, sf01):
    g = P.zone_gap_table(spark, sf01)
    total = sum(r.trip_count for r in g.collect())
    summary = sum(r.total_trips for r in G.coverage_summary_status(g).collect())
    assert total == summary


def test_hub_sweep_rows_for_hub_equal_transit_gaps(spark, sf01):
    sweep = P.hub_sweep_gaps(spark, sf01).where("hub_location_id = 132").collect()
    gaps = P.transit_gaps(spark, sf01).collect()
    assert [(r.demand_rank, r.do_location_id, r.trip_count) for r in sorted(sweep, key=lambda r: r.demand_rank)] == [
        (r.demand_rank, r.do_location_id, r.trip_count) for r in gaps
    ]


def test_audit_counts_everything_once(spark):
    def frame(schema, *rows):
        return spark.createDataFrame(rows, schema)

    got = L.coverage_audit(
        stops=frame("feed string, stop_id string, location_type string", ("a", "1", "1"), ("a", "1", "1"), ("b", "1", "1"), ("a", "2", "0"), ("a", "3", None)),
        zones=frame("location_id long", (1,), (2,), (3,), (4,), (5,), (6,)),
        station_coverage=frame("location_id long, has_subway boolean", (1, True), (2, True), (3, True), (4, False)),
        hub_routes=frame("feed string, route_id string", *((f, r) for f in "ab" for r in "wxyz")),
        route_zones=frame("feed string, route_id string, location_id long", ("a", "w", 1), ("a", "x", 1), ("b", "w", 2), ("b", "w", 3), ("b", "x", 4), ("b", "x", 5)),
        demand=frame("do_location_id long", (1,), (2,), (3,), (4,), (264,), (265,), (266,)),
    ).collect()
    assert [r.asDict() for r in got] == [
        {"stations": 2, "boundary_zones": 6, "zones_with_station": 3, "hub_routes": 8, "bus_covered_zones": 5, "demand_zones": 7, "demand_zones_mapped": 4}
    ]


def test_relative_demand_scales_to_busiest(spark):
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    demand = spark.createDataFrame([(1, 50), (2, 200), (9, 400)], "do_location_id long, trip_count long")
    cent = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 2.0, 2.0)], "location_id long, cx double, cy double")
    got = {r.location_id: r.bubble_size for r in L.relative_demand(zones, demand, cent).collect()}
    assert got == {1: 200.0, 2: 800.0}


OD_COLS = "pu_location_id long, do_location_id long, trip_count long, avg_fare double, fare_median double"
COV_COLS = "location_id long, zone string, borough string, has_subway boolean, station_count long"


def test_od_gap_flows_small(spark):
    od = spark.createDataFrame(
        [
            (1, 2, 50, 10.0, 9.0),  # kept: no rail, no shared route
            (1, 3, 40, 11.0, 9.0),  # route R joins 1 and 3
            (1, 4, 30, 12.0, 9.0),  # 4 has a station
            (1, 1, 90, 5.0, 5.0),  # same zone
            (1, 5, 20, 13.0, 9.0),  # 5 is a placeholder
            (1, 6, 10, 14.0, 9.0),  # 6 has no boundary
            (2, 1, 50, 15.0, 9.0),  # kept, ties with (1, 2) on trips
            (7, 2, 60, 16.0, 9.0),  # 7 has no lookup row
            (2, 8, 5, 17.0, 9.0),  # 8 has a null name
        ],
        OD_COLS,
    )
    cov = spark.createDataFrame(
        [
            (1, "A", "Q", False, 0),
            (2, "B", "Q", False, 0),
            (3, "C", "K", False, 0),
            (4, "D", "K", True, 2),
            (5, "Outside of NYC", None, False, 0),
            (6, "F", "M", False, 0),
            (8, None, None, False, 0),
        ],
        COV_COLS,
    )
    routes = spark.createDataFrame(
        [("f", "R", 1), ("f", "R", 3), ("f", "S", 2), ("g", "R", 2)], "feed string, route_id string, location_id long"
    )
    mapped = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 7, 8)], "location_id long")
    got = [(r.pu_location_id, r.do_location_id, r.trip_count) for r in G.od_gap_flows(od, cov, routes, mapped).collect()]
    assert got == [(1, 2, 50), (2, 1, 50)]


def test_od_gap_flows_matches_brute_force(spark, sf01):
    from ridegap.plans.model import Model

    m = Model(spark, sf01)
    got = sorted(
        (r.pu_location_id, r.do_location_id, r.trip_count)
        for r in G.od_gap_flows(m.od_demand, m.station_coverage, m.route_pairs, m.zones).collect()
    )
    cov = {r.location_id: r for r in m.station_coverage.collect()}
    mapped = {r.location_id for r in m.zones.select("location_id").collect()}
    routes_of = {}
    for r in m.route_pairs.collect():
        routes_of.setdefault(r.location_id, set()).add((r.feed, r.route_id))

    def open_end(z):
        c = cov.get(z)
        return c is not None and z in mapped and c.zone is not None and c.zone != "Outside of NYC" and not c.has_subway

    want = sorted(
        (r.pu_location_id, r.do_location_id, r.trip_count)
        for r in m.od_demand.collect()
        if r.pu_location_id != r.do_location_id
        and open_end(r.pu_location_id)
        and open_end(r.do_location_id)
        and not (routes_of.get(r.pu_location_id, set()) & routes_of.get(r.do_location_id, set()))
    )
    assert got == want and len(want) > 0
