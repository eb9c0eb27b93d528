import os

import pytest
from pyspark.sql import functions as F

from ridegap.operators import coverage as C
from ridegap.operators import headways as H
from ridegap.operators import shapes as S
from ridegap.plans import quality as Q
from ridegap.plans import transit as T
from tests.helpers import assert_same_bag, duck

ORACLES = [
    ("first_departures", T.first_departures, T.FIRST_DEPARTURES_SQL),
    ("trip_departure_hours", T.trip_departure_hours, T.TRIP_DEPARTURE_HOURS_SQL),
    ("weekday_trips", T.weekday_trips, T.WEEKDAY_TRIPS_SQL),
    ("hourly_headways", T.hourly_headways, T.HOURLY_HEADWAYS_SQL),
    ("shape_owners", T.shape_owners, T.SHAPE_OWNERS_SQL),
    ("route_descriptions", T.route_descriptions, T.ROUTE_DESCRIPTIONS_SQL),
    ("zone_lookup_load", T.zone_lookup_load, T.ZONE_LOOKUP_LOAD_SQL),
    ("gtfs_ingest", Q.gtfs_ingest, Q.GTFS_INGEST_SQL),
    ("gtfs_quality_report", Q.gtfs_quality_report, Q.GTFS_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_timetables_match_reference_sql(spark, data_root, folder, name, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_bag(fn(spark, d), duck(d), sql)


STOP_TIME_COLS = "feed string, trip_id string, departure_time string, stop_sequence string"


def test_first_departure_uses_numeric_sequence_and_skips_missing_times(spark):
    rows = [
        ("f", "t1", None, "1"),
        ("f", "t1", "08:10:00", "10"),
        ("f", "t1", "08:05:00", "2"),
        ("f", "t2", None, "1"),
        ("f", "t3", "07:00:00", None),
        ("f", "t3", "TBD", "3"),
        ("g", "t1", "25:30:00", "5"),
    ]
    got = {(r.feed, r.trip_id): (r.departure_time, r.hour) for r in H.first_departures(spark.createDataFrame(rows, STOP_TIME_COLS)).collect()}
    assert got == {
        ("f", "t1"): ("08:05:00", 8),
        ("f", "t2"): (None, None),
        ("f", "t3"): ("TBD", None),
        ("g", "t1"): ("25:30:00", 1),
    }


DEP_COLS = "feed string, trip_id string, route_id string, direction_id string, service_id string, hour int"


def test_period_headways_example(spark):
    rows = [("f", f"t{i}", "R", "0", "WK", h) for i, h in enumerate([7, 7, 8, 12, None])]
    got = H.period_headways(spark.createDataFrame(rows, DEP_COLS)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.peak, r.offpeak, r.by_hour) == (40.0, 30.0, {7: 30.0, 8: 60.0, 12: 60.0})


def test_weekday_pooling_and_fallbacks(spark):
    cal = spark.createDataFrame(
        [("f", "WK", "1"), ("f", "WK2", "1"), ("f", "SAT", "0")], "feed string, service_id string, monday string"
    )
    rows = [
        ("f", "a", "R1", "0", "WK", 7),
        ("f", "b", "R1", "0", "WK2", 8),
        ("f", "c", "R1", "0", "SAT", 9),
        ("f", "d", "R2", "1", "SAT", 10),
        ("f", "e", "R2", None, "WK", 10),
        ("g", "a", "R1", "0", "WK", 11),
    ]
    got = {(r.feed, r.trip_id) for r in H.weekday_trips(spark.createDataFrame(rows, DEP_COLS), cal).collect()}
    # Both Monday services pooled; the Saturday-only route keeps its trips; a feed
    # without a calendar keeps everything; null directions drop out.
    assert got == {("f", "a"), ("f", "b"), ("f", "d"), ("g", "a")}


def test_representative_direction(spark):
    rows = [("f", "R1", "1", 10.0, 20.0), ("f", "R1", "0", 11.0, 21.0), ("f", "R2", "1", 12.0, None)]
    periods = spark.createDataFrame(rows, "feed string, route_id string, direction_id string, peak double, offpeak double").withColumn(
        "by_hour", F.create_map(F.lit(7), F.lit(1.0))
    )
    got = {(r.route_id, r.direction_id, r.peak) for r in H.representative_headways(periods).collect()}
    assert got == {("R1", "0", 11.0), ("R2", "1", 12.0)}


def test_shape_owner_is_lowest_trip_id_within_feed(spark):
    shapes = spark.createDataFrame([("f", "S1"), ("f", "S2"), ("g", "S1")], "feed string, shape_id string")
    trips = spark.createDataFrame(
        [("f", "t9", "A", "0", "S1"), ("f", "t10", "B", "1", "S1"), ("f", "t1", "C", None, None), ("h", "t0", "Z", "0", "S2")],
        "feed string, trip_id string, route_id string, direction_id string, shape_id string",
    )
    got = {(r.feed, r.shape_id, r.route_id, r.direction_id) for r in S.shape_owners(shapes, trips).collect()}
    assert got == {("f", "S1", "B", "1"), ("f", "S2", None, None), ("g", "S1", None, None)}


def test_route_description_fallbacks(spark):
    routes = spark.createDataFrame(
        [("f", "R1", "A1", "", None), ("f", "R2", None, "N2", "Long"), ("f", "R3", "ZZ", "N3", None)],
        "feed string, route_id string, agency_id string, route_short_name string, route_long_name string",
    )
    agency = spark.createDataFrame([("f", "A1", "Agency One"), ("f", "A1", "Agency One")], "feed string, agency_id string, agency_name string")
    got = {tuple(r) for r in C.route_descriptions(routes, agency).collect()}
    assert got == {("f", "R1", "R1", "", "Agency One"), ("f", "R2", "N2", "Long", ""), ("f", "R3", "N3", "", "ZZ")}


def test_bad_shape_coordinates_fail_the_job(spark):
    shapes = spark.createDataFrame([("f", "S", "40.7", "abc", "1")], "feed string, shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string")
    with pytest.raises(Exception):
        S.projected_points(shapes).collect()


def test_service_span_orders_after_midnight_times_last(spark):
    weekday = spark.createDataFrame(
        [("f", "a", "R", "0", "WK", 6), ("f", "b", "R", "0", "WK", 23), ("f", "c", "R", "0", "WK", 1), ("f", "d", "R", "0", "WK", None)],
        DEP_COLS,
    )
    firsts = spark.createDataFrame(
        [("f", "a", " 6:15:00"), ("f", "b", "23:50:00"), ("f", "c", "25:05:00"), ("f", "d", "TBD")],
        "feed string, trip_id string, departure_time string",
    )
    r = H.service_span(weekday.join(firsts, ["feed", "trip_id"])).collect()[0]
    assert (r.trips, r.first_departure, r.last_departure) == (3, " 6:15:00", "25:05:00")
    assert r.span_hours == pytest.approx((25 * 60 + 5 - 6 * 60 - 15) / 60)


def test_service_span_equals_brute_force(spark, sf01):
    weekday = {(r.feed, r.trip_id): r for r in T.weekday_trips(spark, sf01).collect()}
    firsts = {(r.feed, r.trip_id): r.departure_time for r in T.first_departures(spark, sf01).collect()}
    groups = {}
    for k, r in weekday.items():
        t = firsts.get(k)
        if t is None:
            continue
        parts = t.split(":")
        try:
            m = int(parts[0].strip()) * 60 + int(parts[1].strip())
        except (ValueError, IndexError):
            continue
        groups.setdefault((r.feed, r.route_id, r.direction_id), []).append((m, t))
    got = {(r.feed, r.route_id, r.direction_id): r for r in T.service_span(spark, sf01).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        first = min(vals)
        last = min((-m, t) for m, t in vals)
        g = got[k]
        assert (g.trips, g.first_departure, g.last_departure) == (len(vals), first[1], last[1])
        assert g.span_hours == pytest.approx((-last[0] - first[0]) / 60)
