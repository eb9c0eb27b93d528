"""Bus service against demand: dated timetables, ride times, transfers and desert areas."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from ridegap.operators import reach as R
from ridegap.operators import ride_times as T
from ridegap.operators import service_dates as SD
from ridegap.operators.spatial import adjoining_zones, build_zone_index
from ridegap.plans import service as P
from ridegap.plans.model import Model
from tests.helpers import assert_same_bag, duck
from tests.test_spatial import _sq, _zones


def day(d, month=6):
    return datetime.date(2025, month, d)


def _calendar(spark, rows):
    """Rows of feed, service, weekdays from Monday as seven digits, first and last date."""
    full = [(f, s, *runs, first, last) for f, s, runs, first, last in rows]
    days = "monday string, tuesday string, wednesday string, thursday string, friday string, saturday string, sunday string"
    return spark.createDataFrame(full, f"feed string, service_id string, {days}, start_date string, end_date string")


@pytest.fixture()
def dates(spark):
    # 2025-06-02 is a Monday.
    calendar = _calendar(
        spark,
        [("f", "WK", "1111100", "20250602", "20250610"), ("f", "BACK", "1111111", "20250610", "20250601"), ("g", "WK", "0000011", "20250602", "20250608")],
    )
    exceptions = [
        ("f", "WK", "20250603", "2"),  # a day of service removed
        ("f", "WK", "20250607", "1"),  # a Saturday added
        ("f", "WK", "20250604", "1"),  # added although it runs anyway
        ("f", "WK", "20250608", "2"),  # removed although it does not run
        ("f", "EXTRA", "20250605", "1"),  # a service without a calendar row
        ("f", "EXTRA", "junk", "1"),
    ]
    return SD.service_dates(calendar, spark.createDataFrame(exceptions, "feed string, service_id string, date string, exception_type string"))


def test_service_dates_follow_ranges_additions_and_removals(dates):
    got = sorted((r.feed, r.service_id, r.service_date) for r in dates.collect())
    runs = [2, 4, 5, 6, 7, 9, 10]
    assert got == sorted([("f", "WK", day(d)) for d in runs] + [("f", "EXTRA", day(5)), ("g", "WK", day(7)), ("g", "WK", day(8))])


DEPARTURES = "feed string, trip_id string, route_id string, direction_id string, service_id string, hour int, departure_time string"


def test_headways_per_date(spark, dates):
    rows = [("f", f"t{i}", "R", "0", "WK", h, None) for i, h in enumerate([7, 7, 8, 12, None])]
    rows += [("f", "x", "R", "0", "EXTRA", 9, None), ("f", "y", "Q", "1", "EXTRA", None, None), ("f", "z", "R", None, "WK", 7, None)]
    got = {(r.route_id, r.service_date.day): (r.trips, r.peak, r.offpeak) for r in SD.dated_headways(spark.createDataFrame(rows, DEPARTURES), dates).collect()}
    usual = (5, 40.0, 30.0)
    assert got == {**{("R", d): usual for d in (2, 4, 6, 7, 9, 10)}, ("R", 5): (6, 45.0, 30.0), ("Q", 5): (1, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dated_headways_match_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_bag(P.dated_headways(spark, d), duck(d), P.DATED_HEADWAYS_SQL)


def test_rides_without_a_bus_in_their_hour(spark, dates):
    departures = [("f", "a", "R", "0", "WK", 1, "25:10:00"), ("f", "b", "R", None, "WK", 8, " 8:00:00"), ("f", "c", "S", "0", "WK", None, "TBD"), ("f", "d", "T", "0", "EXTRA", 9, "9:30")]
    routes = spark.createDataFrame([("f", "R"), ("f", "S")], "feed string, route_id string")
    starts = SD.bus_starts(spark.createDataFrame(departures, DEPARTURES), dates, routes)
    # A departure at 25:10 starts at one o'clock of the next day.
    assert {(r.clock_date, r.clock_hour) for r in starts.collect()} == {(day(d), 8) for d in (2, 4, 5, 6, 7, 9, 10)} | {(day(d + 1), 1) for d in (2, 4, 5, 6, 7, 9, 10)}
    at = datetime.datetime
    rides = [
        (1, at(2025, 6, 3, 1, 59)),  # served from the service day before
        (1, at(2025, 6, 3, 8, 0)),  # removed day
        (1, at(2025, 6, 4, 8, 59, 59)),
        (1, at(2025, 6, 1, 23, 0)),  # before any bus
        (1, at(2025, 6, 11, 1, 0)),
        (1, at(2025, 6, 12, 1, 0)),  # after the last
        (1, at(2025, 6, 4, 5, 0)),
        (2, at(2025, 6, 4, 8, 0)),  # no route covers this zone
        (2, at(2025, 6, 4, 8, 0)),
        (3, at(2025, 6, 4, 8, 0)),
    ]
    covered = spark.createDataFrame([("f", "R", 1), ("f", "R", 3)], "feed string, route_id string, location_id long")
    lookup = spark.createDataFrame([(1, "A", "Q"), (2, None, "K")], "location_id long, zone string, borough string")
    got = SD.unserved_rides(spark.createDataFrame(rides, "do_location_id long, pickup_datetime timestamp_ntz"), starts, covered, lookup)
    assert sorted(map(tuple, got.collect())) == [(1, "A", "Q", 5, 2, 0.4, 5), (2, None, "K", 2, 2, 1.0, 8), (3, None, None, 1, 0, 0.0, None)]


def test_shortest_bus_rides_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(f"t{rng.randrange(12)}", rng.randrange(8), rng.choice([None, *range(0, 600, 60)]), rng.choice([None, *range(0, 600, 60)]), rng.choice([132, 132, 1, 2])) for _ in range(160)]
    stops = spark.createDataFrame([("f", *r) for r in rows], "feed string, trip_id string, seq int, arrival int, departure int, location_id long")
    want = {}
    for trip, seq, arrival, _, zone in rows:
        for other, before, _, left, start in rows:
            if trip == other and start == 132 != zone and before < seq and None not in (arrival, left) and left <= arrival:
                want[trip, zone] = min(want.get((trip, zone), 1 << 30), arrival - left)
    assert {(r.trip_id, r.location_id): r.seconds for r in T.bus_rides(stops).collect()} == want and want


def test_ride_times_are_lower_medians_and_cars_must_arrive(spark):
    at = datetime.datetime
    valid = [(1, at(2025, 3, 9, 1, 30), at(2025, 3, 9, 3, 30)), (1, at(2025, 1, 1, 0, 0), at(2025, 1, 1, 0, 10, 30)), (1, at(2025, 1, 1), at(2025, 1, 1))]
    cars = T.car_times(spark.createDataFrame(valid, "do_location_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    bus = spark.createDataFrame([("f", "a", 1, 63), ("f", "b", 1, 126), ("f", "c", 2, 0)], "feed string, trip_id string, location_id long, seconds int")
    got = sorted(map(tuple, T.bus_ride_times(bus, cars).collect()))
    assert got == [(1, 2, 1.05, 2, 10.5, 0.1), (2, 1, 0.0, 0, None, None)]


def test_rides_needed_is_the_shortest_chain_of_routes(spark):
    pairs = [("f", "A", 132), ("f", "A", 1), ("f", "A", 2), ("g", "A", 2), ("g", "A", 3), ("f", "B", 3), ("f", "B", 1), ("f", "C", 8), ("f", "C", 9), ("g", "D", 3), ("g", "D", 4)]
    got = {r.location_id: r.rides_needed for r in R.rides_needed(spark.createDataFrame(pairs, "feed string, route_id string, location_id long")).collect()}
    assert got == {132: 0, 1: 1, 2: 1, 3: 2, 4: 3}


def test_one_ride_reaches_what_the_hub_routes_cover(spark, sf01):
    got = P.transfer_reach(spark, sf01).collect()
    direct = {r.location_id for r in Model(spark, sf01).routes_per_zone.collect()} - {132}
    assert {r.location_id for r in got if r.rides_needed == 1} == direct and direct
    assert [r.rides_needed for r in got if r.location_id == 132] == [0]


def test_zones_adjoin_when_their_areas_share_a_point(spark):
    zones = _zones(
        spark,
        [
            (1, [[_sq(0, 0, 10, 10), _sq(4, 4, 6, 6)]]),
            (2, [[_sq(10, 10, 12, 12)]]),  # meets zone 1 at a corner
            (3, [[_sq(4.5, 4.5, 5.5, 5.5)]]),  # in the hole of zone 1
            (4, [[_sq(1, 1, 2, 2)]]),  # inside zone 1, meeting no edge
            (5, [[_sq(30, 0, 31, 1)], [_sq(12, 11, 14, 13)]]),  # its second part meets zone 2 along an edge
            (6, [[_sq(50, 50, 51, 51)]]),
        ],
    )
    got = {(r.location_id, r.near_id) for r in adjoining_zones(zones, build_zone_index(zones, cell=3.0, band=1.0)).collect()}
    pairs = {(1, 2), (1, 4), (2, 5)}
    assert got == pairs | {(b, a) for a, b in pairs}


def test_areas_are_the_chains_of_adjoining_zones(spark):
    rng = random.Random(7)
    chain = list(range(1, 40))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), (50, 51), (51, 60), (60, 52)]
    zones = [*chain, 50, 51, 52, 70]  # 60 is no desert and joins nothing
    adjoining = spark.createDataFrame([*links, *((b, a) for a, b in links)], "location_id long, near_id long")
    got = {r.location_id: r.area_id for r in R.connected_areas(spark.createDataFrame([(z,) for z in zones], "location_id long"), adjoining).collect()}
    assert got == {**dict.fromkeys(chain, 1), 50: 50, 51: 50, 52: 52, 70: 70}


def test_area_demand_is_weighted_by_trips_and_ranked(spark):
    deserts = spark.createDataFrame([(5, 10, 4.0), (3, 30, 8.0), (9, 40, 1.0)], "do_location_id long, trip_count long, avg_fare double")
    areas = spark.createDataFrame([(5, 3), (3, 3), (9, 9)], "location_id long, area_id long")
    assert sorted(map(tuple, R.desert_areas(deserts, areas).collect())) == [(3, [3, 5], 40, 7.0, 1), (9, [9], 40, 1.0, 2)]


def test_every_mapped_desert_is_in_one_area(spark, sf01):
    from ridegap.plans.gaps import desert_zones

    mapped = {r.location_id for r in Model(spark, sf01).zones.select("location_id").collect()}
    want = sorted(r.do_location_id for r in desert_zones(spark, sf01).collect() if r.do_location_id in mapped)
    assert sorted(z for r in P.desert_areas(spark, sf01).collect() for z in r.location_ids) == want
