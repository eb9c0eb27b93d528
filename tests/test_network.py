"""Travel times by transit, proposals for new lines and walking access, against brute force."""

import datetime
import heapq
import math
import os
import random

import pytest

from ridegap.operators import coverage as C
from ridegap.operators import new_lines as L
from ridegap.operators import transit_times as TT
from ridegap.operators import walk_access as W
from ridegap.plans import service as P
from tests.test_spatial import _sq, _zones

TIMES = "feed string, trip_id string, stop_id string, seq int, arrival int, departure int"


def _arrivals(times, walks, starts, leave):
    """Relax every ride of every trip until nothing improves."""
    trips, arrived = {}, {}
    for trip, stop, seq, arrival, departure in times:
        trips.setdefault(trip, []).append((seq, stop, arrival, departure))
    ready = dict.fromkeys(starts, leave)
    while True:
        better = False
        for calls in trips.values():
            for seq, stop, _, departure in calls:
                if departure is None or departure < ready.get(stop, math.inf):
                    continue
                for later, end, arrival, _ in calls:
                    if later > seq and arrival is not None and departure <= arrival < arrived.get(end, math.inf):
                        arrived[end] = arrival
                        better = True
        for stop, at in arrived.items():
            for end, seconds in [(stop, 0), *walks.get(stop, [])]:
                ready[end] = min(ready.get(end, math.inf), at + seconds)
        if not better:
            return arrived


@pytest.mark.parametrize("seed", [1, 2])
def test_earliest_arrivals_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    spots = {f"s{i}": (rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)) for i in range(40)}
    spots["s1"] = (spots["s0"][0] + 1320.0, spots["s0"][1])
    rows = []
    for trip in range(25):
        clock = rng.randrange(27000, 33000)
        for seq in range(6):
            clock += rng.randrange(-60, 600)
            times = [rng.choice([None, clock, clock, clock]), rng.choice([None, clock + 20, clock + 20])]
            rows.append((f"t{trip}", rng.choice(list(spots)), seq // 2 if trip == 3 else seq, *times))
    walks = {a: [(b, math.dist(p, q) / 4) for b, q in spots.items() if math.dist(p, q) <= 1320] for a, p in spots.items()}
    want = _arrivals(rows, walks, ["s2", "s3", "s4"], 28800)
    points = spark.createDataFrame([("f", s, *p) for s, p in spots.items()] + [("f", "nowhere", None, math.nan)], "feed string, stop_id string, x double, y double")
    walking = TT.walks(points)
    assert {(r.stop_id, r.to_stop_id) for r in walking.collect()} == {(a, b) for a, ends in walks.items() for b, _ in ends}
    starts = spark.createDataFrame([("f", s) for s in ("s2", "s3", "s4")], "feed string, stop_id string")
    got = TT.earliest_arrivals(spark.createDataFrame([("f", *r) for r in rows], TIMES), walking, starts, 28800)
    assert {r.stop_id: r.arrival for r in got.collect()} == want and len(want) > 5


def test_only_trips_of_the_day_and_permitted_boardings_count(spark):
    text = "feed string, trip_id string, stop_id string, stop_sequence string, arrival_time string, departure_time string, pickup_type string"
    calls = [
        ("f", "a", "s", "1", None, " 8:05:00", "1"),  # no arrival and nobody may board
        ("f", "a", "t", "2", "8:10:00", "8:10:00", "1"),
        ("f", "a", "t", "x", "8:10:00", "8:10:00", "0"),
        ("f", "a", "lost", "3", "8:20:00", "8:20:00", None),
        ("f", "b", "s", "1", "8:00:00", "8:00:00", None),  # does not run that day
        ("f", "c", "s", "1", "8:00:00", "8:00:00", None),
    ]
    trips = spark.createDataFrame([("f", "a", "WK"), ("f", "b", "SU"), ("f", "c", "WK")], "feed string, trip_id string, service_id string")
    day = datetime.date(2025, 6, 2)
    dates = spark.createDataFrame([("f", "WK", day), ("f", "SU", day - datetime.timedelta(1))], "feed string, service_id string, service_date date")
    stops = spark.createDataFrame([("f", "s"), ("f", "t")], "feed string, stop_id string")
    got = TT.times_on(day, spark.createDataFrame(calls, text), trips, dates, stops).collect()
    assert {(r.trip_id, r.stop_id, r.seq, r.arrival, r.departure) for r in got} == {("a", "t", 2, 29400, None), ("c", "s", 1, 28800, 28800)}


def test_travel_times_list_every_zone(spark, sf001):
    got = {r.location_id: r for r in P.transit_travel_times(spark, sf001).collect()}
    assert got[132].transit_minutes == 0.0 and len(got) > 250
    reached = [r.transit_minutes for r in got.values() if r.transit_minutes]
    assert reached and min(reached) > 0


def _best_chains(places, near, limit):
    """Dijkstra over (length, ids), so that equal lengths go by ids."""
    best, queue = {}, [(0, [132])]
    while queue:
        length, ids = heapq.heappop(queue)
        if ids[-1] in best:
            continue
        best[ids[-1]] = (length, ids)
        for end in near.get(ids[-1], []):
            further = length + round(math.dist(places[ids[-1]], places[end]) * 10**6)
            if further <= limit * 5280 * 10**6:
                heapq.heappush(queue, (further, [*ids, end]))
    return best


def test_proposed_lines_equal_brute_force(spark):
    rng = random.Random(3)
    # A regular grid has many equally short chains.
    places = {132 if (i, j) == (3, 3) else 10 * i + j + 1: (i * 9000.0, j * 9000.0) for i in range(8) for j in range(8)}
    near = {a: [b for b, q in places.items() if a != b and math.dist(p, q) < 13000 and rng.random() < 0.8] for a, p in places.items()}
    pairs = [(a, b) for a, ends in near.items() for b in ends]
    trips = {z: rng.randrange(1, 5) for z in places if rng.random() < 0.4}
    want = _best_chains(places, near, 6)
    centroids = spark.createDataFrame([(z, *p) for z, p in places.items()] + [(99, None, None)], "location_id long, cx double, cy double")
    chains = L.shortest_chains(centroids, spark.createDataFrame([*pairs, (132, 99), (99, 1)], "location_id long, near_id long"), max_miles=6)
    assert {r.location_id: (r.length, r.ids) for r in chains.collect()} == want and len(want) < len(places)

    lines, served = [], set()
    for rank in range(1, 6):
        gain = {z: [d for d in ids if d in trips and d not in served] for z, (_, ids) in want.items() if z != 132}
        end = min(gain, key=lambda z: (-sum(trips[d] for d in gain[z]), want[z][0], z))
        lines.append((rank, want[end][1], sum(trips[d] for d in gain[end]), len(gain[end])))
        served |= set(want[end][1])
    deserts = spark.createDataFrame(list(trips.items()), "do_location_id long, trip_count long")
    got = L.line_proposals(chains, deserts).collect()
    assert [(r.line_rank, r.location_ids, r.gained_trips, r.gained_zones) for r in got] == lines
    assert got[0].length_miles == pytest.approx(want[lines[0][1][-1]][0] / 5280e6)
    assert L.line_proposals(chains, deserts.limit(0)).collect() == []


def _inside(x, y, ring):
    ends = zip(ring, ring[1:])
    return sum((y1 <= y) != (y2 <= y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in ends) % 2 == 1


def test_served_shares_equal_dense_sampling(spark):
    slanted = [(20000, 0), (26000, 2500), (23000, 9000), (21000, 4000), (20000, 0)]
    shapes = {
        1: [[_sq(0, 0, 5000, 5000), _sq(1000, 1000, 3000, 3000)], [_sq(4000, 4000, 7000, 6000)]],  # a hole, and parts that overlap
        2: [[slanted]],
        3: [[_sq(0, 20000, 300, 20300)], [_sq(0, 90000, 300, 90300)]],  # small islands far apart
        4: [[_sq(50000, 0, 52000, 2000)]],
        5: [[[(0, 0), (900, 700), (0, 0)]]],
        6: [[_sq(-100, 50000, 100, 50200)]],
    }
    stops = [(2000, 2000), (2000, 2000), (2100, 2000), (6000, 7000), (24000, 3000), (24500, 3500), (150, 20150), (53400, 1000), (0, 50000), (None, 1), (math.nan, 5)]
    points = spark.createDataFrame([tuple(v if v is None else float(v) for v in p) for p in stops], "x double, y double")
    zones = _zones(spark, list(shapes.items()))
    got = {r.location_id: r.served_share for r in W.served_shares(zones, points).collect()}
    assert got.keys() == {1, 2, 3, 4, 6} and (got[4], got[6]) == (0.0, pytest.approx(1.0))
    assert got[3] == pytest.approx(0.5, abs=0.005)
    for zone, step in ((1, 40), (2, 40)):
        xs, ys = zip(*(v for part in shapes[zone] for ring in part for v in ring))
        inside = near = 0
        for x in range(int(min(xs)) + step // 2, int(max(xs)), step):
            for y in range(int(min(ys)) + step // 2, int(max(ys)), step):
                if any(_inside(x, y, part[0]) and not any(_inside(x, y, hole) for hole in part[1:]) for part in shapes[zone]):
                    inside += 1
                    near += any(math.dist((x, y), p) <= 1320 for p in stops[:9])
        assert got[zone] == pytest.approx(near / inside, abs=0.005)


def test_walk_access_keeps_every_zone_and_ride(spark, data_root):
    from ridegap.plans.demand import valid_hub_trips

    d = os.path.join(data_root, "odd")
    got = {r.location_id: r for r in P.walk_access(spark, d).collect()}
    ends = [r.do_location_id for r in valid_hub_trips(spark, d).select("do_location_id").collect()]
    assert sum(r.rides for r in got.values()) == sum(z in got for z in ends) > 0
    assert all(r.served_share is None or 0 <= r.served_share <= 1 for r in got.values())


def test_stops_without_numeric_coordinates_have_no_position(spark):
    row = ("f", "s", "S", None, "north", "-73.9")
    stops = spark.createDataFrame([row], "feed string, stop_id string, stop_name string, location_type string, stop_lat string, stop_lon string")
    assert [(r.x, r.y) for r in C.stop_points(stops).collect()] == [(None, None)]
