"""Shared cars and new timetables against plain versions of their rules, on made-up rides."""

import datetime
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegap.operators import new_service as N
from ridegap.operators.forecast import demand_forecast
from ridegap.plans import service as P
from ridegap.plans.demand import valid_hub_trips
from ridegap.plans.gaps import desert_zones

START = datetime.datetime(2025, 3, 8, 22, 50)
RIDES = "do_location_id long, pickup_datetime timestamp_ntz"


def _cars(times):
    cars = []
    for t in sorted(times):
        if cars and len(cars[-1]) < 4 and t - cars[-1][0] <= 600:
            cars[-1].append(t)
        else:
            cars.append([t])
    return cars


def test_shared_cars_equal_a_walk_through_all_rides(spark):
    rng = random.Random(11)
    seconds = {1: [0, 300, 600, 601], 2: [5] * 5, 3: [599, 601, 605, 1190]}  # zone 3 crosses an hour
    for zone in range(4, 40):
        span = rng.choice([2000, 20_000, 200_000])
        seconds[zone] = [rng.randrange(span) // 60 * 60 for _ in range(rng.randint(1, 150))]
    rows = [(z, START + datetime.timedelta(seconds=s)) for z, times in seconds.items() for s in times]
    got = {r.do_location_id: r for r in N.shared_rides(spark.createDataFrame([*rows, (1, None)], RIDES)).collect()}
    for zone, times in seconds.items():
        cars = _cars(times)
        shared = sum(len(c) for c in cars if len(c) > 1)
        assert tuple(got[zone]) == (zone, len(times), len(cars), shared, 1 - len(cars) / len(times))


def test_departures_equal_the_best_of_all_choices():
    rng = np.random.default_rng(12)
    for _ in range(30):
        riders = rng.integers(0, 4, 10) * rng.integers(0, 2, 10)
        waits = [sum(n * min(d - m for d in (*c, 9) if d >= m) for m, n in enumerate(riders)) for k in range(3) for c in itertools.combinations(range(9), k)]
        chosen, waited = N.best_departures(riders, most=3)
        assert waited == min(waits) == sum(n * min(d - m for d in chosen if d >= m) for m, n in enumerate(riders))
        assert chosen == sorted(set(chosen)) and chosen[-1] == 9 and len(chosen) <= 3


def test_riders_wait_from_their_exact_time(spark):
    day = datetime.datetime(2025, 3, 9)
    times = [day, day + datetime.timedelta(hours=2, seconds=30), day + datetime.timedelta(days=1, hours=23, minutes=59, seconds=45)]
    rides = spark.createDataFrame([(1, t) for t in times] + [(2, day)], RIDES)
    zones = spark.createDataFrame([(1,), (3,)], "do_location_id long")
    got = {r.do_location_id: r for r in N.line_timetable(rides, zones).select("*", F.round("mean_wait_min", 9).alias("wait")).collect()}
    assert (got[1].rides, got[1].departures, got[1].wait) == (3, [0, 121, 1440], 0.25)
    assert tuple(got[3])[:3] == (3, 0, None)


def test_forecast_is_the_mean_shaped_by_the_weekday(spark):
    since, start, end = datetime.date(2025, 6, 2), datetime.date(2025, 6, 16), datetime.date(2025, 6, 18)
    monday = datetime.datetime(2025, 6, 2, 9)
    # Two weeks with 3 rides on each Monday and 1 on each other day to zone 1; one ride to zone 2.
    rides = [(1, monday + datetime.timedelta(days=d)) for d in range(14) for _ in range(1 + 2 * (d % 7 == 0))]
    rides += [(2, monday)]
    later = [(1, monday + datetime.timedelta(days=15)), (3, monday + datetime.timedelta(days=14))]
    got = forecast(spark, rides + later, since, start, end)
    per_day = 19 / 14
    shares = [7 / 2 / per_day, 1 / per_day]
    want = {(z, start + datetime.timedelta(days=d)): n / 14 * shares[d] for z, n in ((1, 18), (2, 1)) for d in (0, 1)}
    assert {k: v[0] for k, v in got.items()} == pytest.approx(want)
    assert {k: v[1] for k, v in got.items() if v[1]} == {(1, datetime.date(2025, 6, 17)): 1}
    assert {k: v[0] for k, v in forecast(spark, rides, since, start, end).items()} == pytest.approx(want)


def forecast(spark, rides, *dates):
    rows = demand_forecast(spark.createDataFrame(rides, RIDES), *dates).collect()
    return {(r.do_location_id, r.ride_date): (r.expected_rides, r.actual_rides) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_service_over_whole_tables(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    pickups = valid_hub_trips(spark, d).select("do_location_id", "pickup_datetime").where("pickup_datetime IS NOT NULL").collect()
    times = {}
    for zone, at in pickups:
        times.setdefault(zone, []).append((at - datetime.datetime(2020, 1, 1)).total_seconds())
    assert {r.do_location_id: (r.rides, r.cars) for r in P.shared_rides(spark, d).collect()} == {z: (len(t), len(_cars(t))) for z, t in times.items()}

    lines = {r.do_location_id: r for r in P.line_timetable(spark, d).collect()}
    assert set(lines) == {r.do_location_id for r in desert_zones(spark, d).collect()}
    for zone, line in lines.items():
        waits = [next(x for x in line.departures if x >= t / 60 % 1440) - t / 60 % 1440 for t in times[zone]]
        assert sum(waits) / len(waits) == pytest.approx(line.mean_wait_min, abs=1e-6) and len(line.departures) <= 24

    rows = P.demand_forecast(spark, d).collect()
    start = (datetime.datetime(2025, 12, 1) - datetime.datetime(2020, 1, 1)).total_seconds()
    means = {z: sum(start - 334 * 86400 <= x < start for x in t) / 334 for z, t in times.items()}
    assert len(rows) == 31 * sum(m > 0 for m in means.values())
    off = sum((r.expected_rides - r.actual_rides) ** 2 for r in rows)
    assert off <= 1.05 * sum((means[r.do_location_id] - r.actual_rides) ** 2 for r in rows)
