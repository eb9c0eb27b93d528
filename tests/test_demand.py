import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ridegap.operators import demand as D
from ridegap.plans import demand as P
from ridegap.sources.trips import MissingInputError, read_trips
from tests.helpers import assert_same_bag, duck

ORACLES = [
    ("trips_unify", P.trips_unify, P.TRIPS_UNIFY_SQL),
    ("valid_hub_trips", P.valid_hub_trips, P.VALID_HUB_TRIPS_SQL),
    ("operator_trip_counts", P.operator_trip_counts, P.OPERATOR_TRIP_COUNTS_SQL),
    ("quantile_bounds", P.quantile_bounds, P.QUANTILE_BOUNDS_SQL),
    ("trimmed_hub_trips", P.trimmed_hub_trips, P.TRIMMED_HUB_TRIPS_SQL),
    ("zone_demand", P.zone_demand, P.ZONE_DEMAND_SQL),
    ("zone_demand_untrimmed", P.zone_demand_untrimmed, P.ZONE_DEMAND_UNTRIMMED_SQL),
    ("od_demand", P.od_demand, P.OD_DEMAND_SQL),
    ("trip_quality_report", P.trip_quality_report, P.TRIP_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_demand_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same_bag(fn(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_demand_on_odd_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    assert_same_bag(P.zone_demand(spark, d), con, P.ZONE_DEMAND_SQL)
    assert_same_bag(P.trip_quality_report(spark, d), con, P.TRIP_QUALITY_REPORT_SQL)


def _trips(spark, rows):
    return spark.createDataFrame(
        rows,
        "service_type string, operator string, pickup_datetime timestamp_ntz, pu_location_id long, "
        "do_location_id long, trip_distance double, fare_amount double",
    )


def test_validity_drops_null_nan_zero_and_negative(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("yellow", "yellow", t, 132, 1, 1.0, 10.0),
        ("yellow", "yellow", t, 132, None, 1.0, 10.0),
        ("yellow", "yellow", t, 132, 1, None, 10.0),
        ("yellow", "yellow", t, 132, 1, float("nan"), 10.0),
        ("yellow", "yellow", t, 132, 1, 1.0, float("nan")),
        ("yellow", "yellow", t, 132, 1, 0.0, 10.0),
        ("yellow", "yellow", t, 132, 1, 1.0, -3.0),
        ("yellow", "yellow", t, 7, 1, 1.0, 10.0),
        ("yellow", "yellow", t, 132, 1, 1.0, 10.0),  # repeated row stays
    ]
    assert D.valid_hub_trips(_trips(spark, rows)).count() == 2


def test_median_is_an_observed_fare(spark):
    t = dt.datetime(2025, 1, 1)
    trips = _trips(spark, [("hvfhv", "Uber", t, 132, 5, 3.0, 70.0), ("hvfhv", "Uber", t, 132, 5, 4.0, 112.03)])
    lookup = spark.createDataFrame([(5, "Five", "B")], "location_id long, zone string, borough string")
    row = D.zone_demand_untrimmed(trips, lookup).collect()[0]
    assert row.fare_median == 70.0 and row.trip_count == 2 and row.total_fare == pytest.approx(182.03)


def test_trim_bounds_are_inclusive_per_service(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("yellow", "yellow", t, 132, 1, float(i), float(i)) for i in range(1, 201)]
    rows += [("hvfhv", "Uber", t, 132, 1, 5.0, 5.0)]
    kept = D.trim_outliers(D.valid_hub_trips(_trips(spark, rows)), D.outlier_bounds(D.valid_hub_trips(_trips(spark, rows))))
    yellow = sorted(r.trip_distance for r in kept.where("service_type = 'yellow'").collect())
    assert yellow[0] == 2.0 and yellow[-1] == 198.0 and len(yellow) == 197
    assert kept.where("service_type = 'hvfhv'").count() == 1


def _rank_ok(values, q, p, n):
    s = sorted(values)
    lo = sum(1 for v in s if v < q) + 1
    hi = sum(1 for v in s if v <= q)
    target = math.ceil(p * n)
    tol = math.ceil(n / 10000)
    return any(abs(r - target) <= tol for r in range(lo, hi + 1))


def test_approx_bounds_within_rank_error(spark, sf01):
    valid = D.valid_hub_trips(P.trips_unify(spark, sf01))
    rows = valid.select("service_type", "trip_distance", "fare_amount").collect()
    for b in P.quantile_bounds_approx(spark, sf01).collect():
        dist = [r.trip_distance for r in rows if r.service_type == b.service_type]
        fare = [r.fare_amount for r in rows if r.service_type == b.service_type]
        assert b.n == len(dist)
        assert _rank_ok(dist, b.distance_lo, 0.01, b.n) and _rank_ok(dist, b.distance_hi, 0.99, b.n)
        assert _rank_ok(fare, b.fare_lo, 0.01, b.n) and _rank_ok(fare, b.fare_hi, 0.99, b.n)


def test_approx_demand_matches_exact_except_median_rank(spark, sf01):
    exact = {r.do_location_id: r for r in P.zone_demand_untrimmed(spark, sf01).collect()}
    valid = D.valid_hub_trips(P.trips_unify(spark, sf01)).select("do_location_id", "fare_amount").collect()
    approx = P.zone_demand_approx(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.do_location_id]
        assert r.trip_count == e.trip_count and r.zone == e.zone
        assert r.total_fare == pytest.approx(e.total_fare)
        fares = [v.fare_amount for v in valid if v.do_location_id == r.do_location_id]
        assert _rank_ok(fares, r.fare_median, 0.5, len(fares))


def test_missing_trip_family_is_accepted_and_both_missing_fails(spark, sf001):
    only_hail = read_trips(spark, os.path.join(sf001, "no_such_yellow.parquet"), os.path.join(sf001, "hail_trips.parquet"))
    assert only_hail.select("service_type").distinct().collect()[0][0] == "hvfhv"
    with pytest.raises(MissingInputError):
        read_trips(spark, "/nonexistent/a.parquet", "/nonexistent/b.parquet")


def test_origin_filter_reaches_the_scan(spark, sf01):
    plan = D.valid_hub_trips(P.trips_unify(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PULocationID), EqualTo(PULocationID,132)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_od_demand_hub_rows_equal_zone_demand(spark, sf01):
    od = {r.do_location_id: r for r in P.od_demand(spark, sf01).where(F.col("pu_location_id") == 132).collect()}
    zd = P.zone_demand(spark, sf01).collect()
    assert len(od) == len(zd)
    for r in zd:
        o = od[r.do_location_id]
        assert o.trip_count == r.trip_count and o.fare_median == r.fare_median
        assert o.avg_fare == pytest.approx(r.avg_fare)
