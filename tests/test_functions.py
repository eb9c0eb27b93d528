import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegap.functions.projection import NY_LONG_ISLAND_FT, LambertConformalConic
from ridegap.functions.timetable import headway_minutes, service_hour
from ridegap.functions.trips import operator_name
from ridegap.operators.quantiles import exact_quantiles, fine_bucket, order_bucket


def test_state_plane_origin_maps_to_false_easting():
    x, y = NY_LONG_ISLAND_FT.project_point(-74.0, 40 + 10 / 60)
    assert x == pytest.approx(984250.0, abs=1e-6)
    assert y == pytest.approx(0.0, abs=1e-6)


def test_lambert_textbook_example():
    # Clarke 1866 ellipsoid, parallels 33 and 45, origin 23N 96W: 35N 75W.
    clarke = LambertConformalConic(6378206.4, 294.978698214, 33, 45, 23, -96, 0, 0)
    x, y = clarke.project_point(-75.0, 35.0)
    assert x == pytest.approx(1894410.9, abs=0.5)
    assert y == pytest.approx(1564649.5, abs=0.5)


def test_column_projection_matches_driver_projection(spark):
    pts = [(-73.78, 40.64), (-74.0, 40 + 10 / 60), (-73.95, 40.80)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = NY_LONG_ISLAND_FT.project(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for (lon, lat), r in zip(pts, got):
        ex, ey = NY_LONG_ISLAND_FT.project_point(lon, lat)
        assert r.x == pytest.approx(ex, abs=1e-6) and r.y == pytest.approx(ey, abs=1e-6)


def test_service_hour_cases(spark):
    df = spark.createDataFrame([("25:30:00",), (" 7:05:00",), ("bad",), ("",), (None,), ("TBD",), ("07:00:00",)], "t string")
    got = [r.h for r in df.select(service_hour(F.col("t")).alias("h")).collect()]
    assert got == [1, 7, None, None, None, None, 7]


def test_headway_rounding_half_even(spark):
    df = spark.createDataFrame([(1, 48), (1, 16), (1, 1), (1, 7), (2, 3), (13, 240), (1, 0)], "h int, t int")
    got = [r.m for r in df.select(headway_minutes(F.col("h"), F.col("t")).alias("m")).collect()]
    assert got == [1.2, 3.8, 60.0, 8.6, 40.0, 3.2, None]


def test_operator_name_exact_text(spark):
    df = spark.createDataFrame([("HV0003",), ("HV0006",), ("hv0005",), ("HV0003 ",), ("HV0002",), (None,)], "c string")
    got = [r.o for r in df.select(operator_name(F.col("c")).alias("o")).collect()]
    assert got == ["Uber", "HV0006", "hv0005", "HV0003 ", "Juno", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=2, max_size=40))
def test_order_bucket_is_monotone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b")).collect()
    pairs = sorted((r.v, r.b) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def _brute_q(values, p):
    s = sorted(values)
    k = max(1, math.ceil(p * len(s) - 1e-12))
    return s[k - 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from([0.5, 1.0, 2.25, 3.0, 10.0, 100.0, 1e5, -4.0, 0.0])),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.01, 0.5, 0.99]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, ["g"], probs).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == _brute_q(vals, p)


def test_exact_quantile_on_one_to_hundred_thousand(spark):
    df = spark.range(1, 100001).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("v"))
    got = {r.p: r.q for r in exact_quantiles(df, ["g"], [0.01, 0.99, 0.5]).collect()}
    assert got == {0.01: 1000.0, 0.99: 99000.0, 0.5: 50000.0}


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)
        | st.sampled_from([0.0, -0.0, 1.0, 2.0, 1.0000001, -1.0, float("inf"), float("-inf")]),
        min_size=2,
        max_size=40,
    )
)
def test_fine_bucket_is_monotone_and_within_coarse_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b"), fine_bucket(F.col("v")).alias("f")).collect()
    pairs = sorted((r.v, r.f, r.b) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert all(r.f // 65536 == r.b for r in rows)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False)),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_through_fine_slices_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.01, 0.5, 0.99]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, ["g"], probs, rank_rows_limit=0).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert len(got) == len(groups) * len(probs)
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == _brute_q(vals, p)


def test_hot_group_is_refined_while_small_groups_rank_directly(spark):
    # Group 1 holds 100,000 close values (one coarse bucket around 1000); group 2 a few.
    hot = spark.range(0, 100000).select(
        F.lit(1).alias("g"), (F.lit(1000.0) + F.col("id").cast("double") / 1e6).alias("v")
    )
    small = spark.createDataFrame([(2, 5.0), (2, 7.0), (2, 7.0), (2, 9.0)], "g int, v double")
    df = hot.unionByName(small)
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, ["g"], [0.5, 0.99], rank_rows_limit=10).collect()}
    assert got[(1, 0.5)] == 1000.0 + 49999 / 1e6
    assert got[(1, 0.99)] == 1000.0 + 98999 / 1e6
    assert got[(2, 0.5)] == 7.0 and got[(2, 0.99)] == 9.0


def test_service_minutes_without_a_colon_is_null(spark):
    from ridegap.functions.timetable import service_minutes

    rows = spark.createDataFrame([("7",), ("25:10:00",)], "t string").select(service_minutes(F.col("t")).alias("m")).collect()
    assert [r.m for r in rows] == [None, 1510]
