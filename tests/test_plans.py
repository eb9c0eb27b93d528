"""Plan checks: every analysis stays JVM-side and reads only what it needs."""

import pytest

from ridegap.plans import demand, gaps, quality, service, transit
from ridegap.plans.model import Model

ANALYSES = [
    demand.zone_demand,
    demand.od_demand,
    demand.trip_quality_report,
    transit.route_coverage,
    transit.station_coverage,
    transit.stop_zone_assignment,
    transit.period_headways,
    quality.gtfs_quality_report,
    gaps.transit_gaps,
    gaps.bus_gaps,
    gaps.hub_sweep_gaps,
    gaps.zone_map_layer,
    gaps.route_sketches,
    service.dated_headways,
    service.unserved_rides,
    service.bus_ride_times,
]


@pytest.mark.parametrize("fn", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_no_python_udfs_and_no_nested_loops(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_trip_scan_reads_only_needed_columns(spark, sf001):
    plan = Model(spark, sf001).valid_trips._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint,trip_distance:double,fare_amount:double>" in plan
    assert "EqualTo(PULocationID,132)" in plan


def test_demand_of_all_origins_reads_no_trip_file_twice(spark, sf001):
    m = Model(spark, sf001)
    plan = m.od_demand._jdf.queryExecution().executedPlan().toString()
    assert "yellow_trips" not in plan and "hail_trips" not in plan  # only the saved table of valid trips
    assert m.od_trips.count() > 0


def test_results_ignore_input_partitioning(spark, sf001):
    from ridegap.operators import demand as D
    from ridegap.sources import DataDir

    dd = DataDir(spark, sf001)
    trips = dd.trips()
    a = D.zone_demand(trips, dd.lookup()).select("do_location_id", "trip_count", "fare_median").collect()
    b = D.zone_demand(trips.repartition(13), dd.lookup()).select("do_location_id", "trip_count", "fare_median").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
