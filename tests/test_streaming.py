import os
import shutil

from ridegap.plans import demand as P
from ridegap.streaming import trips as S


def _copy(src, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(src, os.path.join(dst_dir, name))


def test_ingest_equals_unified_bag_across_restarts(spark, sf001, scratch):
    yellow_in, hail_in = f"{scratch}/yellow", f"{scratch}/hail"
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _copy(os.path.join(sf001, "yellow_trips.parquet"), yellow_in, "part-0.parquet")

    def run():
        q = S.start_trip_ingest(S.stream_trips(spark, yellow_in, hail_in), table, ckpt)
        q.awaitTermination()

    run()
    run()  # a restart with nothing new must not double rows
    _copy(os.path.join(sf001, "hail_trips.parquet"), hail_in, "part-0.parquet")
    _copy(os.path.join(sf001, "yellow_trips.parquet"), yellow_in, "part-1.parquet")
    run()
    got = spark.read.parquet(table)
    unified = P.trips_unify(spark, sf001)
    expected = unified.unionByName(unified.where("service_type = 'yellow'"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streaming_demand_matches_batch_counts(spark, sf001, scratch):
    yellow_in, hail_in = f"{scratch}/yellow", f"{scratch}/hail"
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    from ridegap.sources import DataDir

    lookup = DataDir(spark, sf001).lookup()
    _copy(os.path.join(sf001, "yellow_trips.parquet"), yellow_in, "a.parquet")
    S.start_zone_demand(S.stream_trips(spark, yellow_in, hail_in), lookup, table, ckpt).awaitTermination()
    _copy(os.path.join(sf001, "hail_trips.parquet"), hail_in, "b.parquet")
    S.start_zone_demand(S.stream_trips(spark, yellow_in, hail_in), lookup, table, ckpt).awaitTermination()
    S.start_zone_demand(S.stream_trips(spark, yellow_in, hail_in), lookup, table, ckpt).awaitTermination()
    got = {r.do_location_id: r for r in S.read_zone_demand(spark, table).collect()}
    batch = {r.do_location_id: r for r in P.zone_demand_untrimmed(spark, sf001).collect()}
    assert set(got) == set(batch)
    for k, b in batch.items():
        assert got[k].trip_count == b.trip_count
        assert abs(got[k].total_fare - b.total_fare) < 1e-6 * max(1.0, abs(b.total_fare))
        assert got[k].zone == b.zone
        # Groups this small fit the sketch whole, so its median is exact.
        assert got[k].fare_median == b.fare_median
