import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridegap import jobs
from ridegap.functions.projection import NY_LONG_ISLAND_FT
from ridegap.operators import demand as D
from ridegap.operators import zones as Z
from ridegap.plans import gaps as G
from ridegap.plans import transit as T
from ridegap.sources import DataDir, sinks
from ridegap.sources.gtfs import read_gtfs_feed_folders
from ridegap.sources.lookup import read_zone_lookup
from ridegap.sources.zones import read_geojson_features


def test_geojson_round_trip_matches_table_ingest(spark, sf01, scratch):
    features = spark.read.parquet(os.path.join(sf01, "zone_shapes.parquet")).orderBy("feature_id").collect()
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": json.loads(f.properties), "geometry": json.loads(f.geometry) if f.geometry else None}
            for f in features
        ],
    }
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    from_file = Z.zone_boundaries(read_geojson_features(spark, path))
    from_table = T.zone_boundary_ingest(spark, sf01)
    cols = ["location_id", "zone", "borough", "part_count", "vertex_count"]
    assert from_file.select(*cols).exceptAll(from_table.select(*cols)).count() == 0
    assert from_file.count() == from_table.count()


def test_quarantine_reasons(spark):
    feats = spark.createDataFrame(
        [
            (1, '{"LocationID": 5}', None),
            (2, '{"zone": "x"}', '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'),
            (3, '{"location_id": "7"}', '{"type":"Point","coordinates":[0,0]}'),
            (4, '{"locationid": 8}', '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'),
            (5, '{}', None),
        ],
        "feature_id long, properties string, geometry string",
    )
    got = {(r.feature_id, r.location_id, r.reason) for r in Z.quarantine(feats).collect()}
    assert got == {(1, 5, "no_geometry"), (2, None, "no_id"), (3, 7, "no_geometry"), (5, None, "no_id")}


def test_station_coverage_csv_round_trip(spark, sf01, scratch):
    df = T.station_coverage(spark, sf01)
    sinks.write_csv(df, f"{scratch}/stations")
    back = spark.read.option("header", True).schema(df.schema).csv(f"{scratch}/stations")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_route_coverage_json_array(spark, sf01, scratch):
    G.write_route_coverage(spark, sf01, f"{scratch}/routes")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/routes").collect())
    records = json.loads(text)
    expected = T.route_coverage(spark, sf01).collect()
    assert [(r["gtfs_source"], r["route_id"]) for r in records] == [(r.gtfs_source, r.route_id) for r in expected]
    assert all("headway_min" in r for r in records)


def test_gtfs_feed_folders_align_by_name(spark, scratch):
    a, b = f"{scratch}/feed_a", f"{scratch}/feed_b"
    os.makedirs(a)
    os.makedirs(b)
    with open(f"{a}/trips.txt", "w") as fh:
        fh.write("route_id,trip_id,direction_id,shape_id\nR1,T1,1,S1\n")
    with open(f"{b}/trips.txt", "w") as fh:
        fh.write("shape_id,trip_id,route_id\nS9,T9,R9\n")
    got = {(r.feed, r.route_id, r.trip_id, r.direction_id, r.shape_id) for r in read_gtfs_feed_folders(spark, [a, b, f"{scratch}/none"], "trips").collect()}
    assert got == {("feed_a", "R1", "T1", "1", "S1"), ("feed_b", "R9", "T9", "0", "S9")}


def test_lookup_reads_placeholder_as_null(spark, sf01):
    rows = {r.location_id: r for r in read_zone_lookup(spark, os.path.join(sf01, "zone_lookup.parquet")).collect()}
    assert rows[264].zone is None and rows[265].borough is None and rows[265].zone == "Outside of NYC"


def test_zone_map_layer_geojson(spark, sf01, scratch):
    G.write_zone_map_layer(spark, sf01, f"{scratch}/layer")
    feats = [json.loads(r.value) for r in spark.read.text(f"{scratch}/layer").collect()]
    assert len(feats) == T.zone_boundary_ingest(spark, sf01).count()
    assert all(f["geometry"]["type"] == "MultiPolygon" for f in feats)
    assert sum(1 for f in feats if f["properties"]["is_hub"]) == 1


def test_output_jobs_write_their_results(spark, sf001, scratch):
    from ridegap.plans.outputs import JOBS

    for name in ["zone_demand", "station_coverage", "zone_boundaries", "unified_trips"]:
        JOBS[name](spark, sf001, f"{scratch}/{name}")
        assert os.listdir(f"{scratch}/{name}")
    back = spark.read.option("header", True).csv(f"{scratch}/zone_demand")
    counts = [int(r.trip_count) for r in back.collect()]
    assert counts == sorted(counts, reverse=True)
    raw = sum(spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).count() for t in ("yellow_trips", "hail_trips"))
    assert spark.read.parquet(f"{scratch}/unified_trips").count() == raw


def test_gap_table_from_saved_results_equals_direct(spark, sf01, scratch):
    from ridegap.plans.outputs import write_station_coverage, write_zone_demand
    from ridegap.sources.results import read_route_coverage

    write_zone_demand(spark, sf01, f"{scratch}/demand")
    write_station_coverage(spark, sf01, f"{scratch}/stations")
    G.write_route_coverage(spark, sf01, f"{scratch}/routes")
    records = read_route_coverage(spark, f"{scratch}/routes")
    direct_records = T.route_coverage(spark, sf01)
    assert records.schema.simpleString() == direct_records.schema.simpleString()

    def as_json(df):
        from pyspark.sql import functions as F

        return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())

    assert as_json(records) == as_json(direct_records)
    saved = G.gap_table_from_results(spark, f"{scratch}/demand", f"{scratch}/routes", f"{scratch}/stations")
    direct = G.zone_gap_table(spark, sf01)
    cols = ["do_location_id", "zone", "borough", "trip_count", "has_bus_route", "bus_route_count", "station_count", "transit_status"]
    assert saved.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert saved.count() == direct.count()


def test_od_gap_flows_job_keeps_order_and_rows(spark, sf001, scratch):
    from ridegap.plans import gaps
    from ridegap.plans.outputs import JOBS

    JOBS["od_gap_flows"](spark, sf001, f"{scratch}/flows")
    back = spark.read.option("header", True).csv(f"{scratch}/flows").collect()
    direct = gaps.od_gap_flows(spark, sf001).collect()
    assert [(int(r.pu_location_id), int(r.do_location_id), int(r.trip_count)) for r in back] == [
        (r.pu_location_id, r.do_location_id, r.trip_count) for r in direct
    ]


def test_raw_timetable_fields_survive_quotes_commas_and_line_breaks(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/routes.txt", "w", encoding="utf-8") as f:
        f.write('\ufeffroute_id,route_long_name,route_type,network\n"r1","Jamaica ""Limited"", Airport\nline two",3,"n 1"\n')
    (row,) = read_gtfs_feed_folders(spark, [f"{scratch}/feed"], "routes").collect()
    assert (row.route_id, row.route_type, row.network) == ("r1", "3", "n 1")
    assert row.route_long_name == 'Jamaica "Limited", Airport\nline two'


def test_lookup_csv_columns_are_read_by_name(spark, scratch):
    for name, text in {"a": "LocationID,Borough,Zone,service_zone\n1,Queens,Far Rockaway,x\n", "b": "Zone,LocationID,Borough\nFar Rockaway,1,Queens\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
        (row,) = read_zone_lookup(spark, f"{scratch}/{name}.csv").collect()
        assert (row.location_id, row.zone, row.borough) == (1, "Far Rockaway", "Queens")


def test_zone_without_area_keeps_its_row(spark):
    ring = "[[-73.9,40.7],[-73.9,40.7],[-73.9,40.7],[-73.9,40.7]]"
    feats = spark.createDataFrame([(1, '{"LocationID": 5}', f'{{"type":"Polygon","coordinates":[{ring}]}}')], "feature_id long, properties string, geometry string")
    zones = Z.zone_boundaries(feats)
    assert zones.count() == Z.zone_centroids(zones).count()


def test_boundaries_in_feet_equal_those_in_degrees(spark):
    ring = [(-73.9, 40.7), (-73.8, 40.7), (-73.8, 40.8), (-73.9, 40.7)]
    feet = [NY_LONG_ISLAND_FT.project_point(*p) for p in ring]

    def zone(points):
        geometry = json.dumps({"type": "Polygon", "coordinates": [[list(p) for p in points]]})
        feats = spark.createDataFrame([(1, '{"LocationID": 5}', geometry)], "feature_id long, properties string, geometry string")
        (row,) = Z.zone_boundaries(feats).collect()
        return [c for p in row.polygons[0][0] for c in (p.x, p.y)]

    assert zone(feet) == pytest.approx(zone(ring), abs=1e-6)


def test_csv_is_written_in_the_given_order(spark, scratch):
    df = spark.range(0, 1000, 1, 8).withColumn("k", F.col("id") % 7)
    sinks.write_csv(df, f"{scratch}/out", [F.desc("k"), "id"])
    got = [(int(r.k), int(r.id)) for r in spark.read.option("header", True).csv(f"{scratch}/out").collect()]
    assert got == sorted(got, key=lambda r: (-r[0], r[1])) and len(got) == 1000


def test_monthly_trip_files_are_found_by_their_published_names(spark, sf001, scratch):
    for month in ("01", "02"):
        shutil.copy(f"{sf001}/yellow_trips.parquet", f"{scratch}/yellow_tripdata_2024-{month}.parquet")
    once = spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()
    assert DataDir(spark, scratch).trips().count() == 2 * once


def test_job_turns_feed_folders_into_tables(spark, scratch):
    os.makedirs(f"{scratch}/feed_a")
    with open(f"{scratch}/feed_a/stops.txt", "w") as f:
        f.write("stop_id,stop_name,wheelchair_boarding\nS1,Main St,1\n")
    jobs.main(["gtfs_tables", "--feeds", f"{scratch}/feed_a", "--out", f"{scratch}/tables"])
    (row,) = DataDir(spark, f"{scratch}/tables").gtfs("stops").collect()
    assert (row.feed, row.stop_id, row.wheelchair_boarding) == ("feed_a", "S1", "1")
    assert DataDir(spark, f"{scratch}/tables").gtfs("trips").count() == 0


def test_jobs_take_hub_and_outlier_percentage(spark, sf001, scratch):
    jobs.main(["zone_demand", "--data", sf001, "--out", f"{scratch}/out", "--hub", "138", "--outlier-pct", "2"])
    got = spark.read.option("header", True).csv(f"{scratch}/out").collect()
    dd = DataDir(spark, sf001)
    direct = D.zone_demand(dd.trips(), dd.lookup(), hub_id=138, outlier_pct=2.0).collect()
    assert {(int(r.do_location_id), int(r.trip_count)) for r in got} == {(r.do_location_id, r.trip_count) for r in direct}
    with pytest.raises(SystemExit):
        jobs.main(["station_coverage", "--data", sf001, "--out", f"{scratch}/no", "--hub", "138"])


def test_report_jobs_write_all_their_tables(spark, sf001, scratch):
    for name, ranking in (("transit_gap_report", "transit_gaps"), ("bus_gap_report", "bus_gaps")):
        jobs.main([name, "--data", sf001, "--out", f"{scratch}/{name}"])
        assert len(os.listdir(f"{scratch}/{name}")) == 3
        back = spark.read.option("header", True).csv(f"{scratch}/{name}/{ranking}").collect()
        direct = getattr(G, ranking)(spark, sf001).collect()
        assert [(int(r.demand_rank), int(r.do_location_id)) for r in back] == [(r.demand_rank, r.do_location_id) for r in direct]
