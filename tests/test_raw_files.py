"""Raw files as they arrive: timetable folders, names in CSV and monthly trip files."""

import csv
import io
import os

import pytest

from ridegap.plans import monthly
from ridegap.sources import sinks
from ridegap.sources.feed_files import feed_tables, fields, load_feed_files, parse_files
from pyspark.sql import functions as F

FILES = "feed string, file_name string, content string"
# Made up: two exporters that differ in column order, line ends, quoting and columns.
MADE_UP = [
    ("a", "stops.txt", '﻿stop_id,stop_name,feed\r\n1,"Main, ""North""\nSide",x\r\n\r\n2, é\\n ,\r\n3'),
    ("b", "stops.txt", '"stop_name","stop_id"\n"5"" gate","1"\n"",""\n'),
    ("b", "routes.txt", "route_id,route_desc"),
    ("b", "empty.txt", ""),
]


def test_records_and_fields(spark):
    got = {(r.feed, r.table_name): r for r in parse_files(spark.createDataFrame(MADE_UP, FILES)).collect()}
    assert set(got) == {("a", "stops"), ("b", "stops"), ("b", "routes")}
    assert got["a", "stops"].header == ["stop_id", "stop_name", "feed"] and len(got["a", "stops"].records) == 3
    one = spark.range(1).select(fields(F.lit('"a,""b""\n",,"",c"d, e ')).alias("f")).first().f
    assert one == ['a,"b"\n', None, None, 'c"d', " e "]


def test_tables_keep_every_column_by_name(spark):
    tables = feed_tables(parse_files(spark.createDataFrame(MADE_UP, FILES)))
    stops = tables["stops"]
    assert set(stops.columns) == {"feed", "feed_value", "stop_id", "stop_name"} and tables["routes"].count() == 0
    got = {(r.feed, r.stop_id, r.stop_name, r.feed_value) for r in stops.collect()}
    assert got == {("a", "1", 'Main, "North"\nSide', "x"), ("a", "2", " é\\n ", None), ("a", "3", None, None), ("b", "1", '5" gate', None), ("b", None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_equals_a_plain_parser(spark, data_root, folder, scratch):
    files = spark.read.parquet(os.path.join(data_root, folder, "gtfs_files.parquet"))
    want = {}
    for r in files.collect():
        rows = [x for x in csv.reader(io.StringIO(r.content.removeprefix("﻿"), newline="")) if x]
        for i, name in enumerate(rows[0]):
            held = [x[i] for x in rows[1:] if len(x) > i and x[i] != ""]
            want[r.feed, r.file_name[:-4], name] = (len(rows) - 1, len(held), len(set(held)), sum(map(len, held)), min(held, default=None), max(held, default=None))
    got = load_feed_files(files, f"{scratch}/tables").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    kinds = {table for _, table, _ in want}
    assert kinds == set(os.listdir(f"{scratch}/tables"))
    assert spark.read.parquet(f"{scratch}/tables/stops").count() == sum(n for (_, t, c), (n, *_) in want.items() if (t, c) == ("stops", "stop_id"))


def test_names_survive_a_csv_round_trip(spark, scratch):
    from ridegap.sources.results import read_station_coverage

    rows = [(1, "  spaced  ", 'a "q" b', True, 2), (2, "back\\slash, comma", None, False, 0)]
    frame = spark.createDataFrame(rows, "location_id long, zone string, borough string, has_subway boolean, station_count long")
    sinks.write_csv(frame, f"{scratch}/zones")
    assert sorted(map(tuple, read_station_coverage(spark, f"{scratch}/zones").collect())) == rows


TRIPS = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, fare_amount double"


def test_only_months_with_new_files_are_rewritten(spark, scratch):
    import datetime

    def trip(month, zone, fare, miles=2.0):
        return datetime.datetime(2025, month, 3, 12), 132, zone, miles, fare

    def publish(month, rows):
        spark.createDataFrame(rows, TRIPS).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/trips/yellow_tripdata_2025-{month:02}.parquet")

    def table():
        return sorted(map(tuple, monthly.read_monthly_demand(spark, f"{scratch}/demand").collect()))

    def refresh():
        return monthly.refresh_monthly_demand(spark, f"{scratch}/trips", f"{scratch}/demand")

    publish(5, [trip(5, 1, 10.0), trip(5, 1, 20.0), trip(6, 1, 5.0)])  # one trip of the next month
    publish(6, [trip(6, 1, 7.0), trip(6, 2, 9.0), trip(6, 2, -1.0)])
    assert refresh() == ["2025-05", "2025-06"]
    assert table() == [("2025-05", 1, 2, 2.0, 15.0, 30.0), ("2025-06", 1, 2, 2.0, 6.0, 12.0), ("2025-06", 2, 1, 2.0, 9.0, 9.0)]
    publish(6, [trip(6, 2, -1.0)])  # the corrected edition holds no valid trip
    assert refresh() == ["2025-06"] and refresh() == []
    assert table() == [("2025-05", 1, 2, 2.0, 15.0, 30.0), ("2025-06", 1, 1, 2.0, 5.0, 5.0)]
    assert monthly.refresh_monthly_demand(spark, f"{scratch}/trips", f"{scratch}/again") == ["2025-05", "2025-06"]
    assert sorted(map(tuple, monthly.read_monthly_demand(spark, f"{scratch}/again").collect())) == table()
