"""Hub demand per month, kept up to date as monthly trip files are published again.

The table is partitioned by the month of the files. A refresh compares each month's files
with the edition that the table was made from and rewrites the partitions of changed months
alone; their old rows go with them. Files may hold a few trips of other months, so readers
add up the parts that several files contribute to a month.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.operators import demand as D
from ridegap.sources import trips
from ridegap.sources.files import content_stamp, matching_paths, path_exists

TRIP_FILES = {"yellow_tripdata": trips.normalize_yellow, "fhvhv_tripdata": trips.normalize_hail}
SCHEMAS = {"yellow_tripdata": trips.YELLOW_TRIP_SCHEMA, "fhvhv_tripdata": trips.HAIL_TRIP_SCHEMA}
TABLE_SCHEMA = "edition string, month string, do_location_id long, trips long, distance double, fare double, file_month string"


def monthly_files(spark: SparkSession, trips_dir: str) -> dict[str, list[tuple[str, str]]]:
    """File month -> (kind, path) of its trip files, found by their published names."""
    found: dict[str, list[tuple[str, str]]] = {}
    for kind in TRIP_FILES:
        for path in matching_paths(spark, f"{trips_dir.rstrip('/')}/{kind}_*"):
            if month := re.search(rf"{kind}_(\d{{4}}-\d{{2}})[^/]*$", path):
                found.setdefault(month[1], []).append((kind, path))
    return found


def edition(spark: SparkSession, files: list[tuple[str, str]]) -> str:
    """Changes whenever one of a month's files is added, removed or written again."""
    stamps = sorted((path, *content_stamp(spark, path)) for _, path in files)
    return hashlib.sha256(repr(stamps).encode()).hexdigest()[:16]


def refresh_monthly_demand(spark: SparkSession, trips_dir: str, table: str, hub_id: int = D.HUB_ZONE) -> list[str]:
    """Bring the table up to date with the folder's trip files; returns the months rewritten.

    Months whose files are gone keep their rows. Running it again changes nothing.
    """
    files = monthly_files(spark, trips_dir)
    now = {month: edition(spark, own) for month, own in files.items()}
    held = {}
    if path_exists(spark, table):
        rows = spark.read.schema(TABLE_SCHEMA).parquet(table).select("file_month", "edition").distinct()
        held = {r.file_month: r.edition for r in rows.collect()}
    changed = sorted(month for month in now if held.get(month) != now[month])
    if not changed:
        return []
    parts = None
    for kind, normalize in TRIP_FILES.items():
        paths = [path for month in changed for own, path in files[month] if own == kind]
        if paths:
            name = F.regexp_extract(F.col("_metadata.file_path"), rf"{kind}_(\d{{4}}-\d{{2}})", 1)
            raw = spark.read.schema(SCHEMAS[kind]).parquet(*paths)
            part = normalize(raw, name.alias("file_month"))
            parts = part if parts is None else parts.unionByName(part)
    valid = D.valid_hub_trips(parts, hub_id)
    sums = valid.groupBy("file_month", F.date_format("pickup_datetime", "yyyy-MM").alias("month"), "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("distance"), F.sum("fare_amount").alias("fare")
    )
    # A row without destination marks the edition, also of a month without any valid trip.
    marks = spark.createDataFrame([(m, None, None, 0, 0.0, 0.0) for m in changed], sums.schema)
    editions = F.create_map(*[F.lit(x) for m in changed for x in (m, now[m])])
    rows = sums.unionByName(marks).withColumn("edition", F.element_at(editions, F.col("file_month")))
    (
        rows.repartition("file_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(table)
    )
    return changed


def read_monthly_demand(spark: SparkSession, table: str) -> DataFrame:
    """``month, do_location_id, trip_count, avg_distance_mi, avg_fare, total_fare``."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(table).where("do_location_id IS NOT NULL")
    return rows.groupBy("month", "do_location_id").agg(
        F.sum("trips").alias("trip_count"),
        (F.sum("distance") / F.sum("trips")).alias("avg_distance_mi"),
        (F.sum("fare") / F.sum("trips")).alias("avg_fare"),
        F.sum("fare").alias("total_fare"),
    )
