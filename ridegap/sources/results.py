"""Readers for saved results, so later stages can start from files written earlier.

Zone demand and station coverage are headered CSV; route coverage is one JSON array of
nested records. Schemas are declared, ``N/A`` reads as null, and the hourly headway map
(JSON object keys are text) is read with text keys and cast to integer hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegap.schemas import COVERED_ZONE, ROUTE_COVERAGE_SCHEMA, STATION_COVERAGE_SCHEMA, ZONE_DEMAND_SCHEMA
from ridegap.sources.files import path_exists
from ridegap.sources.sinks import CSV_OPTIONS
from ridegap.sources.trips import MissingInputError


def read_zone_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        raise MissingInputError(f"result not found: {path!r}")
    return spark.read.options(**CSV_OPTIONS).option("nullValue", "N/A").schema(schema).csv(path)


def read_zone_demand(spark: SparkSession, path: str) -> DataFrame:
    return read_zone_table(spark, path, ZONE_DEMAND_SCHEMA)


def read_station_coverage(spark: SparkSession, path: str) -> DataFrame:
    return read_zone_table(spark, path, STATION_COVERAGE_SCHEMA)


_TEXT_KEYED = T.StructType(
    [
        f
        if f.name != "headway_min"
        else T.StructField(
            "headway_min",
            T.StructType(
                [
                    T.StructField("peak", T.DoubleType()),
                    T.StructField("offpeak", T.DoubleType()),
                    T.StructField("by_hour", T.MapType(T.StringType(), T.DoubleType())),
                ]
            ),
        )
        for f in ROUTE_COVERAGE_SCHEMA.fields
    ]
)


def read_route_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Route records from a JSON array document (or JSON lines), typed as written."""
    if not path_exists(spark, path):
        raise MissingInputError(f"result not found: {path!r}")
    raw = spark.read.option("multiLine", True).schema(_TEXT_KEYED).json(path)
    hw = F.col("headway_min")
    by_hour = F.transform_keys(hw["by_hour"], lambda k, v: k.cast("int"))
    return raw.select(
        "route_id",
        "route_name",
        "route_long_name",
        "agency",
        "gtfs_source",
        F.col("covered_zones").cast(T.ArrayType(COVERED_ZONE)).alias("covered_zones"),
        F.when(hw.isNotNull(), F.struct(hw["peak"].alias("peak"), hw["offpeak"].alias("offpeak"), by_hour.alias("by_hour"))).alias(
            "headway_min"
        ),
    )
