"""Trip sources: both vendor layouts, read by column name with declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.functions.trips import operator_name
from ridegap.schemas import HAIL_TRIP_SCHEMA, TRIP_SCHEMA, YELLOW_TRIP_SCHEMA
from ridegap.sources.files import path_exists

YELLOW = "yellow"
HAIL = "hvfhv"


class MissingInputError(FileNotFoundError):
    """A required input file or folder does not exist."""


def normalize_yellow(raw: DataFrame, *more: Column) -> DataFrame:
    """Street-hail layout -> trip fact, then ``more``; service and operator are both ``yellow``."""
    return raw.select(
        F.lit(YELLOW).alias("service_type"),
        F.lit(YELLOW).alias("operator"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("PULocationID").cast("long").alias("pu_location_id"),
        F.col("DOLocationID").cast("long").alias("do_location_id"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        *more,
    )


def normalize_hail(raw: DataFrame, *more: Column) -> DataFrame:
    """Ride-hail layout -> trip fact, then ``more``; operator comes from the licence code."""
    return raw.select(
        F.lit(HAIL).alias("service_type"),
        operator_name(F.col("hvfhs_license_num")).alias("operator"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("PULocationID").cast("long").alias("pu_location_id"),
        F.col("DOLocationID").cast("long").alias("do_location_id"),
        F.col("trip_miles").cast("double").alias("trip_distance"),
        F.col("base_passenger_fare").cast("double").alias("fare_amount"),
        *more,
    )


def read_trips(
    spark: SparkSession, yellow_path: str | None, hail_path: str | None, dropoff: bool = False
) -> DataFrame:
    """Union of whichever trip families exist; fails clearly when neither does.

    Each family is read with its declared schema, so int32 and int64 id files line up
    and extra or reordered columns are ignored. The union is a bag union: repeated raw
    rows stay repeated. ``dropoff`` adds the time at which each trip ended.
    """

    def ended(name: str) -> list[Column]:
        return [F.col(name).cast("timestamp_ntz").alias("dropoff_datetime")] if dropoff else []

    frames = []
    if yellow_path and path_exists(spark, yellow_path):
        raw = spark.read.schema(YELLOW_TRIP_SCHEMA).parquet(yellow_path)
        frames.append(normalize_yellow(raw, *ended("tpep_dropoff_datetime")))
    if hail_path and path_exists(spark, hail_path):
        raw = spark.read.schema(HAIL_TRIP_SCHEMA).parquet(hail_path)
        frames.append(normalize_hail(raw, *ended("dropoff_datetime")))
    if not frames:
        raise MissingInputError(
            f"no trip files found: neither {yellow_path!r} nor {hail_path!r} exists"
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRIP_SCHEMA)
