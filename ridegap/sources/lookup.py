"""The zone name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.schemas import ZONE_LOOKUP_SCHEMA
from ridegap.sources.files import path_exists
from ridegap.sources.trips import MissingInputError

# The lookup writes this text where a name is unknown; it is read as missing.
PLACEHOLDER_TEXT = "N/A"


def _missing_as_null(c: F.Column) -> F.Column:
    return F.when(c == F.lit(PLACEHOLDER_TEXT), F.lit(None).cast("string")).otherwise(c)


def normalize_lookup(raw: DataFrame) -> DataFrame:
    """``location_id long, zone string, borough string`` with ``N/A`` as null."""
    return raw.select(
        F.col("LocationID").cast("long").alias("location_id"),
        _missing_as_null(F.col("Zone")).alias("zone"),
        _missing_as_null(F.col("Borough")).alias("borough"),
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from Parquet, or from a headered CSV when the path ends in .csv."""
    if not path_exists(spark, path):
        raise MissingInputError(f"zone lookup not found: {path!r}")
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    else:
        raw = spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(path)
    return normalize_lookup(raw)
