"""Zone boundary features: id, JSON properties and GeoJSON geometry as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.schemas import ZONE_FEATURE_SCHEMA
from ridegap.sources.files import path_exists
from ridegap.sources.trips import MissingInputError


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """Boundary features stored as a table (``feature_id, properties, geometry``)."""
    if not path_exists(spark, path):
        raise MissingInputError(f"zone boundaries not found: {path!r}")
    return spark.read.schema(ZONE_FEATURE_SCHEMA).parquet(path)


def read_geojson_features(spark: SparkSession, path: str, one_per_line: bool = False) -> DataFrame:
    """Boundary features from GeoJSON, as the same three-column table.

    ``one_per_line`` reads newline-delimited features (splittable, so many tasks share a
    large file). Otherwise ``path`` is a FeatureCollection document, which Spark must
    read whole in one task; convert such files once and keep the table.
    Properties and geometry stay JSON text; the zone ingest parses them.
    """
    if not path_exists(spark, path):
        raise MissingInputError(f"zone boundaries not found: {path!r}")
    text = "struct<properties:string,geometry:string>"
    if one_per_line:
        feats = spark.read.text(path).select(
            F.from_json("value", text).alias("f"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    else:
        doc = spark.read.option("multiLine", True).text(path, wholetext=True)
        feats = doc.select(
            F.posexplode(F.from_json("value", f"struct<features:array<{text}>>").features)
        ).select(F.col("col").alias("f"), F.col("pos").alias("_pos"))
    return feats.select(
        (F.col("_pos") + 1).cast("long").alias("feature_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
