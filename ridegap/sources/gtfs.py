"""Timetable (GTFS) sources: every column is text, every row tagged with its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegap.schemas import GTFS_COLUMNS
from ridegap.sources.files import path_exists


def _conform(raw: DataFrame, table: str, feed: F.Column | None = None) -> DataFrame:
    """The table's columns by name as text, absent ones null, then all others it holds."""
    present = set(raw.columns)
    cols = [(feed if feed is not None else F.col("feed").cast("string")).alias("feed")]
    for name in GTFS_COLUMNS[table]:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    known = {"feed", *GTFS_COLUMNS[table]}
    cols += [F.col(f"`{name}`").cast("string").alias(name) for name in raw.columns if name not in known]
    return raw.select(*cols)


def empty_gtfs_table(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ["feed", *GTFS_COLUMNS[table]]]
    )
    return spark.createDataFrame([], schema)


def read_gtfs_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One timetable table of all feeds, stored as Parquet with a ``feed`` column.

    A missing table reads as empty, as an optional GTFS file would.
    """
    if not path_exists(spark, path):
        return empty_gtfs_table(spark, table)
    return _conform(spark.read.parquet(path), table)


def read_gtfs_feed_folders(spark: SparkSession, feed_dirs: list[str], table: str) -> DataFrame:
    """One table of raw GTFS feed folders (``<dir>/<table>.txt``), tagged by folder name.

    Each feed is read on its own and the feeds are unioned by column name: one
    multi-file CSV read would align columns by position and silently mix them up when
    feeds order their columns differently. A feed lacking the file contributes nothing;
    a trips file without ``direction_id`` gets direction ``"0"``.
    """
    out = empty_gtfs_table(spark, table)
    for feed_dir in feed_dirs:
        path = f"{feed_dir.rstrip('/')}/{table}.txt"
        if not path_exists(spark, path):
            continue
        feed = feed_dir.rstrip("/").rsplit("/", 1)[-1]
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("encoding", "UTF-8")
            .option("escape", '"')  # a quote inside a quoted field is doubled
            .option("multiLine", True)
            .csv(path)
        )
        raw = raw.toDF(*(name.strip("\ufeff ") for name in raw.columns))
        if table == "trips" and "direction_id" not in raw.columns:
            raw = raw.withColumn("direction_id", F.lit("0"))
        out = out.unionByName(_conform(raw, table, F.lit(feed)), allowMissingColumns=True)
    return out


def write_gtfs_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each timetable table, feed column included, as ``gtfs_<table>.parquet``."""
    for table, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/gtfs_{table}.parquet")
