"""Streaming analyses run to completion over what has arrived (available-now trigger).

State and output live under the session's shared checkpoint folder, keyed by the
input paths, so running again resumes instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.session import work_path
from ridegap.sources import DataDir
from ridegap.sources.files import path_exists
from ridegap.sources.trips import MissingInputError
from ridegap.streaming import trips as S


def _inputs(spark: SparkSession, dd: DataDir) -> tuple[str | None, str | None]:
    """The trip inputs present in the folder; a missing family is accepted."""
    yellow = dd.yellow_path() if path_exists(spark, dd.yellow_path()) else None
    hail = dd.hail_path() if path_exists(spark, dd.hail_path()) else None
    if not yellow and not hail:
        raise MissingInputError(f"no trip files found in {dd.root!r}")
    return yellow, hail


def trips_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    dd = DataDir(spark, data_dir)
    yellow, hail = _inputs(spark, dd)
    base = work_path(spark, "trips_stream_ingest", str(yellow), str(hail))
    q = S.start_trip_ingest(S.stream_trips(spark, yellow, hail), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def zone_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    dd = DataDir(spark, data_dir)
    yellow, hail = _inputs(spark, dd)
    base = work_path(spark, "zone_demand_stream", str(yellow), str(hail))
    q = S.start_zone_demand(S.stream_trips(spark, yellow, hail), dd.lookup(), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return S.read_zone_demand(spark, f"{base}/table")
