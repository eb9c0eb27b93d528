"""Streams of arriving trip files: append-only ingest and a continuously updated
zone demand table, both restartable from their checkpoints.

Each input is a folder that receives Parquet files (or one file, watched through its
folder with a name filter). Progress lives in the checkpoint folder, so a stopped job
resumes with the next unseen file; the Parquet sink's commit log and the state store
make every input row count exactly once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegap.operators import demand as D
from ridegap.schemas import HAIL_TRIP_SCHEMA, YELLOW_TRIP_SCHEMA
from ridegap.sources.files import delete_folder, is_directory, make_dirs, matching_paths, path_exists
from ridegap.sources.trips import MissingInputError, normalize_hail, normalize_yellow

MAX_FILES_PER_BATCH = 256


def stream_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_trips(spark: SparkSession, yellow_path: str | None, hail_path: str | None) -> DataFrame:
    """Unified trip fact as a stream over the given trip inputs.

    A restarted query must see the same sources it was checkpointed with, so every
    given input takes part even before its first file arrives: a missing input path
    is created as an empty landing folder. At least one path must be given.
    """
    if not yellow_path and not hail_path:
        raise MissingInputError("no trip input given")
    frames = []
    for path, schema, normalize in (
        (yellow_path, YELLOW_TRIP_SCHEMA, normalize_yellow),
        (hail_path, HAIL_TRIP_SCHEMA, normalize_hail),
    ):
        if not path:
            continue
        if not path_exists(spark, path):
            make_dirs(spark, path)
        frames.append(normalize(stream_parquet(spark, path, schema)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def start_trip_ingest(trips: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the unified trips to a Parquet table exactly once per input row."""
    writer = trips.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def demand_state(trips: DataFrame, hub_id: int = D.HUB_ZONE, accuracy: int = 20_000) -> DataFrame:
    """Running per-destination aggregates of valid hub trips (no trimming).

    State is one row per destination: counts, sums and a bounded-size quantile sketch.
    """
    return (
        D.valid_hub_trips(trips, hub_id)
        .groupBy("do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("trip_distance").alias("total_distance_mi"),
            F.sum("fare_amount").alias("total_fare"),
            F.percentile_approx("fare_amount", 0.5, accuracy).alias("fare_median"),
        )
    )


def start_zone_demand(
    trips: DataFrame,
    lookup: DataFrame,
    table_path: str,
    checkpoint: str,
    hub_id: int = D.HUB_ZONE,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the current zone demand as trip files arrive.

    Each micro-batch writes the whole (zone-sized) result to a new folder in ``table_path``;
    ``read_zone_demand`` reads the newest complete one, so readers never meet a partly
    written table, and a batch replayed after a failure leaves the same rows. The version
    before the newest stays for readers that have begun; this run's older ones are removed.
    A new ``checkpoint`` needs a new ``table_path``.
    """
    spark = trips.sparkSession
    written: list[str] = []
    names = F.broadcast(lookup.select(F.col("location_id").alias("do_location_id"), "zone", "borough"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.join(names, on="do_location_id", how="left").select(
            "do_location_id",
            "zone",
            "borough",
            F.col("trip_count").cast("long").alias("trip_count"),
            (F.col("total_distance_mi") / F.col("trip_count")).alias("avg_distance_mi"),
            "total_distance_mi",
            (F.col("total_fare") / F.col("trip_count")).alias("avg_fare"),
            "total_fare",
            "fare_median",
        )
        version = f"{table_path.rstrip('/')}/{batch_id:012d}-{uuid.uuid4().hex}"
        out.coalesce(1).write.parquet(version)
        written.append(version)
        if len(written) > 2:
            delete_folder(spark, written.pop(0))

    writer = (
        demand_state(trips, hub_id)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_zone_demand(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table that ``start_zone_demand`` keeps."""
    complete = matching_paths(spark, f"{table_path.rstrip('/')}/*/_SUCCESS")
    if not complete:
        raise MissingInputError(f"no zone demand published yet in {table_path!r}")
    return spark.read.parquet(max(complete).rsplit("/", 1)[0])
