"""Data-quality accounting for timetable feeds and row counts of loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.timetable import leading_integer, sequence_number


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(feed, table_name, row_count)`` for every feed that has rows in a table."""
    parts = [
        df.groupBy("feed").agg(F.count(F.lit(1)).alias("row_count")).select(
            "feed", F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gtfs_quality_report(trips: DataFrame, stop_times: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per feed: timetable rows the headway rules treat as missing or malformed."""
    dep = F.col("departure_time")
    lead = leading_integer(dep)
    st = stop_times.groupBy("feed").agg(
        F.count(F.lit(1)).alias("stop_time_rows"),
        F.count_if(dep.isNull()).alias("null_departures"),
        F.count_if(dep.isNotNull() & lead.isNull()).alias("bad_departures"),
        F.count_if(lead >= 24).alias("late_departures"),
        F.count_if(sequence_number(F.col("stop_sequence")).isNull()).alias("bad_sequences"),
    )
    repeats = (
        stop_times.groupBy(*stop_times.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("feed")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_stop_times"))
    )
    timed = stop_times.select("feed", "trip_id").distinct()
    shape_ids = shapes.select("feed", "shape_id").distinct()
    no_times = trips.join(timed, on=["feed", "trip_id"], how="left_anti").groupBy("feed").agg(
        F.count(F.lit(1)).alias("trips_without_stop_times")
    )
    no_shape = (
        trips.join(shape_ids.withColumn("_has", F.lit(True)), on=["feed", "shape_id"], how="left")
        .where(F.col("_has").isNull())
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("trips_without_shape"))
    )
    n_trips = trips.groupBy("feed").agg(F.count(F.lit(1)).alias("trips"))
    feeds = trips.select("feed").union(stop_times.select("feed")).distinct()
    out = feeds
    for part in (st, repeats, n_trips, no_times, no_shape):
        out = out.join(part, on="feed", how="left")
    cols = [
        "stop_time_rows",
        "null_departures",
        "bad_departures",
        "late_departures",
        "bad_sequences",
        "repeated_stop_times",
        "trips",
        "trips_without_stop_times",
        "trips_without_shape",
    ]
    return out.select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
