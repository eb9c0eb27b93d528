"""Scheduled headways from timetables: first departures, Monday filtering, hourly and
peak/off-peak rates, and one representative direction per route.

Every grouping key starts with ``feed``: raw ids of different feeds never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.timetable import (
    PEAK_HOURS,
    headway_minutes,
    is_peak,
    sequence_number,
    service_hour,
    service_minutes,
)


def first_departures(stop_times: DataFrame) -> DataFrame:
    """Per ``(feed, trip_id)``: the departure text of its first timed stop and its hour.

    "First" is the smallest integer ``stop_sequence`` among rows with a time; null or
    non-integer sequences rank last; equal ranks take the smallest text. Computed as a
    ``min`` over a sortable struct, which Spark aggregates partially before the shuffle.
    """
    seq = sequence_number(F.col("stop_sequence"))
    rank_key = F.struct(
        seq.isNull().alias("_no_seq"),
        seq.alias("_seq"),
        F.col("departure_time").alias("departure_time"),
    )
    firsts = stop_times.groupBy("feed", "trip_id").agg(
        F.min(F.when(F.col("departure_time").isNotNull(), rank_key)).alias("_first")
    )
    dep = F.col("_first.departure_time")
    return firsts.select("feed", "trip_id", dep.alias("departure_time"), service_hour(dep).cast("int").alias("hour"))


def trip_departures(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips that have stop times, with route, direction, service, first hour and the text
    of the first departure."""
    firsts = first_departures(stop_times)
    return trips.join(firsts, on=["feed", "trip_id"], how="inner").select(
        "feed", "trip_id", "route_id", "direction_id", "service_id", "hour", "departure_time"
    )


def monday_services(calendar: DataFrame) -> DataFrame:
    return calendar.where(F.col("monday") == "1").select("feed", "service_id").distinct()


def weekday_trips(departures: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per route and direction, the trips of Monday services, or all its trips when it
    has none. Every Monday service is pooled; date ranges are not consulted.
    """
    d = departures.where(F.col("direction_id").isNotNull())
    monday = monday_services(calendar).withColumn("_monday", F.lit(True))
    flagged = d.join(monday, on=["feed", "service_id"], how="left").withColumn(
        "_monday", F.coalesce("_monday", F.lit(False))
    )
    keys = ["feed", "route_id", "direction_id"]
    any_monday = flagged.groupBy(*keys).agg(F.max("_monday").alias("_any_monday"))
    return (
        flagged.join(any_monday, on=keys, how="inner")
        .where(F.col("_monday") | ~F.col("_any_monday"))
        .select(*departures.columns)
    )


def hourly_trip_counts(weekday: DataFrame) -> DataFrame:
    """Trips per route, direction and hour (null hour kept as its own group)."""
    return weekday.groupBy("feed", "route_id", "direction_id", "hour").agg(
        F.count(F.lit(1)).alias("trips")
    )


def hourly_headways(weekday: DataFrame) -> DataFrame:
    counts = hourly_trip_counts(weekday).where(F.col("hour").isNotNull())
    return counts.select(
        "feed",
        "route_id",
        "direction_id",
        F.col("hour").cast("int").alias("hour"),
        F.col("trips").cast("long").alias("trips"),
        headway_minutes(F.lit(1), F.col("trips")).alias("headway_min"),
    )


def period_counts(peak_hours: list[int] | None = None) -> list[Column]:
    """Aggregates over hourly trip counts: trips and hours served in and off the peak."""
    hour = F.col("hour")
    peak = is_peak(hour, peak_hours or PEAK_HOURS)
    return [
        F.sum(F.when(peak, F.col("trips")).otherwise(0)).alias("_tp"),
        F.count_if(peak).alias("_hp"),
        F.sum(F.when(~peak, F.col("trips")).otherwise(0)).alias("_to"),
        F.count_if(~peak & hour.isNotNull()).alias("_ho"),
    ]


def period_minutes() -> list[Column]:
    """``peak`` and ``offpeak`` headways from the aggregates of ``period_counts``."""
    return [
        F.when(F.col("_hp") > 0, headway_minutes(F.col("_hp"), F.col("_tp"))).alias("peak"),
        F.when(F.col("_ho") > 0, headway_minutes(F.col("_ho"), F.col("_to"))).alias("offpeak"),
    ]


def period_headways(weekday: DataFrame, peak_hours: list[int] | None = None) -> DataFrame:
    """Peak and off-peak headway (``60 * hours served / trips``) and the hourly map.

    Trips with no hour count as off-peak trips but add no off-peak hour. Only
    route-directions with at least one known hour get a row.
    """
    counts = hourly_trip_counts(weekday)
    hour = F.col("hour")
    known = hour.isNotNull()
    per = counts.groupBy("feed", "route_id", "direction_id").agg(
        *period_counts(peak_hours),
        F.count_if(known).alias("_known"),
        F.map_from_entries(
            F.array_sort(
                F.collect_list(
                    F.when(known, F.struct(hour.cast("int").alias("k"), headway_minutes(F.lit(1), F.col("trips")).alias("v")))
                )
            )
        ).alias("by_hour"),
    )
    return per.where(F.col("_known") > 0).select(
        "feed",
        "route_id",
        "direction_id",
        *period_minutes(),
        "by_hour",
    )


def representative_headways(periods: DataFrame) -> DataFrame:
    """One direction per route: ``"0"`` when present, else the smallest direction text."""
    choice = F.struct((F.col("direction_id") != "0").alias("_not_zero"), F.col("direction_id").alias("_dir"))
    picked = periods.groupBy("feed", "route_id").agg(
        F.min_by(F.struct("direction_id", "peak", "offpeak", "by_hour"), choice).alias("r")
    )
    return picked.select(
        "feed",
        "route_id",
        F.col("r.direction_id").alias("direction_id"),
        F.col("r.peak").alias("peak"),
        F.col("r.offpeak").alias("offpeak"),
        F.col("r.by_hour").alias("by_hour"),
    )


def service_span(weekday: DataFrame) -> DataFrame:
    """First and last scheduled departure and the hours between them, per route and
    direction, over the trips kept by ``weekday_trips``.

    Times are compared as service-day minutes, so departures after midnight (``24:30``)
    count as late, not early. Trips whose first departure has no readable time are
    left out; ties pick the smallest text.
    """
    mins = service_minutes(F.col("departure_time"))
    timed = weekday.select("feed", "route_id", "direction_id", "departure_time", mins.alias("_m")).where(
        F.col("_m").isNotNull()
    )
    per = timed.groupBy("feed", "route_id", "direction_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.min(F.struct("_m", "departure_time")).alias("_first"),
        F.min(F.struct((-F.col("_m")).alias("_k"), "departure_time")).alias("_last"),
    )
    return per.select(
        "feed",
        "route_id",
        "direction_id",
        "trips",
        F.col("_first.departure_time").alias("first_departure"),
        F.col("_last.departure_time").alias("last_departure"),
        ((-F.col("_last._k") - F.col("_first._m")) / F.lit(60.0)).alias("span_hours"),
    )
