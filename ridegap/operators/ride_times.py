"""Scheduled bus times and actual car times from the hub to each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.timetable import clock_seconds, sequence_number
from ridegap.functions.trips import wall_seconds
from ridegap.operators.demand import HUB_ZONE
from ridegap.operators.quantiles import exact_quantiles


def timed_stops(stop_times: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """``feed, trip_id, seq, arrival, departure, location_id`` in seconds of the service day.

    Stop times without an integer sequence, or at a stop in no zone, are left out.
    """
    zones = stop_zones.where(F.col("location_id").isNotNull()).select("feed", "stop_id", "location_id").distinct()
    timed = stop_times.select(
        "feed",
        "trip_id",
        "stop_id",
        sequence_number(F.col("stop_sequence")).alias("seq"),
        clock_seconds(F.col("arrival_time")).alias("arrival"),
        clock_seconds(F.col("departure_time")).alias("departure"),
    ).where(F.col("seq").isNotNull())
    return timed.join(zones, ["feed", "stop_id"]).drop("stop_id")


def bus_rides(stops: DataFrame, hub_id: int = HUB_ZONE) -> DataFrame:
    """``feed, trip_id, location_id, seconds``: each trip's shortest ride from the hub to a zone.

    Every arrival meets the hub departures of its own trip that come earlier in sequence and
    not later in time, so loops and trips that call at the hub twice are right as well.
    """
    boarding = stops.where((F.col("location_id") == hub_id) & F.col("departure").isNotNull())
    boarding = boarding.select("feed", "trip_id", F.col("seq").alias("_seq"), F.col("departure").alias("_left")).distinct()
    arrivals = stops.where((F.col("location_id") != hub_id) & F.col("arrival").isNotNull())
    arrivals = arrivals.select("feed", "trip_id", "location_id", "seq", "arrival").distinct()
    ridden = arrivals.join(boarding, ["feed", "trip_id"]).where(
        (F.col("_seq") < F.col("seq")) & (F.col("_left") <= F.col("arrival"))
    )
    return ridden.groupBy("feed", "trip_id", "location_id").agg(F.min(F.col("arrival") - F.col("_left")).alias("seconds"))


def median_minutes(rides: DataFrame, name: str) -> DataFrame:
    """``location_id, <name>_trips, <name>_minutes``: count and median of ``seconds`` per zone."""
    values = rides.select("location_id", F.col("seconds").cast("double").alias("v"))
    return exact_quantiles(values, ["location_id"], [0.5]).select(
        "location_id", F.col("n").alias(f"{name}_trips"), (F.col("q") / 60).alias(f"{name}_minutes")
    )


def car_times(valid: DataFrame) -> DataFrame:
    """``location_id, car_trips, car_minutes`` of valid hub trips that end after they begin."""
    seconds = wall_seconds(F.col("dropoff_datetime")) - wall_seconds(F.col("pickup_datetime"))
    rides = valid.select(F.col("do_location_id").alias("location_id"), seconds.alias("seconds"))
    return median_minutes(rides.where(F.col("seconds") > 0), "car")


def bus_ride_times(rides: DataFrame, cars: DataFrame) -> DataFrame:
    """Median bus and car minutes per zone with any direct bus ride, and their ratio."""
    return median_minutes(rides, "bus").join(cars, "location_id", "left").select(
        "location_id",
        "bus_trips",
        "bus_minutes",
        F.coalesce("car_trips", F.lit(0)).cast("long").alias("car_trips"),
        "car_minutes",
        (F.col("bus_minutes") / F.col("car_minutes")).alias("time_ratio"),
    )
