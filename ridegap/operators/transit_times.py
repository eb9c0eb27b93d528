"""Earliest arrivals by public transit over one day's timetable, with changes and walks.

The search goes ride by ride: each pass boards every trip that a rider can catch with one ride
more than before. It ends when no stop is reached earlier, usually after a few rides.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.timetable import clock_seconds, sequence_number
from ridegap.operators.demand import HUB_ZONE
from ridegap.session import materialize

WALK_FEET = 1320.0
FEET_PER_SECOND = 4.0
NO_PICKUP = "1"
STOP, TRIP = ["feed", "stop_id"], ["feed", "trip_id"]


def times_on(day: datetime.date, stop_times: DataFrame, trips: DataFrame, dates: DataFrame, stops: DataFrame) -> DataFrame:
    """``feed, trip_id, stop_id, seq, arrival, departure`` of the trips that run on ``day``.

    ``departure`` is null where nobody may board. Stop times without an integer sequence or at
    an unknown stop are left out.
    """
    services = dates.where(F.col("service_date") == F.lit(day))
    running = trips.join(services, ["feed", "service_id"], "left_semi")
    boards = F.coalesce(F.col("pickup_type") != NO_PICKUP, F.lit(True))
    timed = stop_times.select(
        *TRIP,
        "stop_id",
        sequence_number(F.col("stop_sequence")).alias("seq"),
        clock_seconds(F.col("arrival_time")).alias("arrival"),
        F.when(boards, clock_seconds(F.col("departure_time"))).alias("departure"),
    ).where("seq IS NOT NULL AND (arrival IS NOT NULL OR departure IS NOT NULL)")
    return timed.join(running, TRIP, "left_semi").join(stops, STOP, "left_semi")


def walks(points: DataFrame, feet: float = WALK_FEET) -> DataFrame:
    """``feed, stop_id, to_feed, to_stop_id, seconds`` for stops ``x, y`` at most ``feet`` apart.

    Stops meet those in their own and the eight surrounding squares of side ``feet``.
    """
    known = points.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))).select(*STOP, "x", "y").distinct()
    cx, cy = F.floor(F.col("x") / feet), F.floor(F.col("y") / feet)
    near = F.sequence(F.lit(-1), F.lit(1))
    around = F.flatten(F.transform(near, lambda i: F.transform(near, lambda j: F.struct((cx + i).alias("cx"), (cy + j).alias("cy")))))
    ends = known.select(F.col("feed").alias("to_feed"), F.col("stop_id").alias("to_stop_id"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.inline(around))
    apart = F.sqrt((F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2)
    pairs = known.select("*", cx.alias("cx"), cy.alias("cy")).join(ends, ["cx", "cy"]).withColumn("_feet", apart)
    return pairs.where(F.col("_feet") <= feet).select(*STOP, "to_feed", "to_stop_id", (F.col("_feet") / FEET_PER_SECOND).alias("seconds"))


def earliest_arrivals(times: DataFrame, walking: DataFrame, starts: DataFrame, leave: int) -> DataFrame:
    """``feed, stop_id, arrival``: the earliest arrival of a ride at each stop, in seconds of the day.

    A rider waits at all of ``starts`` from second ``leave``. After a ride they board at the same
    stop or walk once to another. Within a trip, a stop is reached if the rider could board
    earlier in sequence, at a departure not after the arrival; a running minimum tells.
    """
    times, walking = materialize(times), materialize(walking)
    starts = materialize(starts.select(*STOP, F.lit(float(leave)).alias("ready")).distinct())
    before = Window.partitionBy(*TRIP).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    boarded = F.min(F.when(F.col("departure") >= F.col("ready"), F.col("departure"))).over(before)
    ready, known = starts, None
    while True:
        ridden = times.join(ready, STOP, "left").select(*STOP, "arrival", boarded.alias("_left")).where("_left <= arrival")
        arrivals = materialize(ridden.groupBy(*STOP).agg(F.min("arrival").alias("arrival")))
        if known is not None and arrivals.join(known, [*STOP, "arrival"], "left_anti").isEmpty():
            return arrivals
        known = arrivals
        on_foot = arrivals.join(walking, STOP).select(
            F.col("to_feed").alias("feed"), F.col("to_stop_id").alias("stop_id"), (F.col("arrival") + F.col("seconds")).alias("ready")
        )
        changes = arrivals.select(*STOP, F.col("arrival").cast("double").alias("ready")).unionByName(on_foot)
        ready = changes.unionByName(starts).groupBy(*STOP).agg(F.min("ready").alias("ready"))


def transit_travel_times(
    zones: DataFrame, arrivals: DataFrame, stop_zones: DataFrame, cars: DataFrame, leave: int, hub_id: int = HUB_ZONE
) -> DataFrame:
    """Every mapped zone with the minutes to it by transit, null if out of reach, and by car."""
    first = arrivals.join(stop_zones, STOP).groupBy("location_id").agg(F.min("arrival").alias("arrival"))
    minutes = F.when(F.col("location_id") == hub_id, 0.0).otherwise((F.col("arrival") - leave) / 60)
    return (
        zones.select("location_id")
        .join(first, "location_id", "left")
        .join(cars, "location_id", "left")
        .select("location_id", minutes.alias("transit_minutes"), F.coalesce("car_trips", F.lit(0)).cast("long").alias("car_trips"), "car_minutes")
    )
