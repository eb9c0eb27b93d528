"""Timetables by calendar date: which services run when, headways per date, and the rides
that left while no bus to their destination did.

A timetable lists a trip under its service day, which runs past midnight: ``25:10`` on a
Monday is ten past one on Tuesday by the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.timetable import leading_integer
from ridegap.operators.headways import period_counts, period_minutes

ADDED, REMOVED = "1", "2"
# In the order of ``dayofweek``, which counts from Sunday.
WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def calendar_date(text: Column) -> Column:
    """A ``YYYYMMDD`` text as a date, null when it is none."""
    return F.try_to_timestamp(F.trim(text), F.lit("yyyyMMdd")).cast("date")


def service_dates(calendar: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``feed, service_id, service_date``: every date on which a service runs, once.

    A service runs on the weekdays of its date range, but for the dates removed, and on
    every date added; one without a calendar row runs on added dates alone.
    """
    first, last = calendar_date(F.col("start_date")), calendar_date(F.col("end_date"))
    days = F.when(first <= last, F.sequence(first, last))
    regular = calendar.select("feed", "service_id", F.array(*WEEKDAYS).alias("_runs"), F.explode(days).alias("service_date"))
    regular = regular.where(F.get("_runs", F.dayofweek("service_date") - 1) == "1").drop("_runs")
    dated = exceptions.select("feed", "service_id", calendar_date(F.col("date")).alias("service_date"), "exception_type")
    keys = ["feed", "service_id", "service_date"]
    kept = regular.join(dated.where(F.col("exception_type") == REMOVED), keys, "left_anti")
    added = dated.where((F.col("exception_type") == ADDED) & F.col("service_date").isNotNull())
    return kept.unionByName(added.select(*keys)).distinct()


def dated_headways(departures: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips and peak and off-peak headways per route, direction and service date.

    ``departures`` are trips with their first hour. They are counted per service and hour
    before they meet the service's dates, so no trip is repeated for each date.
    """
    route = ["feed", "route_id", "direction_id"]
    per_service = (
        departures.where(F.col("direction_id").isNotNull())
        .groupBy(*route, "service_id", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    per_hour = (
        per_service.join(dates, ["feed", "service_id"])
        .groupBy(*route, "service_date", "hour")
        .agg(F.sum("trips").alias("trips"))
    )
    per_date = per_hour.groupBy(*route, "service_date").agg(F.sum("trips").cast("long").alias("trips"), *period_counts())
    return per_date.select(*route, "service_date", "trips", *period_minutes())


def bus_starts(departures: DataFrame, dates: DataFrame, routes: DataFrame) -> DataFrame:
    """``feed, route_id, clock_date, clock_hour``: when trips of the given routes start, by the clock.

    Trips whose first departure has no readable hour are left out.
    """
    hour = leading_integer(F.col("departure_time"))
    per_service = (
        departures.join(routes.select("feed", "route_id"), ["feed", "route_id"], "left_semi")
        .select("feed", "route_id", "service_id", hour.alias("_h"))
        .where(F.col("_h").isNotNull())
        .distinct()
    )
    return (
        per_service.join(dates, ["feed", "service_id"])
        .select(
            "feed",
            "route_id",
            F.date_add("service_date", F.floor(F.col("_h") / 24).cast("int")).alias("clock_date"),
            F.pmod("_h", F.lit(24)).cast("int").alias("clock_hour"),
        )
        .distinct()
    )


def unserved_rides(rides: DataFrame, starts: DataFrame, route_zones: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per destination, its rides and those picked up in an hour without a bus start to it.

    ``rides`` hold ``do_location_id`` and ``pickup_datetime``, ``route_zones`` the zones each
    route covers. Rides before the first or after the last date with any bus start are left
    out. ``worst_hour`` has the most unserved rides, the earliest of equals.
    """
    span = starts.agg(F.min("clock_date").alias("first"), F.max("clock_date").alias("last")).first()
    served = (
        starts.join(route_zones.select("feed", "route_id", "location_id"), ["feed", "route_id"])
        .select(F.col("location_id").alias("do_location_id"), "clock_date", "clock_hour")
        .distinct()
        .withColumn("_bus", F.lit(True))
    )
    day = F.to_date("pickup_datetime")
    per_hour = (
        rides.where(day.between(F.lit(span["first"]), F.lit(span["last"])))
        .groupBy("do_location_id", day.alias("clock_date"), F.hour("pickup_datetime").alias("clock_hour"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .join(served, ["do_location_id", "clock_date", "clock_hour"], "left")
    )
    left_out = F.when(F.col("_bus").isNull(), F.col("rides")).otherwise(0)
    by_hour = per_hour.groupBy("do_location_id", "clock_hour").agg(F.sum("rides").alias("rides"), F.sum(left_out).alias("unserved"))
    worst = F.max(F.when(F.col("unserved") > 0, F.struct("unserved", (-F.col("clock_hour")).alias("_later"))))
    per_zone = by_hour.groupBy("do_location_id").agg(
        F.sum("rides").cast("long").alias("rides"), F.sum("unserved").cast("long").alias("unserved"), worst.alias("_worst")
    )
    names = lookup.select(F.col("location_id").alias("do_location_id"), "zone", "borough")
    return per_zone.join(names, "do_location_id", "left").select(
        "do_location_id",
        "zone",
        "borough",
        "rides",
        "unserved",
        (F.col("unserved") / F.col("rides")).alias("unserved_share"),
        (-F.col("_worst._later")).cast("int").alias("worst_hour"),
    )
