"""Graphs over zones: how many bus rides a zone is away, and areas of adjoining zones.

Both loops work on tables of at most one row per zone or per route and zone. Each pass is
written out, so a lost executor repeats one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.operators.demand import HUB_ZONE
from ridegap.session import materialize


def rides_needed(route_zones: DataFrame, hub_id: int = HUB_ZONE) -> DataFrame:
    """``location_id, rides_needed``: the fewest routes that lead from the hub to each zone.

    A breadth-first search: each ride adds the zones of all routes that cover a zone reached
    by the ride before. Zones that no chain of routes reaches have no row.
    """
    pairs = materialize(route_zones.select("feed", "route_id", "location_id").distinct())
    start = pairs.sparkSession.range(hub_id, hub_id + 1).select(F.col("id").alias("location_id"), F.lit(0).alias("rides_needed"))
    reached = newest = start
    ride = 0
    while True:
        ride += 1
        routes = pairs.join(newest, "location_id", "left_semi").select("feed", "route_id").distinct()
        zones = pairs.join(routes, ["feed", "route_id"], "left_semi").select("location_id").distinct()
        newest = materialize(zones.join(reached, "location_id", "left_anti").withColumn("rides_needed", F.lit(ride)))
        if newest.isEmpty():
            return reached
        reached = reached.unionByName(newest)


def transfer_reach(rides: DataFrame, station_coverage: DataFrame, demand: DataFrame) -> DataFrame:
    """Every lookup zone with the bus rides it takes from the hub, its stations and its demand."""
    trips = demand.select(F.col("do_location_id").alias("location_id"), "trip_count")
    return (
        station_coverage.join(rides, "location_id", "left")
        .join(trips, "location_id", "left")
        .select(
            "location_id",
            "zone",
            "borough",
            "rides_needed",
            "station_count",
            F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
        )
    )


def connected_areas(zones: DataFrame, adjoining: DataFrame) -> DataFrame:
    """``location_id, area_id``: the smallest zone id reachable over adjoining zones.

    Only pairs with both ends in ``zones`` count. Each pass takes the smallest label among a
    zone and its neighbours, then that zone's own label, which halves long chains.
    """
    own = zones.select("location_id").distinct()
    pairs = adjoining.join(own, "location_id", "left_semi").join(
        own.withColumnRenamed("location_id", "near_id"), "near_id", "left_semi"
    )
    pairs = materialize(pairs.select("location_id", "near_id"))
    labels = materialize(own.withColumn("area_id", F.col("location_id")))
    while True:
        near = pairs.join(labels.withColumnRenamed("location_id", "near_id"), "near_id").select("location_id", "area_id")
        least = labels.unionByName(near).groupBy("location_id").agg(F.min("area_id").alias("area_id"))
        further = least.select(F.col("location_id").alias("area_id"), F.col("area_id").alias("_next"))
        after = materialize(least.join(further, "area_id").select("location_id", F.col("_next").alias("area_id")))
        if after.join(labels, ["location_id", "area_id"], "left_anti").isEmpty():
            return after
        labels = after


def desert_areas(deserts: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per area of adjoining transit deserts, ranked by the trips to all its zones.

    ``avg_fare`` is the mean over trips. The ranking window sees at most one row per zone.
    """
    per_area = (
        deserts.join(areas.withColumnRenamed("location_id", "do_location_id"), "do_location_id")
        .groupBy("area_id")
        .agg(
            F.sort_array(F.collect_list("do_location_id")).alias("location_ids"),
            F.sum("trip_count").cast("long").alias("trip_count"),
            (F.sum(F.col("avg_fare") * F.col("trip_count")) / F.sum("trip_count")).alias("avg_fare"),
        )
    )
    order = Window.orderBy(F.desc("trip_count"), "area_id")
    return per_area.withColumn("area_rank", F.row_number().over(order).cast("int"))
