"""Transit coverage of zones: rail stations inside zones and bus routes through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.projection import NY_LONG_ISLAND_FT, LambertConformalConic
from ridegap.operators.demand import HUB_ZONE
from ridegap.operators.spatial import ZoneIndex, paths_touching_zones, points_in_zones

STATION_TYPE = "1"


def stop_points(stops: DataFrame, proj: LambertConformalConic = NY_LONG_ISLAND_FT) -> DataFrame:
    """Stops with ``lon, lat`` as doubles and their projected ``x, y``; null if not numbers."""
    lon = F.col("stop_lon").try_cast("double")
    lat = F.col("stop_lat").try_cast("double")
    x, y = proj.project(lon, lat)
    return stops.select(
        "feed", "stop_id", "stop_name", "location_type", lon.alias("lon"), lat.alias("lat"), x.alias("x"), y.alias("y")
    )


def subway_stations(stops: DataFrame, proj: LambertConformalConic = NY_LONG_ISLAND_FT) -> DataFrame:
    """Parent stations (``location_type`` exactly ``"1"``) with projected coordinates."""
    stations = stops.where(F.col("location_type") == STATION_TYPE)
    return stop_points(stations, proj).select("feed", "stop_id", "stop_name", "lon", "lat", "x", "y")


def stations_in_zones(stations: DataFrame, index: ZoneIndex) -> DataFrame:
    return points_in_zones(stations, index, ["feed", "stop_id"])


def station_coverage(lookup: DataFrame, station_hits: DataFrame) -> DataFrame:
    """Every lookup zone with its count of distinct stations strictly inside it."""
    counts = station_hits.groupBy("location_id").agg(
        F.count_distinct("feed", "stop_id").alias("station_count")
    )
    out = lookup.join(counts, on="location_id", how="left").select(
        "location_id",
        "zone",
        "borough",
        F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
    )
    return out.select(
        "location_id", "zone", "borough", (F.col("station_count") > 0).alias("has_subway"), "station_count"
    )


def stop_zone_assignment(stops: DataFrame, index: ZoneIndex) -> DataFrame:
    """Every stop with the (smallest) id of a zone strictly containing it, else null."""
    pts = stop_points(stops)
    hits = points_in_zones(pts, index, ["feed", "stop_id"])
    first = hits.groupBy("feed", "stop_id").agg(F.min("location_id").alias("location_id"))
    return pts.select("feed", "stop_id", "location_type").join(first, on=["feed", "stop_id"], how="left")


def shape_zone_hits(segments: DataFrame, index: ZoneIndex) -> DataFrame:
    """``(feed, shape_id, location_id)``: zones a shape's line touches or crosses."""
    return paths_touching_zones(segments, index, ["feed", "shape_id"])


def owned(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """Attach owning routes to shape hits; shapes without an owner drop out."""
    return hits.join(owners.where(F.col("route_id").isNotNull()), on=["feed", "shape_id"], how="inner")


def route_pairs_from_hits(shape_hits: DataFrame, owners: DataFrame) -> DataFrame:
    """``(feed, route_id, location_id)`` from shape-zone hits and shape owners."""
    return owned(shape_hits, owners).select("feed", "route_id", "location_id").distinct()


def routes_touching(route_pairs: DataFrame, zone_id: int = HUB_ZONE) -> DataFrame:
    """Distinct routes with a line touching ``zone_id``."""
    return route_pairs.where(F.col("location_id") == F.lit(zone_id)).select("feed", "route_id").distinct()


def coverage_of_routes(route_pairs: DataFrame, routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones touched by the given routes, named from the boundary layer."""
    names = zones.select("location_id", "zone", "borough")
    return (
        route_pairs.join(routes.select("feed", "route_id"), on=["feed", "route_id"], how="left_semi")
        .join(names, on="location_id", how="inner")
        .select("feed", "route_id", "location_id", "zone", "borough")
    )


def route_stop_coverage(
    stop_times: DataFrame, trips: DataFrame, stop_zones: DataFrame, routes: DataFrame
) -> DataFrame:
    """Zones in which each given route has at least one scheduled stop, with the number
    of its distinct stops there.

    Stop times first meet the given routes' trips, which leaves few of them, and are then
    reduced to distinct route stops before they meet the (small) stop-zone table.
    """
    route_trips = trips.select("feed", "trip_id", "route_id").join(
        routes.select("feed", "route_id"), on=["feed", "route_id"], how="left_semi"
    )
    route_stops = stop_times.select("feed", "trip_id", "stop_id").join(route_trips, on=["feed", "trip_id"], how="inner").select(
        "feed", "route_id", "stop_id"
    ).distinct()
    located = route_stops.join(
        stop_zones.where(F.col("location_id").isNotNull()).select("feed", "stop_id", "location_id"),
        on=["feed", "stop_id"],
        how="inner",
    )
    return located.groupBy("feed", "route_id", "location_id").agg(
        F.count(F.lit(1)).cast("long").alias("stop_count")
    )


def routes_per_zone(coverage: DataFrame) -> DataFrame:
    """Distinct covering routes per zone; equal raw ids of two feeds count twice."""
    return coverage.groupBy("location_id").agg(
        F.count_distinct("feed", "route_id").cast("long").alias("bus_route_count")
    )


def routes_per_zone_from_records(records: DataFrame) -> DataFrame:
    """Routes per zone from nested route records: unnest ``covered_zones`` and count
    distinct (feed, route) per zone."""
    zones = records.select(
        F.col("gtfs_source").alias("feed"), "route_id", F.explode("covered_zones").alias("z")
    ).select("feed", "route_id", F.col("z.location_id").alias("location_id"))
    return routes_per_zone(zones)


def route_descriptions(routes: DataFrame, agency: DataFrame) -> DataFrame:
    """Display names and agency for every route row.

    Name: short name, else the raw id when null or empty. Long name: itself or ``''``.
    Agency: the feed's agency name for the route's agency id, else the raw agency id,
    else ``''``. Agency rows repeated within a feed are copies, so they are deduplicated
    before the join.
    """
    names = agency.select("feed", "agency_id", "agency_name").dropDuplicates(["feed", "agency_id"])
    joined = routes.join(names, on=["feed", "agency_id"], how="left")
    short = F.col("route_short_name")
    return joined.select(
        "feed",
        "route_id",
        F.when(short.isNull() | (short == ""), F.col("route_id")).otherwise(short).alias("route_name"),
        F.coalesce(F.col("route_long_name"), F.lit("")).alias("route_long_name"),
        F.coalesce(F.col("agency_name"), F.col("agency_id"), F.lit("")).alias("agency"),
    )


def route_coverage(
    routes: DataFrame,
    descriptions: DataFrame,
    coverage: DataFrame,
    headways: DataFrame,
) -> DataFrame:
    """One nested record per hub route: names, agency, feed, covered zones, headways.

    ``covered_zones`` is sorted by zone id; ``headway_min`` is null for routes without
    a representative headway. Records are ordered by the text ``feed::route_id``.
    """
    zones = coverage.groupBy("feed", "route_id").agg(
        F.array_sort(
            F.collect_set(F.struct("location_id", "zone", "borough"))
        ).alias("covered_zones")
    )
    desc = descriptions.dropDuplicates(["feed", "route_id"])
    hw = headways.select(
        "feed",
        "route_id",
        F.struct("peak", "offpeak", "by_hour").alias("headway_min"),
    )
    out = (
        routes.select("feed", "route_id")
        .join(desc, on=["feed", "route_id"], how="left")
        .join(zones, on=["feed", "route_id"], how="left")
        .join(hw, on=["feed", "route_id"], how="left")
    )
    return out.select(
        "route_id",
        F.coalesce("route_name", "route_id").alias("route_name"),
        F.coalesce("route_long_name", F.lit("")).alias("route_long_name"),
        F.coalesce("agency", F.lit("")).alias("agency"),
        F.col("feed").alias("gtfs_source"),
        F.coalesce("covered_zones", F.array().cast("array<struct<location_id:bigint,zone:string,borough:string>>")).alias("covered_zones"),
        "headway_min",
    ).orderBy(F.concat(F.col("gtfs_source"), F.lit("::"), F.col("route_id")))
