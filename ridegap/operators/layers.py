"""Map layers: the data behind the gap map (zone status, demand bubbles, station
markers, route sketches) and a one-row audit of a run's coverage results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.operators.gaps import classify_transit

BUBBLE_SCALE = 800.0


def relative_demand(zones: DataFrame, demand: DataFrame, centroids: DataFrame, scale: float = BUBBLE_SCALE) -> DataFrame:
    """Bubble size per mapped zone with demand, the busiest mapped zone getting ``scale``.

    The maximum is a window over the mapped zones (at most one row per zone).
    """
    d = demand.select(F.col("do_location_id").alias("location_id"), "trip_count").where(F.col("trip_count") > 0)
    mapped = zones.select("location_id").join(d, on="location_id", how="inner").join(centroids, on="location_id", how="left")
    top = F.max("trip_count").over(Window.partitionBy())
    return mapped.select(
        "location_id",
        "trip_count",
        (F.col("trip_count") / top * F.lit(scale)).alias("bubble_size"),
        "cx",
        "cy",
    )


def zone_map_layer(
    zones: DataFrame,
    demand: DataFrame,
    routes_per_zone: DataFrame,
    station_coverage: DataFrame,
    centroids: DataFrame,
    hub_id: int,
) -> DataFrame:
    """Per mapped zone: demand, coverage flags and status from coverage alone."""
    d = demand.select(F.col("do_location_id").alias("location_id"), "trip_count")
    bus = routes_per_zone.select("location_id", F.lit(True).alias("_bus"))
    rail = station_coverage.select("location_id", "station_count")
    joined = (
        zones.select("location_id", "zone", "borough")
        .join(d, on="location_id", how="left")
        .join(bus, on="location_id", how="left")
        .join(rail, on="location_id", how="left")
        .join(centroids.select("location_id", "cx", "cy"), on="location_id", how="left")
    )
    has_bus = F.coalesce("_bus", F.lit(False))
    n_st = F.coalesce("station_count", F.lit(0)).cast("long")
    return joined.select(
        "location_id",
        "zone",
        "borough",
        F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
        has_bus.alias("has_bus_route"),
        (n_st > 0).alias("has_subway"),
        n_st.alias("station_count"),
        classify_transit(has_bus, n_st > 0).alias("transit_status"),
        (F.col("location_id") == F.lit(hub_id)).alias("is_hub"),
        "cx",
        "cy",
    )


def station_markers(zones: DataFrame, station_coverage: DataFrame, centroids: DataFrame) -> DataFrame:
    """Marker per mapped zone with stations: centroid and size ``15 * count + 20``."""
    cov = station_coverage.where(F.col("station_count") > 0).select("location_id", "station_count")
    return (
        zones.select("location_id")
        .join(cov, on="location_id", how="inner")
        .join(centroids.select("location_id", "cx", "cy"), on="location_id", how="left")
        .select(
            "location_id",
            "station_count",
            "cx",
            "cy",
            (F.col("station_count") * 15 + 20).cast("long").alias("marker_size"),
        )
    )


def route_sketches(coverage: DataFrame, centroids: DataFrame) -> DataFrame:
    """Polyline through the centroids of a route's zones, in zone id order (>= 2 zones)."""
    pts = coverage.select("feed", "route_id", "location_id").distinct().join(
        centroids.select("location_id", "cx", "cy"), on="location_id", how="inner"
    )
    per = pts.groupBy("feed", "route_id").agg(
        F.array_sort(F.collect_list(F.struct("location_id", F.col("cx").alias("x"), F.col("cy").alias("y")))).alias("_p")
    )
    return per.where(F.size("_p") >= 2).select(
        "feed",
        "route_id",
        F.size("_p").cast("int").alias("zone_count"),
        F.transform("_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("points"),
    )


def one_row(counts: dict[str, DataFrame]) -> DataFrame:
    """Combine single-value aggregates into one row (a pivot of a tiny union, no cross join)."""
    names = list(counts)
    parts = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("long").alias("value")) for name, df in counts.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    row = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return row.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def coverage_audit(
    stops: DataFrame,
    zones: DataFrame,
    station_coverage: DataFrame,
    hub_routes: DataFrame,
    route_zones: DataFrame,
    demand: DataFrame,
) -> DataFrame:
    mapped = demand.select(F.col("do_location_id").alias("location_id")).join(
        zones.select("location_id"), on="location_id", how="left_semi"
    )
    return one_row(
        {
            "stations": stops.where(F.col("location_type") == "1").agg(F.count_distinct("feed", "stop_id")),
            "boundary_zones": zones.agg(F.count(F.lit(1))),
            "zones_with_station": station_coverage.agg(F.count_if("has_subway")),
            "hub_routes": hub_routes.agg(F.count(F.lit(1))),
            "bus_covered_zones": route_zones.agg(F.count_distinct("location_id")),
            "demand_zones": demand.agg(F.count(F.lit(1))),
            "demand_zones_mapped": mapped.agg(F.count(F.lit(1))),
        }
    )
