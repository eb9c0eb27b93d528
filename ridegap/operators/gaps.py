"""Gap analysis: demand joined with bus and rail coverage, status labels, summaries,
pivots and ranked candidate lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Transit status labels, in report column order.
STATUSES = ["both", "bus_only", "subway_only", "desert"]
# Zone names that are placeholders rather than places.
PLACEHOLDER_ZONES = ["Outside of NYC"]
TOP_N = 15


def classify_transit(has_bus: F.Column, has_subway: F.Column) -> F.Column:
    return (
        F.when(has_bus & has_subway, F.lit("both"))
        .when(has_bus, F.lit("bus_only"))
        .when(has_subway, F.lit("subway_only"))
        .otherwise(F.lit("desert"))
    )


def zone_gap_table(demand: DataFrame, routes_per_zone: DataFrame, station_coverage: DataFrame) -> DataFrame:
    """One row per demand row with bus and rail coverage and its transit status.

    Both coverage tables have one row per zone (bounded by the zone layer), so the
    planner broadcasts them.
    """
    bus = routes_per_zone.select(F.col("location_id").alias("do_location_id"), "bus_route_count")
    rail = station_coverage.select(F.col("location_id").alias("do_location_id"), "station_count")
    joined = (
        demand.select("do_location_id", "zone", "borough", "trip_count", "avg_fare")
        .join(bus, on="do_location_id", how="left")
        .join(rail, on="do_location_id", how="left")
    )
    bus_n = F.coalesce("bus_route_count", F.lit(0)).cast("long")
    rail_n = F.coalesce("station_count", F.lit(0)).cast("long")
    out = joined.select(
        "do_location_id",
        "zone",
        "borough",
        "trip_count",
        "avg_fare",
        (bus_n > 0).alias("has_bus_route"),
        bus_n.alias("bus_route_count"),
        (rail_n > 0).alias("has_subway"),
        rail_n.alias("station_count"),
    )
    return out.withColumn("transit_status", classify_transit(F.col("has_bus_route"), F.col("has_subway")))


def coverage_summary(gaps: DataFrame, label: F.Column, name: str) -> DataFrame:
    """Per label: named zones, all rows, total trips and the unweighted mean fare.

    ``avg_fare`` averages the zones' mean fares, each zone weighing the same.
    """
    return (
        gaps.groupBy(label.alias(name))
        .agg(
            F.count("zone").alias("zone_count"),
            F.count(F.lit(1)).alias("zone_rows"),
            F.sum("trip_count").cast("long").alias("total_trips"),
            F.avg("avg_fare").alias("avg_fare"),
        )
        .orderBy(F.col("total_trips").desc(), F.col(name))
    )


def coverage_summary_status(gaps: DataFrame) -> DataFrame:
    return coverage_summary(gaps, F.col("transit_status"), "transit_status")


def coverage_label(has_bus: F.Column) -> F.Column:
    return F.when(has_bus, F.lit("covered")).otherwise(F.lit("uncovered"))


def coverage_summary_bus(gaps: DataFrame) -> DataFrame:
    return coverage_summary(gaps, coverage_label(F.col("has_bus_route")), "coverage")


def borough_pivot(gaps: DataFrame, label: F.Column, values: list[str]) -> DataFrame:
    """Trips per borough split by ``label``; every value a column, zero when absent."""
    named = gaps.where(F.col("borough").isNotNull())
    sums = [
        F.sum(F.when(label == F.lit(v), F.col("trip_count")).otherwise(F.lit(0))).cast("long").alias(v)
        for v in values
    ]
    return named.groupBy("borough").agg(*sums)


def borough_status_pivot(gaps: DataFrame) -> DataFrame:
    return borough_pivot(gaps, F.col("transit_status"), STATUSES)


def borough_bus_pivot(gaps: DataFrame) -> DataFrame:
    return borough_pivot(gaps, coverage_label(F.col("has_bus_route")), ["covered", "uncovered"])


def named_place() -> F.Column:
    return F.col("zone").isNotNull() & ~F.col("zone").isin(PLACEHOLDER_ZONES)


def desert_zones(gaps: DataFrame) -> DataFrame:
    return gaps.where((F.col("transit_status") == "desert") & named_place()).select(
        "do_location_id", "zone", "borough", "trip_count", "avg_fare", "station_count"
    )


def _demand_order() -> list[F.Column]:
    return [F.col("trip_count").desc(), F.col("do_location_id").asc()]


def rank_by_demand(candidates: DataFrame) -> DataFrame:
    """Number rows 1..k by trips descending, ties broken by zone id (distinct ranks).

    Applied after a top-k limit, so the global window sees at most k rows.
    """
    w = Window.orderBy(*_demand_order())
    return candidates.withColumn("demand_rank", F.row_number().over(w).cast("int"))


def ranked_gap_table(gaps: DataFrame) -> DataFrame:
    """The gap table with ``demand_rank``, which numbers all deserts that are places.

    The window sees at most one row per zone.
    """
    desert = (F.col("transit_status") == "desert") & named_place()
    ranks = rank_by_demand(gaps.where(desert)).select("do_location_id", "demand_rank")
    return gaps.join(ranks, "do_location_id", "left")


def transit_gaps(gaps: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` deserts by demand; placeholders are removed before the limit."""
    top = (
        gaps.where((F.col("transit_status") == "desert") & named_place())
        .orderBy(*_demand_order())
        .limit(n)
    )
    return rank_by_demand(top).select(
        "demand_rank",
        "do_location_id",
        "zone",
        "borough",
        "trip_count",
        "avg_fare",
        "bus_route_count",
        "station_count",
    ).orderBy("demand_rank")


def bus_gaps(gaps: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` destinations without a hub bus route, limited *before* placeholders are
    dropped, so fewer than ``n`` rows may remain."""
    top = gaps.where(~F.col("has_bus_route")).orderBy(*_demand_order()).limit(n)
    return rank_by_demand(top.where(named_place())).select(
        "demand_rank", "do_location_id", "zone", "borough", "trip_count", "avg_fare"
    ).orderBy("demand_rank")


def priority_brief(ranked: DataFrame, n: int = 3) -> DataFrame:
    """One readable line per top-``n`` candidate."""
    line = F.format_string(
        "%s (%s): %s trips, average fare $%s, %s bus routes",
        F.col("zone"),
        F.col("borough"),
        F.format_number(F.col("trip_count"), 0),
        F.format_string("%.2f", F.col("avg_fare")),
        F.col("bus_route_count").cast("string"),
    )
    return ranked.where(F.col("demand_rank") <= n).select("demand_rank", "do_location_id", line.alias("line")).orderBy(
        "demand_rank"
    )


def bus_linked_pairs(od: DataFrame, route_zone_pairs: DataFrame) -> DataFrame:
    """Distinct ``(pu_location_id, do_location_id)`` of ``od`` that one bus route joins.

    Each pair meets only the routes touching its origin (a zone has tens of routes at
    most), then a semi-join keeps it when one of those routes also touches its
    destination. Routes' zones are never paired with each other, so the work grows with
    the pairs that have demand, not with the square of a route's zones.
    """
    pairs = route_zone_pairs.select("feed", "route_id", "location_id")
    via = od.select("pu_location_id", "do_location_id").join(
        pairs.withColumnRenamed("location_id", "pu_location_id"), on="pu_location_id", how="inner"
    )
    return (
        via.join(
            pairs.withColumnRenamed("location_id", "do_location_id"),
            on=["feed", "route_id", "do_location_id"],
            how="left_semi",
        )
        .select("pu_location_id", "do_location_id")
        .distinct()
    )


def hub_sweep_gaps(
    od: DataFrame,
    lookup: DataFrame,
    route_zone_pairs: DataFrame,
    station_coverage: DataFrame,
    mapped_zones: DataFrame,
    n: int = TOP_N,
) -> DataFrame:
    """The transit-gap ranking with every mapped origin zone as the hub.

    ``od`` holds per ``(pu_location_id, do_location_id)`` demand trimmed per origin and
    service. A destination has bus coverage from hub ``h`` when some route touching
    ``h`` also touches it. That is tested only for origin-destination pairs that have
    demand: each pair meets the routes touching its origin, then a semi-join keeps it
    if one of those routes touches its destination. No route's zones are paired with
    each other. Ranking is a window per hub over that hub's destinations (at most one
    row per zone).
    """
    hubs = mapped_zones.select(F.col("location_id").alias("pu_location_id"))
    demand = od.join(hubs, on="pu_location_id", how="left_semi")
    bus = bus_linked_pairs(demand, route_zone_pairs).withColumn("_bus", F.lit(True))
    rail = station_coverage.select(F.col("location_id").alias("do_location_id"), "has_subway")
    names = lookup.select(F.col("location_id").alias("do_location_id"), "zone")
    cand = (
        demand.join(names, on="do_location_id", how="left")
        .join(bus, on=["pu_location_id", "do_location_id"], how="left")
        .join(rail, on="do_location_id", how="left")
        .where(~F.coalesce("_bus", F.lit(False)) & ~F.coalesce("has_subway", F.lit(False)) & named_place())
    )
    w = Window.partitionBy("pu_location_id").orderBy(*_demand_order())
    ranked = cand.withColumn("demand_rank", F.row_number().over(w).cast("int")).where(F.col("demand_rank") <= n)
    return ranked.select(
        F.col("pu_location_id").alias("hub_location_id"),
        "demand_rank",
        "do_location_id",
        "zone",
        "trip_count",
        "avg_fare",
    )


def od_gap_flows(
    od: DataFrame,
    station_coverage: DataFrame,
    route_zone_pairs: DataFrame,
    mapped_zones: DataFrame,
) -> DataFrame:
    """Origin-destination flows that no rail and no single bus route serve.

    Keeps every pair of distinct, mapped, named zones with demand where neither end has
    a subway station and no bus route touches both ends: the cross-town links a planner
    would consider adding. ``od`` is the per-(origin, destination) demand trimmed per
    origin and service. Zone attributes come from the station coverage table (one row
    per lookup zone, so the planner broadcasts it). Rows are sorted by trips, busiest
    first, then by origin and destination id; the sort is distributed (range
    partitioned), not a single-task window.
    """
    zone_info = station_coverage.select("location_id", "zone", "borough", "has_subway")
    mapped = mapped_zones.select("location_id")
    ends = (
        zone_info.join(mapped, on="location_id", how="left_semi")
        .where(named_place() & ~F.col("has_subway"))
        .select("location_id", "zone", "borough")
    )
    origins = ends.select(
        F.col("location_id").alias("pu_location_id"), F.col("zone").alias("pu_zone"), F.col("borough").alias("pu_borough")
    )
    dests = ends.select(
        F.col("location_id").alias("do_location_id"), F.col("zone").alias("do_zone"), F.col("borough").alias("do_borough")
    )
    cand = (
        od.where(F.col("pu_location_id") != F.col("do_location_id"))
        .join(origins, on="pu_location_id", how="inner")
        .join(dests, on="do_location_id", how="inner")
    )
    linked = bus_linked_pairs(cand, route_zone_pairs)
    flows = cand.join(linked, on=["pu_location_id", "do_location_id"], how="left_anti")
    return flows.select(
        "pu_location_id",
        "pu_zone",
        "pu_borough",
        "do_location_id",
        "do_zone",
        "do_borough",
        "trip_count",
        "avg_fare",
        "fare_median",
    ).orderBy(F.col("trip_count").desc(), "pu_location_id", "do_location_id")
