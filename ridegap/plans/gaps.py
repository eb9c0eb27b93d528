"""Gap analyses: transit status per destination, summaries, rankings and map layers.

``options`` are those of ``Model``: the hub zone and the outlier percentage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.operators import coverage as C
from ridegap.operators import gaps as G
from ridegap.operators import layers as L
from ridegap.plans.model import Model
from ridegap.session import materialize
from ridegap.sources import sinks


def _gaps(m: Model) -> DataFrame:
    return G.zone_gap_table(m.demand, m.routes_per_zone, m.station_coverage)


def zone_gap_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return _gaps(Model(spark, data_dir, **options))


def ranked_gap_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The gap table with its transit deserts ranked; the folder may hold raw files."""
    return G.ranked_gap_table(materialize(_gaps(Model(spark, data_dir, **options))))


def coverage_summary_status(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.coverage_summary_status(_gaps(Model(spark, data_dir, **options)))


def coverage_summary_bus(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.coverage_summary_bus(_gaps(Model(spark, data_dir, **options)))


def borough_status_pivot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.borough_status_pivot(_gaps(Model(spark, data_dir, **options)))


def borough_bus_pivot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.borough_bus_pivot(_gaps(Model(spark, data_dir, **options)))


def desert_zones(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.desert_zones(_gaps(Model(spark, data_dir, **options)))


def transit_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.transit_gaps(_gaps(Model(spark, data_dir, **options)))


def bus_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.bus_gaps(_gaps(Model(spark, data_dir, **options)))


def priority_brief(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return G.priority_brief(G.transit_gaps(_gaps(Model(spark, data_dir, **options))))


def write_transit_gap_report(spark: SparkSession, data_dir: str, out_dir: str, **options) -> None:
    """Ranked candidates plus the status summary and borough pivot side outputs."""
    g = materialize(_gaps(Model(spark, data_dir, **options)))
    out = out_dir.rstrip("/")
    sinks.write_csv(G.transit_gaps(g), f"{out}/transit_gaps", ["demand_rank"])
    sinks.write_csv(
        G.coverage_summary_status(g), f"{out}/coverage_summary_status", [F.desc("total_trips"), "transit_status"]
    )
    sinks.write_csv(G.borough_status_pivot(g), f"{out}/borough_status_pivot", ["borough"])


def write_bus_gap_report(spark: SparkSession, data_dir: str, out_dir: str, **options) -> None:
    """Bus-only ranking plus the covered/uncovered summary and borough pivot."""
    g = materialize(_gaps(Model(spark, data_dir, **options)))
    out = out_dir.rstrip("/")
    sinks.write_csv(G.bus_gaps(g), f"{out}/bus_gaps", ["demand_rank"])
    sinks.write_csv(G.coverage_summary_bus(g), f"{out}/coverage_summary_bus", [F.desc("total_trips"), "coverage"])
    sinks.write_csv(G.borough_bus_pivot(g), f"{out}/borough_bus_pivot", ["borough"])


def gap_table_from_results(spark: SparkSession, demand_csv: str, routes_json: str, stations_csv: str) -> DataFrame:
    """The gap table from previously written demand, route coverage and station files."""
    from ridegap.sources.results import read_route_coverage, read_station_coverage, read_zone_demand

    demand_df = read_zone_demand(spark, demand_csv)
    routes = C.routes_per_zone_from_records(read_route_coverage(spark, routes_json))
    return G.zone_gap_table(demand_df, routes, read_station_coverage(spark, stations_csv))


def hub_sweep_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return G.hub_sweep_gaps(m.od_demand, m.lookup, m.route_pairs, m.station_coverage, m.zones)


def od_gap_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between zones that neither rail nor a single bus route serves, per pair."""
    m = Model(spark, data_dir)
    return G.od_gap_flows(m.od_demand, m.station_coverage, m.route_pairs, m.zones)


def relative_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    m = Model(spark, data_dir, **options)
    return L.relative_demand(m.zones, m.demand, m.centroids)


def zone_map_layer(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    m = Model(spark, data_dir, **options)
    return L.zone_map_layer(m.zones, m.demand, m.routes_per_zone, m.station_coverage, m.centroids, m.hub_id)


def write_zone_map_layer(spark: SparkSession, data_dir: str, path: str, **options) -> None:
    """The map layer as GeoJSON features carrying each zone's polygons."""
    m = Model(spark, data_dir, **options)
    layer = L.zone_map_layer(m.zones, m.demand, m.routes_per_zone, m.station_coverage, m.centroids, m.hub_id)
    sinks.write_geojson_features(layer.join(m.zones.select("location_id", "polygons"), "location_id"), "polygons", path)


def station_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return L.station_markers(m.zones, m.station_coverage, m.centroids)


def route_sketches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    m = Model(spark, data_dir, **options)
    return L.route_sketches(m.route_zones, m.centroids)


def coverage_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    m = Model(spark, data_dir, **options)
    return L.coverage_audit(m.gtfs("stops"), m.zones, m.station_coverage, m.hub_routes, m.route_zones, m.demand)


def write_route_coverage(spark: SparkSession, data_dir: str, path: str, **options) -> None:
    """Hub route records as one JSON array ordered by ``feed::route_id``."""
    m = Model(spark, data_dir, **options)
    rc = C.route_coverage(m.hub_routes, m.descriptions, m.route_zones, m.representative)
    sinks.write_json_array(rc, path, [F.concat("gtfs_source", F.lit("::"), "route_id")])
