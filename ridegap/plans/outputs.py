"""Jobs that write results: each runs one analysis and overwrites its output."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridegap.operators import zones as Z
from ridegap.operators.demand import HUB_ZONE
from ridegap.plans import demand, gaps, monthly, quality, transit
from ridegap.sources import DataDir, sinks
from ridegap.sources.feed_files import load_feed_files, read_feed_folders


def write_unified_trips(spark: SparkSession, data_dir: str, out: str) -> None:
    """The seven-column trip fact as a Parquet table."""
    sinks.write_table(demand.trips_unify(spark, data_dir), out)


def write_zone_demand(spark: SparkSession, data_dir: str, out: str, **options) -> None:
    """One headered CSV, ordered by trips descending then zone id."""
    sinks.write_csv(demand.zone_demand(spark, data_dir, **options), out, [F.desc("trip_count"), "do_location_id"])


def write_station_coverage(spark: SparkSession, data_dir: str, out: str) -> None:
    """One headered CSV of every lookup zone, ordered by zone id."""
    sinks.write_csv(transit.station_coverage(spark, data_dir), out, ["location_id"])


def write_zone_boundaries(spark: SparkSession, data_dir: str, out: str) -> None:
    """The projected boundary table plus the features left out and why."""
    features = DataDir(spark, data_dir).zone_features()
    sinks.write_table(Z.zone_boundaries(features), f"{out.rstrip('/')}/zones")
    sinks.write_csv(Z.quarantine(features), f"{out.rstrip('/')}/quarantine", ["feature_id"])


def write_od_gap_flows(spark: SparkSession, data_dir: str, out: str) -> None:
    """One headered CSV of unserved origin-destination flows, busiest first.

    At most one row per ordered pair of zones, so a single ordered part is written.
    """
    order = [F.desc("trip_count"), "pu_location_id", "do_location_id"]
    sinks.write_csv(gaps.od_gap_flows(spark, data_dir), out, order)


def write_gap_table(spark: SparkSession, data_dir: str, out: str, **options) -> None:
    """One headered CSV of every destination with its transit status and rank as a desert."""
    sinks.write_csv(gaps.ranked_gap_table(spark, data_dir, **options), out, [F.desc("trip_count"), "do_location_id"])


def write_monthly_demand(spark: SparkSession, data_dir: str, out: str, hub_id: int = HUB_ZONE) -> None:
    """The demand table by month, in which only months with new trip files are replaced."""
    monthly.refresh_monthly_demand(spark, data_dir, out, hub_id)


def write_feed_files(spark: SparkSession, data_dir: str | None, out: str, feeds: list[str]) -> None:
    """A table for every kind of file in the feed folders, and what their columns hold."""
    profile = load_feed_files(read_feed_folders(spark, feeds), f"{out.rstrip('/')}/tables")
    sinks.write_csv(profile, f"{out.rstrip('/')}/columns", ["feed", "table_name", "column_name"])


JOBS = {
    "gap_table": write_gap_table,
    "monthly_demand": write_monthly_demand,
    "feed_files": write_feed_files,
    "unified_trips": write_unified_trips,
    "zone_demand": write_zone_demand,
    "station_coverage": write_station_coverage,
    "zone_boundaries": write_zone_boundaries,
    "route_coverage": gaps.write_route_coverage,
    "transit_gap_report": gaps.write_transit_gap_report,
    "bus_gap_report": gaps.write_bus_gap_report,
    "od_gap_flows": write_od_gap_flows,
    "zone_map_layer": gaps.write_zone_map_layer,
    "gtfs_tables": quality.write_gtfs_ingest,
}

# The options that jobs take beside their folders. Jobs around one hub take those of ``Model``.
HUB_JOBS = ["gap_table", "zone_demand", "route_coverage", "transit_gap_report", "bus_gap_report", "zone_map_layer"]
OPTIONS = {
    **dict.fromkeys(HUB_JOBS, {"hub_id", "outlier_pct", "feeds"}),
    "monthly_demand": {"hub_id"},
    "feed_files": {"feeds"},
    "gtfs_tables": {"feeds"},
}


__all__ = ["JOBS", "OPTIONS"]
