"""A folder of input tables, one Parquet dataset per table name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridegap.sources import gtfs, lookup, trips, zones
from ridegap.sources.files import matching_paths, path_exists


@dataclass(frozen=True)
class DataDir:
    """A folder of input tables ``<name>.parquet`` (a file or a folder of files), or of raw files.

    The trip tables are ``yellow_trips`` and ``hail_trips``, or monthly files under their
    published names (``yellow_tripdata_*``, ``fhvhv_tripdata_*``); the zone tables
    ``zone_lookup`` and ``zone_shapes``, or a ``*zone_lookup*.csv`` and a ``*.geojson``;
    timetables ``gtfs_<table>`` with a ``feed`` column, or raw feed folders, which are
    ``feeds`` or else every folder in ``gtfs``.
    """

    spark: SparkSession
    root: str
    feeds: tuple[str, ...] = ()

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def yellow_path(self) -> str:
        return self._trips_path("yellow_trips", "yellow_tripdata_*")

    def hail_path(self) -> str:
        return self._trips_path("hail_trips", "fhvhv_tripdata_*")

    def _trips_path(self, table: str, monthly: str) -> str:
        path = self.path(table)
        if not path_exists(self.spark, path) and path_exists(self.spark, self.path(monthly)):
            return self.path(monthly)
        return path

    def trips(self, dropoff: bool = False) -> DataFrame:
        """Both trip layouts unified into the seven-column trip fact; see ``read_trips``."""
        return trips.read_trips(self.spark, self.yellow_path(), self.hail_path(), dropoff)

    def _raw_path(self, table: str, pattern: str) -> str:
        """The table's path, or that of the one raw file to read in its place."""
        path = self.path(table)
        raw = [] if path_exists(self.spark, path) else matching_paths(self.spark, f"{self.root.rstrip('/')}/{pattern}")
        if len(raw) > 1:
            raise ValueError(f"several files match {pattern!r} in {self.root!r}; keep one")
        return raw[0] if raw else path

    def lookup(self) -> DataFrame:
        return lookup.read_zone_lookup(self.spark, self._raw_path("zone_lookup", "*zone_lookup*.csv"))

    def zones_path(self) -> str:
        return self._raw_path("zone_shapes", "*.geojson")

    def zone_features(self) -> DataFrame:
        path = self.zones_path()
        if path.endswith(".geojson"):
            return zones.read_geojson_features(self.spark, path)
        return zones.read_zone_features(self.spark, path)

    def gtfs(self, table: str) -> DataFrame:
        path = self.path(f"gtfs_{table}")
        if self.feeds or not path_exists(self.spark, path):
            folders = list(self.feeds) or matching_paths(self.spark, f"{self.root.rstrip('/')}/gtfs/*")
            if folders:
                return gtfs.read_gtfs_feed_folders(self.spark, folders, table)
        return gtfs.read_gtfs_table(self.spark, path, table)
