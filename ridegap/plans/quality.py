"""Ingest and data-quality analyses over the timetable feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.operators import quality as Q
from ridegap.schemas import GTFS_TABLES
from ridegap.sources import DataDir
from ridegap.sources.files import path_exists
from ridegap.sources.gtfs import read_gtfs_feed_folders, write_gtfs_tables
from ridegap.sources.trips import MissingInputError


def gtfs_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dd = DataDir(spark, data_dir)
    return {t: dd.gtfs(t) for t in GTFS_TABLES}


def gtfs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and table of the loaded timetable tables."""
    return Q.table_row_counts(gtfs_tables(spark, data_dir))


def write_gtfs_ingest(
    spark: SparkSession, data_dir: str | None, out_dir: str, feeds: list[str] | None = None
) -> None:
    """Timetable tables as Parquet, from raw feed folders if given, else from ``data_dir``."""
    for feed_dir in feeds or []:
        if not path_exists(spark, feed_dir):
            raise MissingInputError(f"feed folder not found: {feed_dir!r}")
    if feeds:
        tables = {t: read_gtfs_feed_folders(spark, feeds, t) for t in GTFS_TABLES}
    else:
        tables = gtfs_tables(spark, data_dir)
    write_gtfs_tables(tables, out_dir)


def gtfs_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dd = DataDir(spark, data_dir)
    return Q.gtfs_quality_report(dd.gtfs("trips"), dd.gtfs("stop_times"), dd.gtfs("shapes"))


# Reference SQL (DuckDB dialect) over the raw timetable tables.
GTFS_INGEST_SQL = """
SELECT feed, 'agency' AS table_name, COUNT(*) AS row_count FROM gtfs_agency GROUP BY 1
UNION ALL SELECT feed, 'routes', COUNT(*) FROM gtfs_routes GROUP BY 1
UNION ALL SELECT feed, 'calendar', COUNT(*) FROM gtfs_calendar GROUP BY 1
UNION ALL SELECT feed, 'trips', COUNT(*) FROM gtfs_trips GROUP BY 1
UNION ALL SELECT feed, 'stop_times', COUNT(*) FROM gtfs_stop_times GROUP BY 1
UNION ALL SELECT feed, 'shapes', COUNT(*) FROM gtfs_shapes GROUP BY 1
UNION ALL SELECT feed, 'stops', COUNT(*) FROM gtfs_stops GROUP BY 1
"""

GTFS_QUALITY_REPORT_SQL = """
WITH st AS (
  SELECT feed, COUNT(*) AS stop_time_rows,
         COUNT(*) FILTER (WHERE departure_time IS NULL) AS null_departures,
         COUNT(*) FILTER (WHERE departure_time IS NOT NULL
                          AND TRY_CAST(trim(split_part(departure_time, ':', 1)) AS INTEGER) IS NULL) AS bad_departures,
         COUNT(*) FILTER (WHERE TRY_CAST(trim(split_part(departure_time, ':', 1)) AS INTEGER) >= 24) AS late_departures,
         COUNT(*) FILTER (WHERE TRY_CAST(trim(stop_sequence) AS INTEGER) IS NULL) AS bad_sequences
  FROM gtfs_stop_times GROUP BY 1),
rep AS (SELECT feed, SUM(n - 1) AS repeated_stop_times FROM (
          SELECT feed, COUNT(*) AS n FROM gtfs_stop_times
          GROUP BY feed, trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, timepoint) g
        GROUP BY 1),
tr AS (SELECT t.feed, COUNT(*) AS trips,
              COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM gtfs_stop_times s
                                                 WHERE s.feed = t.feed AND s.trip_id = t.trip_id)) AS trips_without_stop_times,
              COUNT(*) FILTER (WHERE t.shape_id IS NULL OR NOT EXISTS (SELECT 1 FROM gtfs_shapes h
                                                 WHERE h.feed = t.feed AND h.shape_id = t.shape_id)) AS trips_without_shape
       FROM gtfs_trips t GROUP BY 1),
feeds AS (SELECT feed FROM gtfs_trips UNION SELECT feed FROM gtfs_stop_times)
SELECT f.feed,
       coalesce(st.stop_time_rows, 0) AS stop_time_rows, coalesce(st.null_departures, 0) AS null_departures,
       coalesce(st.bad_departures, 0) AS bad_departures, coalesce(st.late_departures, 0) AS late_departures,
       coalesce(st.bad_sequences, 0) AS bad_sequences, coalesce(rep.repeated_stop_times, 0) AS repeated_stop_times,
       coalesce(tr.trips, 0) AS trips, coalesce(tr.trips_without_stop_times, 0) AS trips_without_stop_times,
       coalesce(tr.trips_without_shape, 0) AS trips_without_shape
FROM feeds f LEFT JOIN st USING (feed) LEFT JOIN rep USING (feed) LEFT JOIN tr USING (feed)
"""
