"""Zone boundary, route path, station and timetable analyses.

``options`` are those of ``Model``; routes are those that touch its hub zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegap.operators import coverage as C
from ridegap.operators import headways as H
from ridegap.operators import shapes as S
from ridegap.operators import zones as Z
from ridegap.plans.model import Model
from ridegap.sources import DataDir


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataDir(spark, data_dir).lookup()


def zone_boundary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).zones


def zone_feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.quarantine(DataDir(spark, data_dir).zone_features())


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).centroids


def shape_points_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).shape_points


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shape_lines(Model(spark, data_dir).shape_points)


def shape_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).segments


def shape_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).owners


def hub_routes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return Model(spark, data_dir, **options).hub_routes


def route_zone_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return Model(spark, data_dir, **options).route_zones


def routes_per_zone(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return Model(spark, data_dir, **options).routes_per_zone


def subway_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).stations


def stations_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).station_hits


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).station_coverage.orderBy("location_id")


def stop_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return C.stop_zone_assignment(m.gtfs("stops"), m.zone_index)


def route_stop_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Zones where each hub route actually stops (compare with the path-based coverage,
    which also counts zones a route only passes through)."""
    m = Model(spark, data_dir, **options)
    stop_zones = C.stop_zone_assignment(m.gtfs("stops"), m.zone_index)
    return C.route_stop_coverage(m.gtfs("stop_times"), m.gtfs("trips"), stop_zones, m.hub_routes)


def first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.first_departures(DataDir(spark, data_dir).gtfs("stop_times"))


def trip_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).departures.drop("departure_time")


def weekday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).weekday.drop("departure_time")


def hourly_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_headways(Model(spark, data_dir).weekday)


def period_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).periods


def representative_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).representative


def service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last Monday-service departure per route and direction, and the span."""
    return H.service_span(Model(spark, data_dir).weekday)


def route_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).descriptions


def route_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    m = Model(spark, data_dir, **options)
    return C.route_coverage(m.hub_routes, m.descriptions, m.route_zones, m.representative)



# Reference SQL (DuckDB dialect) over the raw timetable tables.
LEADING_HOUR_SQL = "TRY_CAST(trim(split_part({t}, ':', 1)) AS INTEGER)"
SEQUENCE_SQL = "TRY_CAST(trim(stop_sequence) AS INTEGER)"

FIRST_DEPARTURES_SQL = f"""
WITH timed AS (
  SELECT feed, trip_id, departure_time,
         row_number() OVER (PARTITION BY feed, trip_id
                            ORDER BY {SEQUENCE_SQL} IS NULL, {SEQUENCE_SQL}, departure_time) AS rn
  FROM gtfs_stop_times WHERE departure_time IS NOT NULL),
trips AS (SELECT DISTINCT feed, trip_id FROM gtfs_stop_times)
SELECT t.feed, t.trip_id, f.departure_time,
       CAST((({LEADING_HOUR_SQL.format(t='f.departure_time')} % 24) + 24) % 24 AS INTEGER) AS hour
FROM trips t LEFT JOIN (SELECT * FROM timed WHERE rn = 1) f USING (feed, trip_id)
"""

TRIP_DEPARTURE_HOURS_SQL = f"""
SELECT t.feed, t.trip_id, t.route_id, t.direction_id, t.service_id, f.hour
FROM gtfs_trips t JOIN ({FIRST_DEPARTURES_SQL}) f USING (feed, trip_id)
"""

WEEKDAY_TRIPS_SQL = f"""
WITH d AS (SELECT * FROM ({TRIP_DEPARTURE_HOURS_SQL}) x WHERE direction_id IS NOT NULL),
mon AS (SELECT DISTINCT feed, service_id FROM gtfs_calendar WHERE monday = '1'),
flag AS (SELECT d.*, (m.service_id IS NOT NULL) AS is_monday FROM d LEFT JOIN mon m USING (feed, service_id)),
anym AS (SELECT feed, route_id, direction_id, bool_or(is_monday) AS any_monday FROM flag GROUP BY ALL)
SELECT f.feed, f.trip_id, f.route_id, f.direction_id, f.service_id, f.hour
FROM flag f JOIN anym a USING (feed, route_id, direction_id)
WHERE f.is_monday OR NOT a.any_monday
"""

HOURLY_HEADWAYS_SQL = f"""
WITH c AS (SELECT feed, route_id, direction_id, hour, COUNT(*) AS trips
           FROM ({WEEKDAY_TRIPS_SQL}) w WHERE hour IS NOT NULL GROUP BY ALL)
SELECT feed, route_id, direction_id, hour, trips,
       (CASE WHEN 2 * (600 % trips) > trips OR (2 * (600 % trips) = trips AND (600 // trips) % 2 = 1)
             THEN 600 // trips + 1 ELSE 600 // trips END) / 10.0 AS headway_min
FROM c
"""

SHAPE_OWNERS_SQL = """
WITH o AS (SELECT feed, shape_id, route_id, direction_id FROM (
             SELECT *, row_number() OVER (PARTITION BY feed, shape_id ORDER BY trip_id) AS rn
             FROM gtfs_trips WHERE shape_id IS NOT NULL) t WHERE rn = 1)
SELECT s.feed, s.shape_id, o.route_id, o.direction_id
FROM (SELECT DISTINCT feed, shape_id FROM gtfs_shapes) s LEFT JOIN o USING (feed, shape_id)
"""

ROUTE_DESCRIPTIONS_SQL = """
WITH a AS (SELECT feed, agency_id, any_value(agency_name) AS agency_name FROM gtfs_agency GROUP BY ALL)
SELECT r.feed, r.route_id,
       CASE WHEN r.route_short_name IS NULL OR r.route_short_name = '' THEN r.route_id ELSE r.route_short_name END AS route_name,
       coalesce(r.route_long_name, '') AS route_long_name,
       coalesce(a.agency_name, r.agency_id, '') AS agency
FROM gtfs_routes r LEFT JOIN a ON a.feed = r.feed AND a.agency_id = r.agency_id
"""

ZONE_LOOKUP_LOAD_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, NULLIF(Zone, 'N/A') AS zone, NULLIF(Borough, 'N/A') AS borough
FROM zone_lookup
"""
