"""Analyses of where and when bus service falls short of demand: headways by date, unserved
rides, ride times, transfers from the hub and areas without transit; and of what new service
would meet: shared rides, new lines and their timetables and next month's demand.

``options`` are those of ``Model``: the hub zone, the outlier percentage and raw feeds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ridegap.operators import coverage as C
from ridegap.operators import demand as D
from ridegap.operators import forecast as F
from ridegap.operators import gaps as G
from ridegap.operators import new_lines as L
from ridegap.operators import new_service as N
from ridegap.operators import reach as R
from ridegap.operators import ride_times as T
from ridegap.operators import service_dates as SD
from ridegap.operators import transit_times as TT
from ridegap.operators import walk_access as W
from ridegap.plans.model import Model
from ridegap.plans.transit import TRIP_DEPARTURE_HOURS_SQL
from ridegap.session import materialize


def dated_headways(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Trips and headways per route, direction and date, as the dated timetable has them."""
    m = Model(spark, data_dir, **options)
    return SD.dated_headways(m.departures, m.service_dates)


def unserved_rides(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Hub rides that left in an hour when no bus to their destination started."""
    m = Model(spark, data_dir, **options)
    rides = D.valid_hub_trips(m.trips, m.hub_id).select("do_location_id", "pickup_datetime")
    starts = SD.bus_starts(m.departures, m.service_dates, m.hub_routes)
    return SD.unserved_rides(rides, starts, m.route_zones, m.lookup)


def bus_ride_times(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Direct bus and car minutes from the hub to each zone that a bus from it reaches."""
    m = Model(spark, data_dir, **options)
    stops = T.timed_stops(m.gtfs("stop_times"), C.stop_zone_assignment(m.gtfs("stops"), m.zone_index))
    cars = T.car_times(D.valid_hub_trips(m.data.trips(dropoff=True), m.hub_id))
    return T.bus_ride_times(T.bus_rides(stops, m.hub_id), cars)


def transit_travel_times(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = datetime.date(2025, 6, 2),
    leave: datetime.time = datetime.time(8),
    **options,
) -> DataFrame:
    """Minutes from the hub to each zone by public transit, changes included, and by car."""
    m = Model(spark, data_dir, **options)
    stops = C.stop_points(m.gtfs("stops"))
    stop_zones = materialize(C.stop_zone_assignment(m.gtfs("stops"), m.zone_index).where("location_id IS NOT NULL"))
    times = TT.times_on(day, m.gtfs("stop_times"), m.gtfs("trips"), m.service_dates, stops)
    seconds = leave.hour * 3600 + leave.minute * 60 + leave.second
    hub_stops = stop_zones.where(stop_zones["location_id"] == m.hub_id)
    arrivals = TT.earliest_arrivals(times, TT.walks(stops), hub_stops, seconds)
    cars = T.car_times(D.valid_hub_trips(m.data.trips(dropoff=True), m.hub_id))
    return TT.transit_travel_times(m.zones, arrivals, stop_zones, cars, seconds, m.hub_id)


def walk_access(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The share of each zone within walking distance of a stop, and the hub rides to it."""
    m = Model(spark, data_dir, **options)
    shares = W.served_shares(m.zones, C.stop_points(m.gtfs("stops")))
    return W.walk_access(m.zones, shares, m.valid_trips)


def transfer_reach(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """How many bus rides it takes from the hub to each zone."""
    m = Model(spark, data_dir, **options)
    return R.transfer_reach(R.rides_needed(m.route_pairs, m.hub_id), m.station_coverage, m.demand)


def desert_areas(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Areas of adjoining transit deserts, busiest first."""
    m = Model(spark, data_dir, **options)
    deserts = G.desert_zones(G.zone_gap_table(m.demand, m.routes_per_zone, m.station_coverage))
    mapped = m.zones.select("location_id").join(deserts.selectExpr("do_location_id AS location_id"), "location_id", "left_semi")
    return R.desert_areas(deserts, R.connected_areas(mapped, m.adjoining))


def line_proposals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """New bus lines from the hub that would serve the most riders in transit deserts."""
    m = Model(spark, data_dir, **options)
    deserts = G.desert_zones(G.zone_gap_table(m.demand, m.routes_per_zone, m.station_coverage))
    return L.line_proposals(L.shortest_chains(m.centroids, m.adjoining, m.hub_id), deserts, m.hub_id)


def _hub_pickups(m: Model) -> DataFrame:
    return D.valid_hub_trips(m.trips, m.hub_id).select("do_location_id", "pickup_datetime")


def shared_rides(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """How many cars hub riders would need if those leaving for one zone together shared."""
    return N.shared_rides(_hub_pickups(Model(spark, data_dir, **options)))


def line_timetable(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The best daily departures of a new line from the hub to each transit desert."""
    m = Model(spark, data_dir, **options)
    deserts = G.desert_zones(G.zone_gap_table(m.demand, m.routes_per_zone, m.station_coverage))
    return N.line_timetable(_hub_pickups(m), deserts)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    since: datetime.date = datetime.date(2025, 1, 1),
    start: datetime.date = datetime.date(2025, 12, 1),
    end: datetime.date = datetime.date(2026, 1, 1),
    **options,
) -> DataFrame:
    """Expected hub rides per destination and date of a month, from the rides before it."""
    return F.demand_forecast(_hub_pickups(Model(spark, data_dir, **options)), since, start, end)


# Reference SQL (DuckDB dialect) over the raw timetable tables.
SERVICE_DATES_SQL = """
WITH days AS (
  SELECT c.*, CAST(unnest(generate_series(strptime(start_date, '%Y%m%d'), strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY)) AS DATE) AS d
  FROM gtfs_calendar c),
dated AS (SELECT feed, service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS d, exception_type FROM gtfs_calendar_dates)
SELECT feed, service_id, d FROM days
WHERE CASE dayofweek(d) WHEN 0 THEN sunday WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday
                        WHEN 4 THEN thursday WHEN 5 THEN friday ELSE saturday END = '1'
  AND NOT EXISTS (SELECT 1 FROM dated x WHERE x.feed = days.feed AND x.service_id = days.service_id AND x.d = days.d AND exception_type = '2')
UNION
SELECT feed, service_id, d FROM dated WHERE exception_type = '1'
"""

DATED_HEADWAYS_SQL = f"""
WITH t AS (SELECT h.*, s.d FROM ({TRIP_DEPARTURE_HOURS_SQL}) h JOIN ({SERVICE_DATES_SQL}) s USING (feed, service_id)
           WHERE direction_id IS NOT NULL),
n AS (SELECT feed, route_id, direction_id, d, COUNT(*) AS trips,
             COUNT(*) FILTER (WHERE hour IN (7, 8, 9, 16, 17, 18, 19)) AS tp,
             COUNT(DISTINCT hour) FILTER (WHERE hour IN (7, 8, 9, 16, 17, 18, 19)) AS hp,
             COUNT(DISTINCT hour) FILTER (WHERE hour NOT IN (7, 8, 9, 16, 17, 18, 19)) AS ho
      FROM t GROUP BY ALL)
SELECT feed, route_id, direction_id, d AS service_date, trips,
       CASE WHEN hp > 0 THEN round_even(CAST(60.0 * hp / tp AS DECIMAL(38, 12)), 1) END AS peak,
       CASE WHEN ho > 0 THEN round_even(CAST(60.0 * ho / (trips - tp) AS DECIMAL(38, 12)), 1) END AS offpeak
FROM n
"""
