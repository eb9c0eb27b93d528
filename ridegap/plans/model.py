"""The shared building blocks of the coverage analyses over one input folder.

``Model`` names each intermediate result once, as a DataFrame, so that every analysis
composes the same definitions: zone boundaries, route segments and owners, hub routes,
station coverage, zone demand. Tables that several steps read are written to the
checkpoint folder when they are first used, so naming an analysis may run jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridegap.operators import coverage as C
from ridegap.operators import demand as D
from ridegap.operators import headways as H
from ridegap.operators import service_dates as SD
from ridegap.operators import shapes as S
from ridegap.operators import zones as Z
from ridegap.operators.spatial import MAX_BROADCAST_ROWS, ZoneIndex, adjoining_zones, build_zone_index
from ridegap.session import materialize, save_table
from ridegap.sources import DataDir
from ridegap.sources.files import content_stamp


# Materialized zone layers, reused across analyses of one session while the boundary
# input is unchanged (keyed by session, path and the input's content stamp).
_ZONE_LAYERS: dict[tuple, tuple[DataFrame, ZoneIndex]] = {}


def _zone_layer(spark: SparkSession, data: DataDir) -> tuple[DataFrame, ZoneIndex]:
    path = data.zones_path()
    key = (id(spark), spark.conf.get("spark.checkpoint.dir", ""), path, content_stamp(spark, path))
    if key not in _ZONE_LAYERS:
        zones = materialize(Z.zone_boundaries(data.zone_features()))
        index = build_zone_index(zones).map(materialize).with_size_check()
        _ZONE_LAYERS[key] = (zones, index)
    return _ZONE_LAYERS[key]


class Model:
    """``hub_id`` is the zone that trips leave from; ``outlier_pct`` the share of a service's
    trips, in percent, cut at each end of distance and fare (0 keeps all); ``feeds`` are raw
    timetable folders to read in place of the folder's own."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        hub_id: int = D.HUB_ZONE,
        outlier_pct: float = D.DEFAULT_OUTLIER_PCT,
        feeds: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.data = DataDir(spark, data_dir, tuple(feeds))
        self.hub_id = hub_id
        self.outlier_pct = outlier_pct

    # Inputs -------------------------------------------------------------------------
    @cached_property
    def trips(self) -> DataFrame:
        return self.data.trips()

    @cached_property
    def lookup(self) -> DataFrame:
        return self.data.lookup()

    def gtfs(self, table: str) -> DataFrame:
        return self.data.gtfs(table)

    # Zones --------------------------------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        """The zone layer, written once to the checkpoint folder: it is small, fixed and
        every spatial analysis reads it several times."""
        return _zone_layer(self.spark, self.data)[0]

    @cached_property
    def zone_index(self) -> ZoneIndex:
        return _zone_layer(self.spark, self.data)[1]

    @cached_property
    def adjoining(self) -> DataFrame:
        """Zones whose areas share at least one point, materialized."""
        return materialize(adjoining_zones(self.zones, self.zone_index))

    @cached_property
    def centroids(self) -> DataFrame:
        return Z.zone_centroids(self.zones)

    # Demand -------------------------------------------------------------------------
    @cached_property
    def valid_trips(self) -> DataFrame:
        """Valid hub trips with the columns demand needs, straight from the trip files."""
        valid = D.valid_hub_trips(self.trips, self.hub_id)
        return valid.select("service_type", "do_location_id", "trip_distance", "fare_amount")

    @cached_property
    def hub_trips(self) -> DataFrame:
        """The valid hub trips, materialized: the bounds, totals
        and medians pass over them several times, over the trip files only once."""
        return materialize(self.valid_trips)

    @cached_property
    def bounds(self) -> DataFrame:
        """Per-service outlier bounds of valid hub trips, materialized: one row per
        service, read by every consumer instead of recomputing two quantile passes."""
        return materialize(D.outlier_bounds(self.hub_trips, pct=self.outlier_pct))

    @cached_property
    def demand(self) -> DataFrame:
        bounds = self.bounds if self.outlier_pct > 0 else None
        return D.demand_of_valid_trips(self.hub_trips, self.lookup, self.outlier_pct, bounds=bounds)

    @cached_property
    def od_trips(self) -> DataFrame:
        """Valid trips of every origin with the columns demand needs, saved as a table: the
        bounds, totals and medians pass over them several times, over the trip files once."""
        columns = ["pu_location_id", "service_type", "do_location_id", "trip_distance", "fare_amount"]
        return save_table(D.od_valid_trips(self.trips).select(*columns))

    @cached_property
    def od_bounds(self) -> DataFrame:
        return materialize(D.outlier_bounds(self.od_trips, by=D.OD_GROUPS, pct=self.outlier_pct))

    @cached_property
    def od_demand(self) -> DataFrame:
        # Bounds have one row per (origin, service), medians one per pair of zones with trips.
        small = self.od_bounds.count() <= MAX_BROADCAST_ROWS
        pairs = self.od_trips.select("pu_location_id", "do_location_id").distinct().count()
        return D.od_demand_of_valid_trips(self.od_trips, self.od_bounds, small, pairs <= MAX_BROADCAST_ROWS)

    # Route paths --------------------------------------------------------------------
    @cached_property
    def shape_points(self) -> DataFrame:
        return S.projected_points(self.gtfs("shapes"))

    @cached_property
    def segments(self) -> DataFrame:
        return S.shape_segments(self.shape_points)

    @cached_property
    def owners(self) -> DataFrame:
        return S.shape_owners(self.gtfs("shapes"), self.gtfs("trips"))

    @cached_property
    def shape_hits(self) -> DataFrame:
        """``(feed, shape_id, location_id)`` for every shape line and zone it touches.

        One spatial join of all route paths against all zones, written to the checkpoint
        folder; hub routes, their coverage and the all-hub sweep are all cheap filters
        and joins over it.
        """
        return materialize(C.shape_zone_hits(self.segments, self.zone_index))

    @cached_property
    def route_pairs(self) -> DataFrame:
        return C.route_pairs_from_hits(self.shape_hits, self.owners)

    @cached_property
    def hub_routes(self) -> DataFrame:
        return C.routes_touching(self.route_pairs, self.hub_id)

    @cached_property
    def route_zones(self) -> DataFrame:
        return C.coverage_of_routes(self.route_pairs, self.hub_routes, self.zones)

    @cached_property
    def routes_per_zone(self) -> DataFrame:
        return C.routes_per_zone(self.route_zones)

    # Stations -----------------------------------------------------------------------
    @cached_property
    def stations(self) -> DataFrame:
        return C.subway_stations(self.gtfs("stops"))

    @cached_property
    def station_hits(self) -> DataFrame:
        return C.stations_in_zones(self.stations, self.zone_index)

    @cached_property
    def station_coverage(self) -> DataFrame:
        return C.station_coverage(self.lookup, self.station_hits)

    # Timetables ---------------------------------------------------------------------
    @cached_property
    def departures(self) -> DataFrame:
        """Trips with their first departure and its hour, one row per trip, materialized:
        the Monday filter reads it twice (per-route flag and the trips kept), and the stop
        times behind it are the largest timetable table."""
        return materialize(H.trip_departures(self.gtfs("trips"), self.gtfs("stop_times")))

    @cached_property
    def service_dates(self) -> DataFrame:
        return SD.service_dates(self.gtfs("calendar"), self.gtfs("calendar_dates"))

    @cached_property
    def weekday(self) -> DataFrame:
        return H.weekday_trips(self.departures, self.gtfs("calendar"))

    @cached_property
    def periods(self) -> DataFrame:
        return H.period_headways(self.weekday)

    @cached_property
    def representative(self) -> DataFrame:
        return H.representative_headways(self.periods)

    @cached_property
    def descriptions(self) -> DataFrame:
        return C.route_descriptions(self.gtfs("routes"), self.gtfs("agency"))
