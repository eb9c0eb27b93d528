"""Declared schemas of the inputs and of the published results.

Inputs are read by column name with these types, so files whose physical types drift
(32-bit ids in one file, 64-bit in the next) or whose columns come in another order
still line up.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Street-hail taxi trip files: the columns the demand jobs read.
YELLOW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
    ]
)

# App-dispatched ride-hail trip files.
HAIL_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
    ]
)

# The unified seven-column trip fact.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("service_type", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
    ]
)

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
    ]
)

# Timetable (GTFS) tables: every value is text. Columns listed here are the ones the
# jobs use or carry; absent optional columns become null text at ingest.
GTFS_COLUMNS = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_phone"],
    "routes": [
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
        "route_color",
    ],
    "calendar": [
        "service_id",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
        "start_date",
        "end_date",
    ],
    "trips": [
        "route_id",
        "service_id",
        "trip_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
        "block_id",
    ],
    "stop_times": [
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
        "pickup_type",
        "timepoint",
    ],
    "shapes": [
        "shape_id",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_pt_sequence",
        "shape_dist_traveled",
    ],
    "stops": [
        "stop_id",
        "stop_name",
        "stop_desc",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ],
    "calendar_dates": ["service_id", "date", "exception_type"],
}

# The tables that are counted and converted together.
GTFS_TABLES = [t for t in GTFS_COLUMNS if t != "calendar_dates"]

# A zone boundary feature as stored: id, JSON properties text, GeoJSON geometry text.
ZONE_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("properties", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

BBOX = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

ZONE_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("do_location_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_distance_mi", T.DoubleType()),
        T.StructField("total_distance_mi", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("fare_median", T.DoubleType()),
    ]
)

STATION_COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("has_subway", T.BooleanType()),
        T.StructField("station_count", T.LongType()),
    ]
)

COVERED_ZONE = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
    ]
)

HEADWAY = T.StructType(
    [
        T.StructField("peak", T.DoubleType()),
        T.StructField("offpeak", T.DoubleType()),
        T.StructField("by_hour", T.MapType(T.IntegerType(), T.DoubleType())),
    ]
)

ROUTE_COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("route_long_name", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("gtfs_source", T.StringType()),
        T.StructField("covered_zones", T.ArrayType(COVERED_ZONE)),
        T.StructField("headway_min", HEADWAY),
    ]
)
