"""Trip demand analyses: unified trips, validity, outlier bounds and zone demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ridegap.operators import demand as D
from ridegap.plans.model import Model
from ridegap.session import materialize
from ridegap.sources import DataDir


def trips_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip layouts as one seven-column trip fact, one row per raw row."""
    return DataDir(spark, data_dir).trips()


def valid_hub_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.valid_hub_trips(DataDir(spark, data_dir).trips())


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-service 1% / 99% bounds of distance and fare among valid hub trips."""
    return Model(spark, data_dir).bounds


def quantile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based bounds; rank error at most n / 20,000."""
    valid = D.valid_hub_trips(DataDir(spark, data_dir).trips())
    return D.outlier_bounds(valid, pct=1.0, exact=False, accuracy=20_000)


def trimmed_hub_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = materialize(D.valid_hub_trips(DataDir(spark, data_dir).trips()))
    return D.trim_outliers(valid, D.outlier_bounds(valid))


def zone_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Trimmed hub destination demand, ordered by trips descending then zone id.

    ``options`` are those of ``Model``: the hub and the outlier percentage.
    """
    return Model(spark, data_dir, **options).demand.orderBy(F.col("trip_count").desc(), F.col("do_location_id"))


def zone_demand_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir, outlier_pct=0).demand


def zone_demand_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    dd = DataDir(spark, data_dir)
    return D.zone_demand_approx(dd.trips(), dd.lookup())


def od_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).od_demand


def operator_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.operator_trip_counts(DataDir(spark, data_dir).trips())


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return D.trip_quality_report(m.trips, bounds=m.bounds)


# Reference SQL over the raw tables (DuckDB dialect). ``q(p)`` is the smallest value
# with at least a share p of rows at or below it, written out with running counts.
UNIFIED_TRIPS_SQL = """
SELECT 'yellow' AS service_type, 'yellow' AS operator,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount
FROM yellow_trips
UNION ALL
SELECT 'hvfhv', CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                 WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END,
       CAST(pickup_datetime AS TIMESTAMP), CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       CAST(trip_miles AS DOUBLE), CAST(base_passenger_fare AS DOUBLE)
FROM hail_trips
"""

TRIPS_UNIFY_SQL = f"SELECT * FROM ({UNIFIED_TRIPS_SQL}) t"

VALID_HUB_TRIPS_SQL = f"""
SELECT * FROM ({UNIFIED_TRIPS_SQL}) t
WHERE pu_location_id = 132 AND do_location_id IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND trip_distance > 0
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount > 0
"""

OPERATOR_TRIP_COUNTS_SQL = f"""
SELECT service_type, operator, COUNT(*) AS trips FROM ({UNIFIED_TRIPS_SQL}) t GROUP BY 1, 2
"""


def _bounds_sql(valid_sql: str, by: str) -> str:
    """Exact 1%/99% bounds per ``by`` group of ``valid_sql`` rows."""

    def q(col: str, p: str) -> str:
        return f"""(SELECT {by}, MIN(v) AS v FROM (
            SELECT {by}, v, SUM(w) OVER (PARTITION BY {by} ORDER BY v) AS cum,
                   SUM(w) OVER (PARTITION BY {by}) AS n
            FROM (SELECT {by}, {col} AS v, COUNT(*) AS w FROM valid GROUP BY ALL) h
        ) r WHERE cum >= CEIL({p} * n) GROUP BY ALL)"""

    return f"""
WITH valid AS ({valid_sql})
SELECT c.{by.replace(', ', ', c.')}, c.n, dl.v AS distance_lo, dh.v AS distance_hi, fl.v AS fare_lo, fh.v AS fare_hi
FROM (SELECT {by}, COUNT(*) AS n FROM valid GROUP BY ALL) c
JOIN {q('trip_distance', '0.01')} dl USING ({by})
JOIN {q('trip_distance', '0.99')} dh USING ({by})
JOIN {q('fare_amount', '0.01')} fl USING ({by})
JOIN {q('fare_amount', '0.99')} fh USING ({by})
"""


QUANTILE_BOUNDS_SQL = _bounds_sql(VALID_HUB_TRIPS_SQL, "service_type")

TRIMMED_HUB_TRIPS_SQL = f"""
WITH b AS ({QUANTILE_BOUNDS_SQL})
SELECT t.* FROM ({VALID_HUB_TRIPS_SQL}) t JOIN b USING (service_type)
WHERE t.trip_distance BETWEEN b.distance_lo AND b.distance_hi
  AND t.fare_amount BETWEEN b.fare_lo AND b.fare_hi
"""


def _demand_sql(kept_sql: str) -> str:
    return f"""
WITH kept AS ({kept_sql}),
agg AS (SELECT do_location_id, COUNT(*) AS trip_count, AVG(trip_distance) AS avg_distance_mi,
               SUM(trip_distance) AS total_distance_mi, AVG(fare_amount) AS avg_fare,
               SUM(fare_amount) AS total_fare FROM kept GROUP BY 1),
med AS (SELECT do_location_id, MIN(fare_amount) AS fare_median FROM (
          SELECT do_location_id, fare_amount,
                 SUM(w) OVER (PARTITION BY do_location_id ORDER BY fare_amount) AS cum,
                 SUM(w) OVER (PARTITION BY do_location_id) AS n
          FROM (SELECT do_location_id, fare_amount, COUNT(*) AS w FROM kept GROUP BY 1, 2) h) r
        WHERE cum >= CEIL(0.5 * n) GROUP BY 1),
lk AS (SELECT CAST(LocationID AS BIGINT) AS id, NULLIF(Zone, 'N/A') AS zone,
              NULLIF(Borough, 'N/A') AS borough FROM zone_lookup)
SELECT a.do_location_id, lk.zone, lk.borough, a.trip_count, a.avg_distance_mi, a.total_distance_mi,
       a.avg_fare, a.total_fare, m.fare_median
FROM agg a JOIN med m USING (do_location_id) LEFT JOIN lk ON lk.id = a.do_location_id
"""


ZONE_DEMAND_SQL = _demand_sql(TRIMMED_HUB_TRIPS_SQL)
ZONE_DEMAND_UNTRIMMED_SQL = _demand_sql(VALID_HUB_TRIPS_SQL)

VALID_TRIPS_ALL_ORIGINS_SQL = f"""
SELECT * FROM ({UNIFIED_TRIPS_SQL}) t
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND trip_distance > 0
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount > 0
"""

OD_DEMAND_SQL = f"""
WITH b AS ({_bounds_sql(VALID_TRIPS_ALL_ORIGINS_SQL, 'pu_location_id, service_type')}),
kept AS (SELECT t.* FROM ({VALID_TRIPS_ALL_ORIGINS_SQL}) t JOIN b USING (pu_location_id, service_type)
         WHERE t.trip_distance BETWEEN b.distance_lo AND b.distance_hi
           AND t.fare_amount BETWEEN b.fare_lo AND b.fare_hi),
agg AS (SELECT pu_location_id, do_location_id, COUNT(*) AS trip_count,
               AVG(trip_distance) AS avg_distance_mi, AVG(fare_amount) AS avg_fare FROM kept GROUP BY 1, 2),
med AS (SELECT pu_location_id, do_location_id, MIN(fare_amount) AS fare_median FROM (
          SELECT pu_location_id, do_location_id, fare_amount,
                 SUM(w) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY fare_amount) AS cum,
                 SUM(w) OVER (PARTITION BY pu_location_id, do_location_id) AS n
          FROM (SELECT pu_location_id, do_location_id, fare_amount, COUNT(*) AS w FROM kept GROUP BY 1, 2, 3) h) r
        WHERE cum >= CEIL(0.5 * n) GROUP BY 1, 2)
SELECT a.pu_location_id, a.do_location_id, a.trip_count, a.avg_distance_mi, a.avg_fare, m.fare_median
FROM agg a JOIN med m USING (pu_location_id, do_location_id)
"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS ({UNIFIED_TRIPS_SQL}), b AS ({QUANTILE_BOUNDS_SQL}),
c AS (
  SELECT t.service_type,
         t.pu_location_id = 132 AS hub,
         t.pu_location_id = 132 AND (t.do_location_id IS NULL OR t.trip_distance IS NULL OR isnan(t.trip_distance)
              OR t.fare_amount IS NULL OR isnan(t.fare_amount)) AS missing,
         t.trip_distance, t.fare_amount, b.distance_lo, b.distance_hi, b.fare_lo, b.fare_hi
  FROM t LEFT JOIN b USING (service_type)),
d AS (SELECT *, hub AND NOT missing AND (trip_distance <= 0 OR fare_amount <= 0) AS non_positive FROM c),
e AS (SELECT *, hub AND NOT missing AND NOT non_positive AS valid FROM d)
SELECT service_type, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE hub) AS hub_rows,
       COUNT(*) FILTER (WHERE missing) AS missing, COUNT(*) FILTER (WHERE non_positive) AS non_positive,
       COUNT(*) FILTER (WHERE valid) AS valid,
       COUNT(*) FILTER (WHERE valid AND NOT (trip_distance BETWEEN distance_lo AND distance_hi
                                            AND fare_amount BETWEEN fare_lo AND fare_hi)) AS trimmed,
       COUNT(*) FILTER (WHERE valid AND trip_distance BETWEEN distance_lo AND distance_hi
                                    AND fare_amount BETWEEN fare_lo AND fare_hi) AS kept
FROM e GROUP BY 1
"""
