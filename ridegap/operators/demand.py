"""Trip demand: validity, per-service outlier trimming and per-destination statistics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.functions.trips import usable_measure
from ridegap.operators.quantiles import grouped_quantiles, order_bucket, quantiles_from_buckets

HUB_ZONE = 132
DEFAULT_OUTLIER_PCT = 1.0
MEASURES = {"distance": "trip_distance", "fare": "fare_amount"}


def from_origin(trips: DataFrame, hub_id: int = HUB_ZONE) -> DataFrame:
    """Trips picked up in ``hub_id``; the predicate reaches the Parquet scan."""
    return trips.where(F.col("pu_location_id") == F.lit(hub_id))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips with a destination and a present, non-NaN, positive distance and fare."""
    return trips.where(
        F.col("do_location_id").isNotNull()
        & usable_measure(F.col("trip_distance"))
        & usable_measure(F.col("fare_amount"))
    )


def valid_hub_trips(trips: DataFrame, hub_id: int = HUB_ZONE) -> DataFrame:
    return valid_trips(from_origin(trips, hub_id))


def outlier_bounds(
    valid: DataFrame,
    by: list[str] | None = None,
    pct: float = DEFAULT_OUTLIER_PCT,
    exact: bool = True,
    accuracy: int = 20_000,
) -> DataFrame:
    """Per group, ``n`` and the ``pct``% / ``100-pct``% quantiles of distance and fare.

    Both columns' bounds come from the same untrimmed rows. Returns
    ``(by..., n, distance_lo, distance_hi, fare_lo, fare_hi)``.
    """
    by = by or ["service_type"]
    share = Decimal(str(pct)) / 100
    lo, hi = float(share), float(1 - share)
    q = grouped_quantiles(valid, by, MEASURES, [lo, hi], exact=exact, accuracy=accuracy)
    cols = []
    for name in MEASURES:
        for tag, p in (("lo", lo), ("hi", hi)):
            cols.append(
                F.max(
                    F.when((F.col("measure") == name) & (F.col("p") == F.lit(p)), F.col("q"))
                ).alias(f"{name}_{tag}")
            )
    return q.groupBy(*by).agg(F.max("n").cast("long").alias("n"), *cols)


def within_bounds() -> F.Column:
    return F.col("trip_distance").between(F.col("distance_lo"), F.col("distance_hi")) & F.col(
        "fare_amount"
    ).between(F.col("fare_lo"), F.col("fare_hi"))


def trim_outliers(
    valid: DataFrame, bounds: DataFrame, by: list[str] | None = None, broadcast: bool | None = None
) -> DataFrame:
    """Keep rows inside their group's inclusive distance and fare bounds.

    Bounds have one row per group. Service-level bounds (a handful of rows) are always
    broadcast; for finer groupings the caller passes ``broadcast`` after checking the
    size, otherwise the planner decides.
    """
    by = by or ["service_type"]
    b = bounds.select(*by, "distance_lo", "distance_hi", "fare_lo", "fare_hi")
    if broadcast or (broadcast is None and by == ["service_type"]):
        b = F.broadcast(b)
    return valid.join(b, on=by, how="inner").where(within_bounds()).select(*valid.columns)


def destination_stats(trips: DataFrame, keys: list[str] | None = None, broadcast_keys: bool = True) -> DataFrame:
    """Per destination (or ``keys``): count, sum and mean of distance and fare, and the
    exact median fare.

    One aggregation by ``(keys, fare bucket)`` yields both the partial sums and the
    bucket counts that locate the median; the window that locates each key's median
    bucket also totals the sums, and a second pass ranks only the fares in that bucket
    (see ``ridegap.operators.quantiles``). No separate per-key aggregation or join.
    ``broadcast_keys`` sends one row per key to every executor; destinations are few.
    """
    keys = keys or ["do_location_id"]
    per_bucket = trips.groupBy(*keys, order_bucket(F.col("fare_amount")).alias("_b")).agg(
        F.count(F.lit(1)).alias("_bw"),
        F.sum("trip_distance").alias("total_distance_mi"),
        F.sum("fare_amount").alias("total_fare"),
    )
    stats = quantiles_from_buckets(
        trips, per_bucket, keys, [0.5], "fare_amount", broadcast_keys, totals=("total_distance_mi", "total_fare")
    )
    return stats.select(
        *keys,
        F.col("n").alias("trip_count"),
        "total_distance_mi",
        "total_fare",
        F.col("q").alias("fare_median"),
    ).select(
        *keys,
        "trip_count",
        (F.col("total_distance_mi") / F.col("trip_count")).alias("avg_distance_mi"),
        "total_distance_mi",
        (F.col("total_fare") / F.col("trip_count")).alias("avg_fare"),
        "total_fare",
        "fare_median",
    )


def destination_stats_approx(trips: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """As ``destination_stats`` but with a sketch median: one pass, no histogram."""
    return trips.groupBy("do_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance_mi"),
        F.sum("trip_distance").alias("total_distance_mi"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("fare_amount").alias("total_fare"),
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("fare_median"),
    )


def label_zones(stats: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of zone and borough names; unknown ids keep null names.

    The lookup has one row per zone id (a fixed few hundred rows), so it is broadcast.
    """
    names = F.broadcast(lookup.select(F.col("location_id").alias("do_location_id"), "zone", "borough"))
    return stats.join(names, on="do_location_id", how="left").select(
        "do_location_id",
        "zone",
        "borough",
        "trip_count",
        "avg_distance_mi",
        "total_distance_mi",
        "avg_fare",
        "total_fare",
        "fare_median",
    )


def zone_demand(
    trips: DataFrame,
    lookup: DataFrame,
    hub_id: int = HUB_ZONE,
    outlier_pct: float = DEFAULT_OUTLIER_PCT,
    exact: bool = True,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Hub destination demand after validity and per-service outlier trimming.

    See ``demand_of_valid_trips`` for the other arguments.
    """
    return demand_of_valid_trips(valid_hub_trips(trips, hub_id), lookup, outlier_pct, exact, bounds)


def demand_of_valid_trips(
    valid: DataFrame,
    lookup: DataFrame,
    outlier_pct: float = DEFAULT_OUTLIER_PCT,
    exact: bool = True,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Labelled destination demand of trips that ``valid_hub_trips`` kept.

    ``outlier_pct=0`` trims nothing. ``bounds`` may pass in precomputed (for example
    materialized) per-service bounds of these trips.
    """
    kept = valid
    if outlier_pct > 0:
        if bounds is None:
            bounds = outlier_bounds(valid, pct=outlier_pct, exact=exact)
        kept = trim_outliers(valid, bounds)
    return label_zones(destination_stats(kept), lookup)


def zone_demand_untrimmed(trips: DataFrame, lookup: DataFrame, hub_id: int = HUB_ZONE) -> DataFrame:
    return label_zones(destination_stats(valid_hub_trips(trips, hub_id)), lookup)


def zone_demand_approx(
    trips: DataFrame, lookup: DataFrame, hub_id: int = HUB_ZONE, accuracy: int = 20_000
) -> DataFrame:
    return label_zones(destination_stats_approx(valid_hub_trips(trips, hub_id), accuracy), lookup)


def od_valid_trips(trips: DataFrame) -> DataFrame:
    return valid_trips(trips.where(F.col("pu_location_id").isNotNull()))


OD_GROUPS = ["pu_location_id", "service_type"]


def od_bounds(trips: DataFrame, pct: float = DEFAULT_OUTLIER_PCT) -> DataFrame:
    """Outlier bounds per (origin, service): one row per group, at most zones x services."""
    return outlier_bounds(od_valid_trips(trips), by=OD_GROUPS, pct=pct)


def od_demand(
    trips: DataFrame,
    pct: float = DEFAULT_OUTLIER_PCT,
    bounds: DataFrame | None = None,
    broadcast_bounds: bool | None = None,
) -> DataFrame:
    """Demand measures for every origin at once, trimming per (origin, service)."""
    if bounds is None:
        bounds = od_bounds(trips, pct)
    return od_demand_of_valid_trips(od_valid_trips(trips), bounds, broadcast_bounds)


def od_demand_of_valid_trips(
    valid: DataFrame, bounds: DataFrame, broadcast_bounds: bool | None = None, broadcast_pairs: bool = False
) -> DataFrame:
    """``od_demand`` of trips that ``od_valid_trips`` kept.

    Pass ``broadcast_bounds`` and ``broadcast_pairs`` after checking how many origins and
    services, and how many pairs of zones, there are.
    """
    kept = trim_outliers(valid, bounds, by=OD_GROUPS, broadcast=broadcast_bounds)
    stats = destination_stats(kept, keys=["pu_location_id", "do_location_id"], broadcast_keys=broadcast_pairs)
    return stats.select(
        "pu_location_id",
        "do_location_id",
        "trip_count",
        "avg_distance_mi",
        "avg_fare",
        "fare_median",
    )


def operator_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service_type", "operator").agg(F.count(F.lit(1)).alias("trips"))


def trip_quality_report(
    trips: DataFrame, hub_id: int = HUB_ZONE, pct: float = DEFAULT_OUTLIER_PCT, bounds: DataFrame | None = None
) -> DataFrame:
    """Per service, where every hub trip went: missing, non-positive, trimmed or kept."""
    if bounds is None:
        bounds = outlier_bounds(valid_hub_trips(trips, hub_id), pct=pct)
    d, f = F.col("trip_distance"), F.col("fare_amount")
    hub = F.col("pu_location_id") == F.lit(hub_id)
    missing = hub & (
        F.col("do_location_id").isNull() | d.isNull() | F.isnan(d) | f.isNull() | F.isnan(f)
    )
    non_positive = hub & ~missing & ((d <= 0) | (f <= 0))
    valid = hub & ~missing & ~non_positive
    trimmed = valid & ~F.coalesce(within_bounds(), F.lit(False))
    joined = trips.join(
        F.broadcast(bounds.select("service_type", "distance_lo", "distance_hi", "fare_lo", "fare_hi")),
        on="service_type",
        how="left",
    )
    report = joined.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(hub, F.lit(False))).alias("hub_rows"),
        F.count_if(F.coalesce(missing, F.lit(False))).alias("missing"),
        F.count_if(F.coalesce(non_positive, F.lit(False))).alias("non_positive"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid"),
        F.count_if(F.coalesce(trimmed, F.lit(False))).alias("trimmed"),
    )
    return report.select(
        "service_type",
        *[F.col(c).cast("long").alias(c) for c in ["raw_rows", "hub_rows", "missing", "non_positive", "valid", "trimmed"]],
        (F.col("valid") - F.col("trimmed")).cast("long").alias("kept"),
    )
