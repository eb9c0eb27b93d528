"""Grouped quantiles, exact and approximate, that stay distributed on skewed groups.

``q(p)`` is the smallest value with at least a share ``p`` of the group's rows at or
below it (the discrete, non-interpolated quantile). The exact method never gathers a
group's values in one place. It

1. gives each value a coarse, order-preserving bucket (about 1% wide in value) and
   counts rows per ``(group, bucket)`` with map-side partial aggregation, a table of at
   most a few thousand rows per group;
2. locates the bucket that holds rank ``ceil(p * n)`` from running bucket totals;
3. filters the rows against that small target table (broadcast), counts them per
   distinct value, and ranks only the distinct values of the one target bucket;
4. when a target bucket holds more than ``RANK_ROWS_LIMIT`` rows (a hot group with
   many distinct values), first splits it into ``SUB_BUCKETS`` finer order-preserving
   slices, counts rows per slice (partially aggregated again) and ranks only the slice
   that holds the target.

A hot group (say a third of all rows) therefore costs a few partially aggregated
passes and a ranking over one small value slice, never a sort of the whole group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_OCTAVE = 64
_LOG_CLAMP = 100_000
_SIGN_OFFSET = 1_000_000
# Finer slices per coarse bucket, used to split target buckets that hold too many rows.
SUB_BUCKETS = 65_536
# Most rows a target bucket may hold for its distinct values to be ranked directly in
# one window partition; larger target buckets are split into finer slices first.
RANK_ROWS_LIMIT = 4_000_000


def order_bucket(v: Column, per_octave: int = _BUCKETS_PER_OCTAVE) -> Column:
    """A non-decreasing integer bucket of a double: ``a <= b`` implies bucket(a) <= bucket(b).

    Positive values map by ``floor(log2(v) * per_octave)`` (about 1.1% relative width at
    64 per octave), negative values mirror that below zero, zero sits between. Infinite
    values are clamped to the extreme buckets.
    """
    mag = F.least(
        F.greatest(F.floor(F.log2(F.abs(v)) * per_octave), F.lit(-_LOG_CLAMP)),
        F.lit(_LOG_CLAMP),
    )
    return (
        F.when(v > 0, F.lit(_SIGN_OFFSET) + mag)
        .when(v < 0, F.lit(-_SIGN_OFFSET) - mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def fine_bucket(v: Column, per_octave: int = _BUCKETS_PER_OCTAVE) -> Column:
    """``order_bucket(v) * SUB_BUCKETS + slice``: a finer non-decreasing integer bucket.

    The slice is the fractional position of ``log2|v| * per_octave`` inside its coarse
    bucket, scaled to ``SUB_BUCKETS`` steps and mirrored for negative values, so the
    order of values is kept across and within coarse buckets. Zero and infinite values
    take slice 0 (each is alone in its coarse bucket).
    """
    t = F.log2(F.abs(v)) * per_octave
    step = F.floor((t - F.floor(t)) * SUB_BUCKETS)
    sub = F.when((v == 0) | F.isnan(t - F.floor(t)), F.lit(0)).otherwise(
        F.least(F.greatest(step, F.lit(0)), F.lit(SUB_BUCKETS - 1))
    )
    sub = F.when(v < 0, F.lit(SUB_BUCKETS - 1) - sub).otherwise(sub)
    return (order_bucket(v, per_octave) * F.lit(SUB_BUCKETS) + sub).cast("long")


def _target_rank(p: float, n: Column) -> Column:
    """``ceil(p * n)`` in exact decimal arithmetic, at least 1."""
    frac = F.lit(Decimal(repr(float(p))))
    return F.greatest(F.ceil(frac * n.cast("decimal(20,0)")), F.lit(1)).cast("long")


def unpivot_measures(df: DataFrame, group_cols: list[str], measures: dict[str, Column | str]) -> DataFrame:
    """Rows of ``(group..., measure, v)``, one per input row and measure, nulls dropped."""
    pairs = [
        F.struct(F.lit(name).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("v"))
        for name, c in measures.items()
    ]
    return (
        df.select(*group_cols, F.inline(F.array(*pairs)))
        .where(F.col("v").isNotNull())
    )


def _locate_buckets(
    bucket_weights: DataFrame, keys: list[str], probs: list[float], totals: tuple[str, ...] = ()
) -> DataFrame:
    """From ``(keys..., _b, _bw, totals...)`` bucket weights, the bucket holding each
    target rank.

    Returns ``(keys..., _b, p, n, _local, _tw, totals...)`` where ``_local`` is the
    target rank within that bucket, ``_tw`` the bucket's weight and each of ``totals``
    is summed over the group's buckets.
    The window runs over one group's buckets (a few thousand rows at most).
    """
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = bucket_weights.select(
        *keys,
        "_b",
        "_bw",
        (F.sum("_bw").over(running) - F.col("_bw")).alias("_before"),
        F.sum("_bw").over(by_key).alias("_n"),
        *[F.sum(c).over(by_key).alias(c) for c in totals],
    )
    ranks = F.array(
        *[F.struct(F.lit(float(p)).alias("p"), _target_rank(p, F.col("_n")).alias("k")) for p in probs]
    )
    return (
        buckets.select("*", F.inline(ranks))
        .where((F.col("_before") < F.col("k")) & (F.col("k") <= F.col("_before") + F.col("_bw")))
        .select(
            *keys,
            "_b",
            "p",
            F.col("_n").cast("long").alias("n"),
            (F.col("k") - F.col("_before")).alias("_local"),
            F.col("_bw").alias("_tw"),
            *totals,
        )
    )


def _rank_in_bucket(
    weighted: DataFrame,
    targets: DataFrame,
    keys: list[str],
    broadcast_targets: bool = True,
    totals: tuple[str, ...] = (),
) -> DataFrame:
    """Rank the distinct values inside each target bucket and pick the target rank.

    ``targets`` has one row per group and probability. When the caller's groups are
    bounded (zones, services) it is broadcast, so the large row side is filtered in
    place instead of being shuffled to meet it. ``totals`` (one value per group) pass
    through to the result.
    """
    t = F.broadcast(targets) if broadcast_targets else targets
    inside = weighted.join(t, on=[*keys, "_b"], how="inner")
    per_value = inside.groupBy(*keys, "p", "n", "_local", *totals, "_v").agg(F.sum("_w").alias("_w"))
    within = Window.partitionBy(*keys, "p").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = per_value.withColumn("_cum", F.sum("_w").over(within))
    return (
        ranked.where(F.col("_cum") >= F.col("_local"))
        .groupBy(*keys, "p", "n", *totals)
        .agg(F.min("_v").alias("q"))
    )


def _refine_targets(
    weighted: DataFrame, big: DataFrame, keys: list[str], broadcast_targets: bool, totals: tuple[str, ...]
) -> DataFrame:
    """For target buckets too large to rank directly, the finer slice holding the rank.

    Rows of those buckets are counted per ``fine_bucket`` slice with partial
    aggregation (at most ``SUB_BUCKETS`` rows per group and probability), and running
    slice totals locate the target. Returns targets in the fine bucket numbering.
    """
    t = F.broadcast(big) if broadcast_targets else big
    slices = (
        weighted.join(t, on=[*keys, "_b"], how="inner")
        .groupBy(*keys, "p", "n", "_local", *totals, fine_bucket(F.col("_v")).alias("_fb"))
        .agg(F.sum("_w").alias("_sw"))
    )
    running = Window.partitionBy(*keys, "p").orderBy("_fb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = slices.withColumn("_before", F.sum("_sw").over(running) - F.col("_sw")).where(
        (F.col("_before") < F.col("_local")) & (F.col("_local") <= F.col("_before") + F.col("_sw"))
    )
    return located.select(
        *keys, F.col("_fb").alias("_b"), "p", "n", (F.col("_local") - F.col("_before")).alias("_local"), *totals
    )


def _pick_in_bucket(
    weighted: DataFrame,
    targets: DataFrame,
    keys: list[str],
    broadcast_targets: bool = True,
    totals: tuple[str, ...] = (),
    rank_rows_limit: int = RANK_ROWS_LIMIT,
) -> DataFrame:
    """The target value per group and probability, ranking at most one bounded slice.

    Target buckets of up to ``rank_rows_limit`` rows are ranked directly; larger ones
    are narrowed to one fine slice first (``_refine_targets``). The two sets of targets
    are disjoint, so the results are simply unioned.
    """
    direct = targets.where(F.col("_tw") <= rank_rows_limit).drop("_tw")
    big = targets.where(F.col("_tw") > rank_rows_limit).drop("_tw")
    picked = _rank_in_bucket(weighted, direct, keys, broadcast_targets, totals)
    refined = _refine_targets(weighted, big, keys, broadcast_targets, totals)
    fine = weighted.withColumn("_b", fine_bucket(F.col("_v")))
    return picked.unionByName(_rank_in_bucket(fine, refined, keys, broadcast_targets, totals))


def exact_quantiles_from_histogram(
    hist: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str = "v",
    weight: str = "w",
    broadcast_targets: bool = True,
    rank_rows_limit: int = RANK_ROWS_LIMIT,
) -> DataFrame:
    """Exact ``q(p)`` per ``keys`` from weighted rows ``(keys..., value, weight)``.

    Returns ``(keys..., p double, n long, q double)``, one row per key and probability.
    Rows need not be distinct values: equal values are summed inside the target bucket.
    Two passes over the input: bucket totals (partially aggregated, tiny), then only
    the rows of the target buckets.
    """
    hb = hist.select(*keys, F.col(value).alias("_v"), F.col(weight).cast("long").alias("_w")).withColumn(
        "_b", order_bucket(F.col("_v"))
    )
    targets = _locate_buckets(hb.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bw")), keys, probs)
    return _pick_in_bucket(hb, targets, keys, broadcast_targets, rank_rows_limit=rank_rows_limit)


def quantiles_from_buckets(
    rows: DataFrame,
    bucket_weights: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str,
    broadcast_targets: bool = True,
    totals: tuple[str, ...] = (),
    rank_rows_limit: int = RANK_ROWS_LIMIT,
) -> DataFrame:
    """Exact quantiles when the caller already aggregated ``(keys..., _b, _bw, totals...)``.

    ``rows`` are the raw rows (weight 1 each); ``_b`` must be ``order_bucket(value)``.
    Lets a caller fold the bucket counts into an aggregation it runs anyway. Each
    column of ``totals`` (per-bucket partial sums) is summed per group in the same
    window that locates the target bucket and returned beside ``q``, so the caller
    needs no second aggregation and no join to get group totals.
    """
    hb = rows.select(*keys, F.col(value).alias("_v"), F.lit(1).cast("long").alias("_w")).withColumn(
        "_b", order_bucket(F.col("_v"))
    )
    targets = _locate_buckets(bucket_weights, keys, probs, totals)
    return _pick_in_bucket(hb, targets, keys, broadcast_targets, totals, rank_rows_limit)


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    probs: list[float],
    value: str = "v",
    broadcast_targets: bool = True,
    rank_rows_limit: int = RANK_ROWS_LIMIT,
) -> DataFrame:
    """Exact ``q(p)`` per ``keys`` directly over rows (each row weighs 1)."""
    return exact_quantiles_from_histogram(
        df.select(*keys, value, F.lit(1).alias("_one")),
        keys,
        probs,
        value,
        "_one",
        broadcast_targets,
        rank_rows_limit,
    )


def grouped_quantiles(
    df: DataFrame,
    group_cols: list[str],
    measures: dict[str, Column | str],
    probs: list[float],
    exact: bool = True,
    accuracy: int = 20_000,
    rank_rows_limit: int = RANK_ROWS_LIMIT,
) -> DataFrame:
    """Quantiles of several measures per group: ``(group..., measure, p, n, q)``.

    ``exact=False`` uses Spark's mergeable sketch (``percentile_approx``): the rank of
    the returned value is within ``n / accuracy`` of the target, memory per group is
    bounded by ``accuracy``, and no histogram shuffle is needed.
    """
    long_df = unpivot_measures(df, group_cols, measures)
    keys = [*group_cols, "measure"]
    if exact:
        return exact_quantiles(long_df, keys, probs, rank_rows_limit=rank_rows_limit)
    approx = long_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("_qs"),
    )
    return approx.select(
        *keys,
        F.posexplode("_qs").alias("_i", "q"),
        "n",
    ).select(
        *keys,
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "n",
        "q",
    )
