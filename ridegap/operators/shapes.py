"""Route paths: projected vertices, polylines, segments and shape ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.projection import NY_LONG_ISLAND_FT, LambertConformalConic


def projected_points(shapes: DataFrame, proj: LambertConformalConic = NY_LONG_ISLAND_FT) -> DataFrame:
    """One row per shape vertex with its integer sequence and projected position.

    Casts are strict (ANSI): a coordinate or sequence that is not a number fails the
    job instead of silently dropping a vertex.
    """
    lon = F.col("shape_pt_lon").cast("double")
    lat = F.col("shape_pt_lat").cast("double")
    x, y = proj.project(lon, lat)
    return shapes.select(
        "feed",
        "shape_id",
        F.trim(F.col("shape_pt_sequence")).cast("int").alias("seq"),
        lon.alias("lon"),
        lat.alias("lat"),
        x.alias("x"),
        y.alias("y"),
    )


def shape_segments(points: DataFrame) -> DataFrame:
    """Consecutive vertex pairs per shape, ``seg_no`` from 1 in sequence order.

    A window per shape (bounded by one path's vertex count) pairs each vertex with the
    next; single-vertex shapes yield nothing, zero-length segments stay.
    """
    w = Window.partitionBy("feed", "shape_id").orderBy("seq")
    nxt = points.select(
        "feed",
        "shape_id",
        F.row_number().over(w).alias("seg_no"),
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
        F.lead("x").over(w).alias("x2"),
        F.lead("y").over(w).alias("y2"),
    )
    return nxt.where(F.col("x2").isNotNull()).select(
        "feed", "shape_id", F.col("seg_no").cast("int").alias("seg_no"), "x1", "y1", "x2", "y2"
    )


def shape_lines(points: DataFrame) -> DataFrame:
    """One polyline summary per shape with at least two vertices."""
    segs = shape_segments(points)
    length = F.sqrt((F.col("x2") - F.col("x1")) ** 2 + (F.col("y2") - F.col("y1")) ** 2)
    return segs.groupBy("feed", "shape_id").agg(
        (F.count(F.lit(1)) + 1).cast("long").alias("point_count"),
        F.sum(length).alias("length_ft"),
        F.min_by(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.col("seg_no")).alias("s"),
        F.max_by(F.struct(F.col("x2").alias("x"), F.col("y2").alias("y")), F.col("seg_no")).alias("e"),
    ).select(
        "feed",
        "shape_id",
        "point_count",
        "length_ft",
        F.col("s.x").alias("start_x"),
        F.col("s.y").alias("start_y"),
        F.col("e.x").alias("end_x"),
        F.col("e.y").alias("end_y"),
    )


def shape_owners(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Each distinct shape's owning route and direction: the trip with the smallest id.

    Shapes no trip uses keep null owners; ids only match within their own feed.
    """
    ids = shapes.select("feed", "shape_id").distinct()
    owners = (
        trips.where(F.col("shape_id").isNotNull())
        .groupBy("feed", "shape_id")
        .agg(F.min_by(F.struct("route_id", "direction_id"), F.col("trip_id")).alias("o"))
    )
    return ids.join(owners, on=["feed", "shape_id"], how="left").select(
        "feed", "shape_id", F.col("o.route_id").alias("route_id"), F.col("o.direction_id").alias("direction_id")
    )
