"""Zone boundaries: GeoJSON features -> one projected multipolygon row per zone id.

Also derives the flat tables the spatial joins and map layers use: polygon parts with
their bounding boxes, ring edges, and area centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.projection import NY_LONG_ISLAND_FT, LambertConformalConic

# Property names that may carry the zone id, in order of preference.
ID_PROPERTIES = ["LocationID", "location_id", "locationid"]

_POLYGON_LL = "array<array<array<double>>>"
_MULTIPOLYGON_LL = "array<array<array<array<double>>>>"


def feature_id_expr(properties: Column) -> Column:
    """The first id property that reads as an integer (numeral strings count)."""
    return F.coalesce(
        *[F.get_json_object(properties, f"$.{name}").try_cast("bigint") for name in ID_PROPERTIES]
    )


def _lonlat_parts(geometry: Column) -> Column:
    """Polygon parts in degrees: a Polygon becomes one part, a MultiPolygon keeps its parts."""
    gtype = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    return (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON_LL)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON_LL))
    )


def parse_features(features: DataFrame) -> DataFrame:
    """``feature_id, location_id, zone, borough, parts_ll, reason`` per feature.

    ``reason`` is null for usable features, ``no_id`` when no id property reads as an
    integer, else ``no_geometry`` when the geometry is missing or not polygonal.
    """
    props = F.col("properties")
    parts = _lonlat_parts(F.col("geometry"))
    usable_parts = F.when(F.size(F.filter(parts, lambda p: F.size(p) > 0)) > 0, parts)
    return features.select(
        F.col("feature_id").cast("long").alias("feature_id"),
        feature_id_expr(props).alias("location_id"),
        F.get_json_object(props, "$.zone").alias("zone"),
        F.get_json_object(props, "$.borough").alias("borough"),
        usable_parts.alias("parts_ll"),
    ).withColumn(
        "reason",
        F.when(F.col("location_id").isNull(), F.lit("no_id")).when(
            F.col("parts_ll").isNull(), F.lit("no_geometry")
        ),
    )


def quarantine(features: DataFrame) -> DataFrame:
    """Features that cannot become zone rows, with the reason."""
    return parse_features(features).where(F.col("reason").isNotNull()).select(
        "feature_id", "location_id", "reason"
    )


def project_parts(parts_ll: Column, proj: LambertConformalConic) -> Column:
    """Nested ``transform`` projecting every vertex ``[lon, lat]`` to ``struct(x, y)``."""
    return F.transform(
        parts_ll,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(ring, lambda pt: proj.project_struct(pt[0], pt[1])),
        ),
    )


def in_degrees(parts: Column) -> Column:
    """False when every vertex lies beyond any longitude or latitude, so that the
    coordinates must be projected already."""
    return F.exists(F.flatten(F.flatten(parts)), lambda pt: (F.abs(pt[0]) <= 180) & (F.abs(pt[1]) <= 90))


def as_points(parts: Column) -> Column:
    """Every vertex ``[x, y]`` as ``struct(x, y)``, unchanged."""
    return F.transform(
        parts,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda pt: F.struct(pt[0].alias("x"), pt[1].alias("y")))
        ),
    )


def zone_boundaries(features: DataFrame, proj: LambertConformalConic = NY_LONG_ISLAND_FT) -> DataFrame:
    """One row per zone id with all its polygons projected, names from its lowest feature.

    Polygons are ordered by feature id then part order; rings and vertices keep file
    order. Grouping is per zone id, so each group holds one zone's features only.
    Features already in ``proj``'s coordinates (see ``in_degrees``) are taken as they are.
    """
    parsed = parse_features(features).where(F.col("reason").isNull())
    parts = F.col("parts_ll")
    projected = parsed.select(
        "feature_id",
        "location_id",
        "zone",
        "borough",
        F.when(F.coalesce(in_degrees(parts), F.lit(True)), project_parts(parts, proj))
        .otherwise(as_points(parts))
        .alias("parts"),
    )
    grouped = projected.groupBy("location_id").agg(
        F.min_by(F.struct("zone", "borough"), F.col("feature_id")).alias("names"),
        F.array_sort(F.collect_list(F.struct("feature_id", "parts"))).alias("_by_feature"),
    )
    polygons = F.flatten(F.transform("_by_feature", lambda s: s["parts"]))
    with_polys = grouped.select(
        "location_id",
        F.col("names.zone").alias("zone"),
        F.col("names.borough").alias("borough"),
        polygons.alias("polygons"),
    )
    verts = F.flatten(F.flatten(F.col("polygons")))
    return with_polys.select(
        "location_id",
        "zone",
        "borough",
        F.size("polygons").cast("int").alias("part_count"),
        F.size(verts).cast("long").alias("vertex_count"),
        "polygons",
        F.struct(
            F.array_min(F.transform(verts, lambda p: p["x"])).alias("xmin"),
            F.array_min(F.transform(verts, lambda p: p["y"])).alias("ymin"),
            F.array_max(F.transform(verts, lambda p: p["x"])).alias("xmax"),
            F.array_max(F.transform(verts, lambda p: p["y"])).alias("ymax"),
        ).alias("bbox"),
    )


def zone_parts(zones: DataFrame) -> DataFrame:
    """``location_id, part_no, xmin, ymin, xmax, ymax``: one row per polygon part."""
    exploded = zones.select("location_id", F.posexplode("polygons").alias("part_no", "poly"))
    verts = F.flatten(F.col("poly"))
    return exploded.select(
        "location_id",
        F.col("part_no").cast("int").alias("part_no"),
        F.array_min(F.transform(verts, lambda p: p["x"])).alias("xmin"),
        F.array_min(F.transform(verts, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(verts, lambda p: p["x"])).alias("xmax"),
        F.array_max(F.transform(verts, lambda p: p["y"])).alias("ymax"),
    )


def zone_edges(zones: DataFrame) -> DataFrame:
    """``location_id, part_no, ring_no, x1, y1, x2, y2``: every ring edge, ring closed.

    The closing edge from the last vertex back to the first is always added; for rings
    already closed it has zero length and changes no test.
    """
    parts = zones.select("location_id", F.posexplode("polygons").alias("part_no", "poly"))
    rings = parts.select(
        "location_id", "part_no", F.posexplode("poly").alias("ring_no", "ring")
    ).where(F.size("ring") > 0)
    edges = rings.select(
        "location_id",
        F.col("part_no").cast("int").alias("part_no"),
        F.col("ring_no").cast("int").alias("ring_no"),
        F.explode(
            F.transform(
                "ring",
                lambda p, i: F.struct(
                    p["x"].alias("x1"),
                    p["y"].alias("y1"),
                    F.col("ring")[(i + 1) % F.size("ring")]["x"].alias("x2"),
                    F.col("ring")[(i + 1) % F.size("ring")]["y"].alias("y2"),
                ),
            )
        ).alias("e"),
    )
    return edges.select("location_id", "part_no", "ring_no", "e.*")


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Planar area and area centroid per zone; outer rings add, holes subtract.

    Ring role comes from position (first ring of a part is its outer ring), not from
    winding, and each ring's signed sums are normalised by the sign of its own area.
    Coordinates are shifted to the zone's bbox corner first to keep precision at
    state-plane magnitudes. A zone without area gets the mean of its vertices.
    """
    origin = zones.select("location_id", F.col("bbox.xmin").alias("ox"), F.col("bbox.ymin").alias("oy"))
    e = zone_edges(zones).join(origin, "location_id")
    x1, y1 = F.col("x1") - F.col("ox"), F.col("y1") - F.col("oy")
    x2, y2 = F.col("x2") - F.col("ox"), F.col("y2") - F.col("oy")
    cross = x1 * y2 - x2 * y1
    per_ring = e.groupBy("location_id", "part_no", "ring_no", "ox", "oy").agg(
        (F.sum(cross) / 2).alias("a"),
        (F.sum((x1 + x2) * cross) / 6).alias("sx"),
        (F.sum((y1 + y2) * cross) / 6).alias("sy"),
        F.sum(x1).alias("vx"),
        F.sum(y1).alias("vy"),
        F.count("*").alias("vertices"),
    )
    role = F.when(F.col("ring_no") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    orient_sign = F.signum("a")
    signed = per_ring.select(
        "location_id",
        "ox",
        "oy",
        (role * F.abs("a")).alias("a"),
        (role * orient_sign * F.col("sx")).alias("sx"),
        (role * orient_sign * F.col("sy")).alias("sy"),
        "vx",
        "vy",
        "vertices",
    )
    total = signed.groupBy("location_id", "ox", "oy").agg(
        F.sum("a").alias("area"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
        (F.sum("vx") / F.sum("vertices")).alias("mx"),
        (F.sum("vy") / F.sum("vertices")).alias("my"),
    )
    return total.select(
        "location_id",
        F.col("area").alias("area_sqft"),
        (F.coalesce(F.try_divide("sx", "area"), F.col("mx")) + F.col("ox")).alias("cx"),
        (F.coalesce(F.try_divide("sy", "area"), F.col("my")) + F.col("oy")).alias("cy"),
    )
