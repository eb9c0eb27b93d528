"""Writers for results: headered CSV, nested JSON, GeoJSON features and tables.

Every writer overwrites its target, which makes re-running a job after a failure safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A quote in a field is doubled, and names keep the spaces around them.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, order_by: list[F.Column | str] | None = None) -> None:
    """One headered CSV file (for zone-sized results), in the given order if any.

    The task that writes the file sorts it: Spark doesn't promise to keep the order of a
    sorted frame when it merges partitions.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, null fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_json_array(df: DataFrame, path: str, order_by: list[F.Column] | None = None) -> None:
    """One UTF-8 JSON array document of all rows, null fields kept, in the given order.

    Meant for results bounded by the route or zone count: the rows are gathered into a
    single array value by one aggregate, never collected to the driver.
    """
    keyed = df.select(
        F.struct(*(order_by or [F.lit(0)])).alias("_k"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("_j"),
    )
    doc = keyed.agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_j"))), lambda s: s["_j"]), ","),
            F.lit("]"),
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").text(path)


def write_geojson_features(df: DataFrame, geometry_col: str, path: str) -> None:
    """Newline-delimited GeoJSON features: ``geometry_col`` (multipolygon of
    ``struct(x, y)``) becomes the geometry, every other column a property."""
    props = [c for c in df.columns if c != geometry_col]
    coords = F.transform(
        geometry_col,
        lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*props).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
    )
    df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)
