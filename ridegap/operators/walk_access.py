"""What share of each zone lies within walking distance of a stop.

Each zone is cut by evenly spaced horizontal lines. On a line, the zone's area and the circles
around stops are intervals with exact ends; the shares of all lines together give that of the area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.geometry import grid_cells
from ridegap.operators.spatial import DEFAULT_CELL
from ridegap.operators.zones import zone_edges, zone_parts

WALK_FEET = 1320.0
LINES = 256
# Square feet below which a zone counts as one without area, as rounding alone gives that much.
NO_AREA = 0.01
LINE = ["location_id", "slab", "line"]


def scan_slabs(zones: DataFrame, lines: int = LINES) -> DataFrame:
    """``location_id, slab, low, high, step, lines``: each zone between the heights at which its
    parts begin and end.

    About ``lines`` lines are spread over a zone's height, and at least an eighth of that over
    each slab, so that small islands far apart are measured as closely as one large area.
    """
    heights = zone_parts(zones).select("location_id", F.explode(F.array("ymin", "ymax")).alias("low")).distinct()
    by_height = Window.partitionBy("location_id").orderBy("low")
    whole = Window.partitionBy("location_id")
    slabs = heights.where("low IS NOT NULL").select(
        "location_id",
        F.row_number().over(by_height).alias("slab"),
        "low",
        F.lead("low").over(by_height).alias("high"),
        (F.max("low").over(whole) - F.min("low").over(whole)).alias("_height"),
    )
    height = F.col("high") - F.col("low")
    count = F.ceil(F.greatest(F.lit(lines / 8), lines * height / F.col("_height")))
    slabs = slabs.where("high > low").withColumn("lines", count).drop("_height")
    return slabs.withColumn("step", (F.col("high") - F.col("low")) / F.col("lines"))


def _lines_between(low: Column, high: Column) -> Column:
    """The numbers of a slab's lines from ``low`` up to, but not at, ``high``."""
    first, end = (F.ceil((y - F.col("low")) / F.col("step") - 0.5) for y in (low, high))
    first, last = F.greatest(first, F.lit(0)), F.least(end, F.col("lines")) - 1
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _zone_intervals(zones: DataFrame, slabs: DataFrame) -> DataFrame:
    """Per line, where it enters (``inside`` 1) and leaves (-1) a part of its zone, at ``x``."""
    a, b = F.struct(F.col("y1").alias("y"), F.col("x1").alias("x")), F.struct(F.col("y2").alias("y"), F.col("x2").alias("x"))
    # Both ways along an edge give the same lower end, and so exactly the same crossings.
    edges = zone_edges(zones).select("location_id", "part_no", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    met = edges.join(slabs, "location_id").where("b.y > low AND a.y < high")
    met = met.select("*", _lines_between(F.col("a.y"), F.col("b.y")).alias("line"))
    y = F.col("low") + (F.col("line") + 0.5) * F.col("step")
    x = F.col("a.x") + (y - F.col("a.y")) * (F.col("b.x") - F.col("a.x")) / (F.col("b.y") - F.col("a.y"))
    crossings = met.select(*LINE, "part_no", "step", x.alias("x"))
    order = F.row_number().over(Window.partitionBy(*LINE, "part_no").orderBy("x"))
    return crossings.select(*LINE, "step", "x", F.when(order % 2 == 1, 1).otherwise(-1).alias("inside"), F.lit(0).alias("near"))


def _walk_intervals(points: DataFrame, zones: DataFrame, slabs: DataFrame, feet: float) -> DataFrame:
    """Per line, where it enters (``near`` 1) and leaves (-1) the circles around points ``x, y``.

    Circles that begin within the same foot of a line count as one, so a line never holds more
    intervals than it is feet long, however many stops there are.
    """
    box = [F.col(side) + reach for side, reach in (("xmin", -feet), ("ymin", -feet), ("xmax", feet), ("ymax", feet))]
    parts = zone_parts(zones).where("xmin IS NOT NULL")
    cells = parts.select("location_id", F.inline(grid_cells(*box, DEFAULT_CELL))).distinct()
    at = [F.floor(F.col(c) / DEFAULT_CELL).alias(f"c{c}") for c in ("x", "y")]
    near = points.select("x", "y").distinct().select("*", *at).join(cells, ["cx", "cy"]).drop("cx", "cy")
    near = near.join(slabs, "location_id").where((F.col("y") + feet > F.col("low")) & (F.col("y") - feet < F.col("high")))
    near = near.select("*", _lines_between(F.col("y") - feet, F.col("y") + feet).alias("line"))
    away = F.col("low") + (F.col("line") + 0.5) * F.col("step") - F.col("y")
    half = F.sqrt(F.greatest(F.lit(feet * feet) - away * away, F.lit(0.0)))
    circles = near.select(*LINE, "step", (F.col("x") - half).alias("_from"), (F.col("x") + half).alias("_to"))
    merged = circles.groupBy(*LINE, "step", F.floor("_from").alias("_foot")).agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    ends = F.array(*(F.struct(F.col(c).alias("x"), F.lit(0).alias("inside"), F.lit(n).alias("near")) for c, n in (("_from", 1), ("_to", -1))))
    return merged.select(*LINE, "step", F.inline(ends))


def served_shares(zones: DataFrame, points: DataFrame, feet: float = WALK_FEET, lines: int = LINES) -> DataFrame:
    """``location_id, served_share``: the share of each zone's area within ``feet`` of a point.

    Overlapping parts and circles count once and holes not at all. Zones without area have no
    row. Points without a position are ignored.
    """
    slabs = scan_slabs(zones, lines)
    known = points.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    ends = _zone_intervals(zones, slabs).unionByName(_walk_intervals(known, zones, slabs, feet))
    along = Window.partitionBy(*LINE).orderBy("x")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "location_id",
        (F.col("step") * (F.lead("x").over(along) - F.col("x"))).alias("area"),
        (F.sum("inside").over(so_far) > 0).alias("inside"),
        (F.sum("near").over(so_far) > 0).alias("near"),
    ).where("inside")
    areas = pieces.groupBy("location_id").agg(F.sum("area").alias("area"), F.sum(F.when(F.col("near"), F.col("area")).otherwise(0.0)).alias("served"))
    return areas.where(F.col("area") > NO_AREA).select("location_id", F.least(F.col("served") / F.col("area"), F.lit(1.0)).alias("served_share"))


def walk_access(zones: DataFrame, shares: DataFrame, rides: DataFrame) -> DataFrame:
    """Every mapped zone with its served share, null without area, and the ``rides`` that end there."""
    counts = rides.groupBy(F.col("do_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("rides"))
    joined = zones.select("location_id").join(shares, "location_id", "left").join(counts, "location_id", "left")
    return joined.select("location_id", "served_share", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"))
