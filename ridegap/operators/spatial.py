"""Distributed spatial joins against the zone layer, as equi-joins on grid keys.

Spark has no spatial predicates, and a bare predicate join plans as a nested loop.
Both joins here turn geometry into equality keys first:

* **Point in zone** (strict containment). Points meet candidate polygon parts on grid
  cells of the parts' bounding boxes, then meet only the ring edges that cross the
  point's horizontal band (an edge is listed in every band its y-range spans). Those
  are exactly the edges a horizontal ray from the point can cross, so the even-odd
  count is exact, and an on-edge test on the same rows excludes boundary points.
* **Segment touches zone** (closed intersection). A segment touches a polygon area
  iff it meets a ring edge, or (meeting none) its first endpoint is strictly inside; the
  same holds for a whole path of connected segments.
  Segments meet edges on shared grid cells of their bounding boxes; the endpoint test
  reuses the point join.

Cell and band sizes are in the layer's units (feet for state-plane zones). The zone
layer is small and fixed, but nothing here broadcasts it blindly: the planner picks
broadcast or shuffle joins from sizes at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap.functions.geometry import (
    bands,
    crosses_ray_right,
    grid_cells,
    on_segment,
    segments_intersect,
)
from ridegap.operators.zones import zone_edges, zone_parts

DEFAULT_CELL = 2500.0
DEFAULT_BAND = 500.0
# Largest index table (rows) that joins may broadcast: ~60 MB of edge rows.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class ZoneIndex:
    """Grid-keyed views of a zone layer, built once and shared by every spatial join.

    * ``part_cells``: ``cx, cy, location_id, part_no, xmin, ymin, xmax, ymax``, one row
      per grid cell a polygon part's bounding box covers.
    * ``banded_edges``: ``location_id, part_no, band, x1, y1, x2, y2``, one row per ring
      edge and horizontal band its y-range spans.
    * ``edge_cells``: ``cx, cy, location_id, _cx, _cy, _dx, _dy``, one row per ring edge
      and grid cell its bounding box covers.
    """

    part_cells: DataFrame
    banded_edges: DataFrame
    edge_cells: DataFrame
    cell: float
    band: float
    broadcast: bool = False

    def restrict(self, condition: F.Column) -> "ZoneIndex":
        """The index of the zones satisfying ``condition`` (on ``location_id``)."""
        return replace(
            self,
            part_cells=self.part_cells.where(condition),
            banded_edges=self.banded_edges.where(condition),
            edge_cells=self.edge_cells.where(condition),
        )

    def map(self, fn: Callable[[DataFrame], DataFrame]) -> "ZoneIndex":
        return replace(
            self, part_cells=fn(self.part_cells), banded_edges=fn(self.banded_edges), edge_cells=fn(self.edge_cells)
        )

    def with_size_check(self, max_rows: int = MAX_BROADCAST_ROWS) -> "ZoneIndex":
        """Enable broadcast joins when every index table has at most ``max_rows`` rows.

        Counting is cheap once the tables are materialized. A broadcast index lets the
        (large, growing) point and segment sides stream through hash joins without a
        shuffle; beyond the limit the joins stay shuffle joins on the grid keys.
        """
        sizes = [df.count() for df in (self.part_cells, self.banded_edges, self.edge_cells)]
        return replace(self, broadcast=max(sizes) <= max_rows)

    def side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcast else df


def build_zone_index(zones: DataFrame, cell: float = DEFAULT_CELL, band: float = DEFAULT_BAND) -> ZoneIndex:
    parts = zone_parts(zones)
    part_cells = parts.select(
        "location_id",
        "part_no",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        F.inline(grid_cells(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), cell)),
    )
    edges = zone_edges(zones)
    banded = edges.select(
        "location_id",
        "part_no",
        "x1",
        "y1",
        "x2",
        "y2",
        F.explode(bands(F.least("y1", "y2"), F.greatest("y1", "y2"), band)).alias("band"),
    )
    edge_cells = edges.select(
        "location_id",
        F.col("x1").alias("_cx"),
        F.col("y1").alias("_cy"),
        F.col("x2").alias("_dx"),
        F.col("y2").alias("_dy"),
        F.inline(
            grid_cells(
                F.least("x1", "x2"), F.least("y1", "y2"), F.greatest("x1", "x2"), F.greatest("y1", "y2"), cell
            )
        ),
    )
    return ZoneIndex(part_cells, banded, edge_cells, cell, band)


def points_in_zones(
    points: DataFrame,
    index: ZoneIndex,
    keys: list[str],
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """``(keys..., location_id)`` for every zone one of whose polygons strictly contains
    the point: inside the outer ring, on no ring edge or vertex, not inside a hole.
    """
    c, h = F.lit(float(index.cell)), F.lit(float(index.band))
    pts = points.select(
        *keys,
        F.col(x).alias("_px"),
        F.col(y).alias("_py"),
    ).where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    pts = pts.select("*", F.floor(F.col("_px") / c).alias("cx"), F.floor(F.col("_py") / c).alias("cy"))
    cand = (
        pts.join(index.side(index.part_cells), on=["cx", "cy"], how="inner")
        .where(
            F.col("_px").between(F.col("xmin"), F.col("xmax"))
            & F.col("_py").between(F.col("ymin"), F.col("ymax"))
        )
        .select(*keys, "_px", "_py", "location_id", "part_no", F.floor(F.col("_py") / h).alias("band"))
    )
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    tested = cand.join(index.side(index.banded_edges), on=["location_id", "part_no", "band"], how="inner")
    per_part = tested.groupBy(*keys, "location_id", "part_no").agg(
        F.count_if(crosses_ray_right(px, py, x1, y1, x2, y2)).alias("_crossings"),
        F.max(on_segment(px, py, x1, y1, x2, y2)).alias("_on_edge"),
    )
    inside = per_part.where((F.col("_crossings") % 2 == 1) & ~F.col("_on_edge"))
    return inside.select(*keys, "location_id").distinct()


def segments_touching_zones(segments: DataFrame, index: ZoneIndex, keys: list[str]) -> DataFrame:
    """``(keys..., location_id)`` for every zone whose area (polygons closed, holes'
    interiors removed) shares at least one point with the closed segment
    ``(x1, y1)-(x2, y2)``. ``keys`` identify a segment.

    Tests every segment's first end; for connected segments use ``paths_touching_zones``.
    """
    starts = segments.select(*keys, F.col("x1").alias("_sx"), F.col("y1").alias("_sy"))
    inside = points_in_zones(starts, index, keys, x="_sx", y="_sy")
    return _meeting_edges(segments, index, keys).unionByName(inside).distinct()


def paths_touching_zones(segments: DataFrame, index: ZoneIndex, keys: list[str]) -> DataFrame:
    """``(keys..., location_id)`` for every zone that a path shares a point with.

    ``keys`` identify a path, ``seg_no`` numbers its segments. A path that meets none of a
    zone's edges lies wholly inside or wholly outside, so one vertex decides. Where a vertex
    without position interrupts the path, each connected run counts as a path of its own.
    """
    w = Window.partitionBy(*keys).orderBy("seg_no")
    before = F.when(F.lag("x1").over(w).isNotNull(), F.lag("seg_no").over(w))
    runs = segments.select(*keys, "seg_no", "x1", "y1", before.alias("_before"))
    starts = runs.where(~F.col("_before").eqNullSafe(F.col("seg_no") - 1))
    inside = points_in_zones(starts, index, [*keys, "seg_no"], x="x1", y="y1").drop("seg_no")
    return _meeting_edges(segments, index, keys).unionByName(inside).distinct()


def adjoining_zones(zones: DataFrame, index: ZoneIndex) -> DataFrame:
    """``location_id, near_id``, both ways round, for zones whose areas share at least one point.

    Two areas share a point if a ring of one meets an edge of the other or lies inside it.
    """
    rings = zone_edges(zones).withColumnsRenamed({"location_id": "near_id", "part_no": "_part", "ring_no": "_ring"})
    corners = rings.groupBy("near_id", "_part", "_ring").agg(F.min(F.struct("x1", "y1")).alias("c")).select("*", "c.*")
    inside = points_in_zones(corners, index, ["near_id", "_part", "_ring"], x="x1", y="y1")
    met = _meeting_edges(rings, index, ["near_id"]).unionByName(inside.select("near_id", "location_id"))
    pairs = met.where("near_id <> location_id").select("location_id", "near_id")
    return pairs.union(pairs.select("near_id", "location_id")).distinct()


def _meeting_edges(segments: DataFrame, index: ZoneIndex, keys: list[str]) -> DataFrame:
    """``(keys..., location_id)``, with repeats, for segments that meet a zone's edge.

    Cells are listed only within the extent of the zones' edges, so a stray vertex far
    away adds no more cells than the zone layer has.
    """
    seg = segments.select(*keys, "x1", "y1", "x2", "y2")
    extent = index.edge_cells.agg(F.min("cx"), F.min("cy"), F.max("cx"), F.max("cy")).first()
    left, low, right, high = (v if v is not None else 0 for v in extent)
    xmin, ymin = F.greatest(F.least("x1", "x2"), F.lit(left * index.cell)), F.greatest(F.least("y1", "y2"), F.lit(low * index.cell))
    xmax = F.least(F.greatest("x1", "x2"), F.lit((right + 0.5) * index.cell))
    ymax = F.least(F.greatest("y1", "y2"), F.lit((high + 0.5) * index.cell))
    # The middle of the last cell stands for all of it; a segment may begin beyond that.
    xmin, ymin = F.least(xmin, F.lit((right + 0.5) * index.cell)), F.least(ymin, F.lit((high + 0.5) * index.cell))
    seg_cells = seg.where((xmin <= xmax) & (ymin <= ymax)).select(
        *keys,
        F.col("x1").alias("_ax"),
        F.col("y1").alias("_ay"),
        F.col("x2").alias("_bx"),
        F.col("y2").alias("_by"),
        F.inline(
            grid_cells(xmin, ymin, xmax, ymax, index.cell)
        ),
    )
    a = [F.col(n) for n in ("_ax", "_ay", "_bx", "_by", "_cx", "_cy", "_dx", "_dy")]
    return (
        seg_cells.join(index.side(index.edge_cells), on=["cx", "cy"], how="inner")
        .where(segments_intersect(*a))
        .select(*keys, "location_id")
    )
