"""Planar geometry predicates as column expressions (no division, no Python per row).

Coordinates are projected, planar doubles. Every test is written with cross products
so that collinear, touching and zero-length cases are decided by exact comparisons of
the same products.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Twice the signed area of triangle abc: > 0 left turn, < 0 right turn, 0 collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _within(v: Column, a: Column, b: Column) -> Column:
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def on_segment(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Point p lies on the closed segment (x1, y1)-(x2, y2)."""
    return (orient(x1, y1, x2, y2, px, py) == 0) & _within(px, x1, x2) & _within(py, y1, y2)


def crosses_ray_right(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Edge crosses the horizontal ray from p towards +x (half-open rule on y).

    Counting these over all rings of a polygon gives the even-odd inside test; the
    half-open rule counts a vertex on the ray exactly once.
    """
    straddles = (y1 > py) != (y2 > py)
    ahead = ((x1 - px) * (y2 - y1) + (py - y1) * (x2 - x1)) * (y2 - y1) > 0
    return straddles & ahead


def segments_intersect(
    ax: Column, ay: Column, bx: Column, by: Column,
    cx: Column, cy: Column, dx: Column, dy: Column,
) -> Column:
    """Closed segments ab and cd share at least one point (touching counts)."""
    d1 = orient(cx, cy, dx, dy, ax, ay)
    d2 = orient(cx, cy, dx, dy, bx, by)
    d3 = orient(ax, ay, bx, by, cx, cy)
    d4 = orient(ax, ay, bx, by, dx, dy)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (
        ((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0))
    )
    touch = (
        ((d1 == 0) & _within(ax, cx, dx) & _within(ay, cy, dy))
        | ((d2 == 0) & _within(bx, cx, dx) & _within(by, cy, dy))
        | ((d3 == 0) & _within(cx, ax, bx) & _within(cy, ay, by))
        | ((d4 == 0) & _within(dx, ax, bx) & _within(dy, ay, by))
    )
    return proper | touch


def grid_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell: float) -> Column:
    """Array of ``struct(cx, cy)`` grid cells of side ``cell`` covering a bounding box."""
    c = F.lit(float(cell))
    xs = F.sequence(F.floor(xmin / c), F.floor(xmax / c))
    ys = F.sequence(F.floor(ymin / c), F.floor(ymax / c))
    return F.flatten(
        F.transform(xs, lambda gx: F.transform(ys, lambda gy: F.struct(gx.alias("cx"), gy.alias("cy"))))
    )


def bands(ymin: Column, ymax: Column, height: float) -> Column:
    """Array of horizontal band numbers of height ``height`` spanned by ``[ymin, ymax]``."""
    h = F.lit(float(height))
    return F.sequence(F.floor(ymin / h), F.floor(ymax / h))
