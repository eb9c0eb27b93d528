"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a cosine bound is a distance bound. Pivots drawn from the data cut each
label's vectors into cells, every vector going to its nearest pivot. By the triangle
inequality a vector can only have partners in another cell if it lies close to the boundary
between the two pivots; it is copied to those cells, and every cell is then joined on its
own. Cells that are still large are compared block by block. A task returns link counts and
one link per vector that keeps the linked vectors connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.components import connected_components
from ridegap.session import materialize

MIN_COSINE = 0.98
CELL_VECTORS = 10_000
MAX_PIVOTS = 2_000
BLOCK_VECTORS = 4_000
COMPARED_ROWS = 500
ROUNDING = 1e-9


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of one length, as rows of length one in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which other cells it visits (one column per cell).

    A vector's distance to the plane midway between two pivots is the difference of its
    squared distances to them over twice their own distance. Of two cells it is always the
    later one's vectors that visit, so every pair meets once.
    """
    squares = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    near = squares - squares.min(axis=1, keepdims=True) <= 2 * radius * apart + ROUNDING
    return home, near & (np.arange(len(pivots)) < home[:, None])


def link_blocks(left: np.ndarray, right: np.ndarray | None, sizes: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, weighted by ``sizes``, and the first row it is connected to.

    Rows of ``right`` follow those of ``left``; without ``right`` the rows of ``left`` are
    compared with one another.
    """
    other, shift = (left, 0) if right is None else (right, len(left))
    links, group = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    for at in range(0, len(left), COMPARED_ROWS):
        linked = left[at : at + COMPARED_ROWS] @ other.T >= min_cosine
        if right is None:
            np.fill_diagonal(linked[:, at:], False)
        own = np.arange(at, at + len(linked))
        links[own] += linked @ sizes[shift : shift + len(other)]
        if right is not None:
            links[shift:] += sizes[own] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            met = np.unique(np.append(group[shift + np.flatnonzero(linked[i])], group[at + i]))
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    return links, group


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_vectors: int = CELL_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """``vec_id, n_links, component_id``: one row per input row.

    ``n_links`` counts the other vectors of the same label whose cosine reaches
    ``min_cosine``, equal vectors and repeated rows included; ``component_id`` is the smallest
    id reachable over such links. Vectors that are null or zero, hold null or non-finite
    components or have no label or id link with nothing and are their own component; vectors
    of different lengths never link. Other columns are ignored, and an empty table gives an
    empty result. Pivots are a sample of at most about ``MAX_PIVOTS`` vectors; the result does
    not depend on it.
    """
    radius = sqrt(2 - 2 * min_cosine)
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    named = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    named = named.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Equal vectors take part once, under their smallest id.
    classes = named.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("size"))
    classes = materialize(classes.withColumn("length", F.size("vector")))

    cell = max(cell_vectors, classes.count() / MAX_PIVOTS)
    large = classes.groupBy("label", "length").agg(F.count("*").alias("n")).where(F.col("n") > cell)
    # Labels with more vectors than a cell are at most as many as pivots.
    drawn = F.pmod(F.xxhash64("class_id"), F.lit(1 << 40)) * F.col("n") < F.ceil(F.col("n") / cell) * F.lit(float(1 << 40))
    sample = classes.join(F.broadcast(large), ["label", "length"]).where(drawn).orderBy("class_id").select("label", "length", "vector").toArrow()
    keys = list(zip(sample["label"].to_pylist(), sample["length"].to_pylist()))
    places: dict[tuple, list[int]] = {}
    for i, key in enumerate(keys):
        places.setdefault(key, []).append(i)
    shared = rows.sparkSession.sparkContext.broadcast({key: unit_vectors(sample["vector"].take(own)) for key, own in places.items()})

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(b["label"].to_pylist(), b["length"].to_pylist())):
                own.setdefault(key, []).append(i)
            for key, members in own.items():
                for at in range(0, len(members), COMPARED_ROWS):
                    part = b.take(pa.array(members[at : at + COMPARED_ROWS]))
                    home, row = np.zeros(len(part), np.int64), np.arange(len(part))
                    visitor = visited = np.zeros(0, np.int64)
                    if key in shared.value:
                        home, visits = cells_of(unit_vectors(part["vector"]), shared.value[key], radius)
                        visitor, visited = np.nonzero(visits)
                    out = part.take(pa.array(np.append(row, visitor)))
                    out = out.append_column("cell", pa.array(np.append(home, visited).astype(np.int32)))
                    yield out.append_column("visits", pa.array([False] * len(row) + [True] * len(visitor)))

    vector_type = classes.schema["vector"].dataType.simpleString()
    schema = f"label string, vector {vector_type}, class_id long, size long, length int, cell int, visits boolean"
    settled = classes.select("label", "vector", "class_id", "size", "length").mapInArrow(settle, schema)
    settled = materialize(settled)

    # A cell's vectors lie in blocks, visitors in the last ones; every block of its own meets all from itself on.
    where = ["label", "length", "cell"]
    blocks = settled.groupBy(*where).agg(
        F.ceil(F.count_if(~F.col("visits")) / block_vectors).cast("int").alias("own"), F.ceil(F.count_if("visits") / block_vectors).cast("int").alias("more")
    )
    number = F.when(F.col("visits"), F.col("own") + F.pmod(F.xxhash64("class_id"), "more")).otherwise(F.pmod(F.xxhash64("class_id"), "own")).cast("int")
    placed = settled.join(blocks, where).withColumn("block", number)
    meetings = F.transform(F.sequence(F.lit(0), F.col("own") + F.col("more") - 1), lambda k: F.struct(F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))
    placed = placed.select("*", F.inline(F.filter(meetings, lambda m: m["a"] < F.col("own"))))

    def compare(table: pa.Table) -> pa.Table:
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        block = table["block"].to_numpy()
        first = np.flatnonzero(block == a)
        second = np.flatnonzero(block == b) if a != b else first[:0]
        table = table.take(pa.array(np.append(first, second)))
        unit, ids = unit_vectors(table["vector"]), table["class_id"].to_numpy()
        links, group = link_blocks(unit[: len(first)], unit[len(first) :] if a != b else None, table["size"].to_numpy(), min_cosine)
        on = np.flatnonzero(links)
        return pa.table({"class_id": ids[on], "links": links[on], "linked_id": ids[group[on]]})

    found = placed.select(*where, "a", "b", "block", "class_id", "size", "vector").groupBy(*where, "a", "b")
    found = materialize(found.applyInArrow(compare, "class_id long, links long, linked_id long"))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("class_id").alias("a"), F.col("linked_id").alias("b"))).toDF("class_id", "root")
    linked = classes.join(links, "class_id", "left").join(roots, "class_id", "left")
    linked = linked.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("root", "class_id").alias("component_id"))
    alone = named.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.where("usable").join(linked, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionByName(alone)
