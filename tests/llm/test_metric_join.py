"""The exact range join of vectors against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from ridegap.llm.metric_join import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, size string, cell string"


def brute_force(rows):
    """Links and smallest reachable id of every row, by comparing all pairs."""
    usable = [i for i, (_, v, label, *_) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, root = [0] * len(rows), {i: i for i in range(len(rows))}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, i in enumerate(usable):
        for j in usable[k + 1 :]:
            if rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    links[i] += 1
                    links[j] += 1
                    root[top(i)] = top(j)
    smallest = {}
    for i, r in enumerate(rows):
        smallest[top(i)] = min(smallest.get(top(i), r[0]), r[0])
    return sorted((r[0], links[i], smallest[top(i)]) for i, r in enumerate(rows))


def made_up():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 6))
    rows = [(i, (centres[i % 12] + rng.standard_normal(6) * 0.13).astype(np.float32).tolist(), i % 3 // 2, "x", "y") for i in range(400)]
    rows += [(1000 + i, rows[5][1], rows[5][2], None, None) for i in range(30)]  # one very common vector
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows += [(2000 + i, v, 0, None, None) for i, v in enumerate(odd)] + [(3000, rows[0][1], None, None, None), (3001, [2.0 * x for x in rows[0][1]], rows[0][2], None, None)]
    return rows


@pytest.mark.parametrize("cell, block", [(10_000, 4_000), (20, 4_000), (40, 15)])
def test_links_equal_all_pairs_whatever_the_cells(spark, cell, block):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_vectors(frame, cell_vectors=cell, block_vectors=block).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
