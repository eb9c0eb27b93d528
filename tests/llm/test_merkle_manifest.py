"""Manifests against trees hashed in one piece, on documents made up for the tests."""

from hashlib import sha256

import pytest

from ridegap.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes, fanout):
    """The root, and each leaf's siblings from the leaf up."""
    place, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for own, at in zip(siblings, place):
            run = at - at % fanout
            own += nodes[run:at] + nodes[at + 1 : run + fanout]
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        place = [p // fanout for p in place]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, levels", [(16, 3), (2, 1), (3, 1)])
def test_manifest_equals_trees_hashed_whole(spark, fanout, levels):
    rows = [(i * 7 % 61, "é" if i % 3 else "b", None, i, f"text {i} ü", 1, "x") for i in range(61)]
    rows += [(100, None, "en", None, None, None, None), (101, "", "en", 1, "", None, None), (102, "one", "en", 1, "t" * 100_000, None, None)]
    got = M.build_manifest(spark.createDataFrame(rows, SCHEMA), fanout=fanout, block_levels=levels).withColumn("folded", M.fold_proof(M.F.col("leaf"), M.F.col("proof"))).collect()
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]], fanout) for s in sources}
    root, above = tree([trees[s][0] for s in sources], fanout)
    want = {}
    for s, top in zip(sources, above):
        for r, siblings in zip(own[s], trees[s][1]):
            want[r[0]] = (leaf(r), trees[s][0], root, "".join(siblings + top), root)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.proof), r.folded) for r in got} == want


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", None, None, "x", 1, "y"), (1, "a", None, None, "x", 1, "y"), (1, "a", None, None, "x", 1, "y"), (1, "a", None, None, "z", 1, "y")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = M.build_manifest(frame).collect()
    digests = [leaf(rows[0]), *sorted(map(leaf, rows[1:]))]
    assert sorted(r.leaf for r in got) == sorted(digests) and {r.root for r in got} == {digest(*digests)}
    assert M.build_manifest(frame.limit(0)).count() == 0
