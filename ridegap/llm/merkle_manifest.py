"""A Merkle tree over a dataset with a proof for every document, built by butterfly exchange.

Documents are leaves in order of id, one tree per source, and a last tree joins the sources'
roots. Leaves lie in aligned blocks, each hashed in one task. In every further round each
block swaps roots with the blocks at its own place in the neighbouring subtrees, and hashes
their parent itself. So a block holds its whole upper proof when the root is reached, and no
pass back down the tree is needed. Text is read once, for the leaves; digests are all that
moves after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.session import materialize

FANOUT = 16
BLOCK_LEVELS = 3
PROOF = "array<struct<left:string,right:string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*columns: str) -> Column:
    """A row's digest: each value with its length in bytes before it, null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof; equal to the manifest's if nothing changed."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def levels_above(digests: list[str], total: int, fanout: int, block_levels: int) -> list[list[str]]:
    """The digests of a block of leaves level by level, up to its root.

    ``total`` counts the leaves of the whole tree; where one node remains, hashing ends.
    """
    levels = [digests]
    while len(levels) <= block_levels and total > 1:
        below, total = levels[-1], -(-total // fanout)
        levels.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, a leaf's number in its tree from 0, and ``total``, its tree's leaves.

    ``leaves`` hold ``tree, item, leaf`` and are put in that order. Rows are numbered within
    sorted partitions; only one count per partition and tree is added up across them.
    """
    ordered = leaves.repartitionByRange("tree", "item", "leaf").sortWithinPartitions("tree", "item", "leaf")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, row = None, 0
        for b in batches:
            rows = []
            for t in b.column("tree").to_pylist():
                tree, row = t, row + 1 if t == tree else 0
                rows.append(row)
            yield b.append_column("row", pa.array(rows, pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    parted = materialize(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(number, f"{schema}, part int, row long"))
    counts = parted.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    return parted.join(counts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("before")).drop("part", "row", "before")


def block_roots(numbered: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``tree, block, blocks, digest``: the root of every aligned block of leaves."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table["total"][0].as_py()
        top = levels_above(table["leaf"].to_pylist(), total, fanout, block_levels)[-1][0]
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "blocks": pa.array([-(-total // fanout**block_levels)], pa.int64()), "digest": [top]})

    blocks = numbered.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block")
    return blocks.applyInArrow(root, "tree string, block long, blocks long, digest string")


def exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Adds ``upper``, each block's proof above its own root; ``digest`` becomes its tree's root.

    Before round ``r`` a block knows the root of its aligned subtree of ``fanout**r`` blocks.
    It takes the roots of the subtrees in its run from the blocks at its own place in them;
    in a last, shorter subtree the places repeat.
    """
    state = materialize(blocks.withColumn("upper", F.array().cast(PROOF)))
    rounds, most = 0, state.agg(F.max("blocks")).first()[0] or 0
    while fanout**rounds < most:
        span = fanout**rounds
        own = F.floor(F.col("block") / span)
        last = F.floor((F.col("blocks") - 1) / span)
        run = F.floor(own / fanout) * fanout
        size = F.least(F.lit(span), F.col("blocks") - F.col("near") * span)
        wanted = state.where(F.col("blocks") > span).select("tree", "block", "blocks", own.alias("own"), F.explode(F.sequence(run, F.least(run + (fanout - 1), last))).alias("near"))
        wanted = wanted.withColumn("partner", F.col("near") * span + F.pmod(F.col("block") % span, size))
        partners = state.select("tree", F.col("block").alias("partner"), "digest")
        met = wanted.join(partners, ["tree", "partner"]).groupBy("tree", "block").agg(
            F.first("own").alias("own"), F.sort_array(F.collect_list(F.struct("near", "digest"))).alias("run")
        )

        def side(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda x: x["digest"]), "")

        level = F.struct(side(lambda x: x["near"] < F.col("own")).alias("left"), side(lambda x: x["near"] > F.col("own")).alias("right"))
        parents = met.select("tree", "block", level.alias("level"), F.sha2(side(lambda x: F.lit(True)), 256).alias("parent"))
        state = state.join(parents, ["tree", "block"], "left").select(
            "tree", "block", "blocks", F.coalesce("parent", "digest").alias("digest"), F.when(F.col("level").isNull(), F.col("upper")).otherwise(F.array_append("upper", F.col("level"))).alias("upper")
        )
        state, rounds = materialize(state), rounds + 1
    return state


def leaf_proofs(numbered: DataFrame, uppers: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``item, leaf, subroot, root, proof`` of every leaf, from its block and the proof above it."""

    def prove(leaves: pa.Table, upper: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        digests = leaves["leaf"].to_pylist()
        levels, (above,) = levels_above(digests, leaves["total"][0].as_py(), fanout, block_levels), upper["upper"].to_pylist()
        runs = [["".join(level[i : i + fanout]) for i in range(0, len(level), fanout)] for level in levels[:-1]]
        proofs = []
        for i in range(len(digests)):
            proof = []
            for run in runs:
                text, at = run[i // fanout], 64 * (i % fanout)
                proof.append({"left": text[:at], "right": text[at + 64 :]})
                i //= fanout
            proofs.append(proof + above)
        n = len(digests)
        proof_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"item": leaves["item"], "leaf": leaves["leaf"], "subroot": upper["subroot"].to_pylist() * n, "root": upper["root"].to_pylist() * n, "proof": pa.array(proofs, proof_type)})

    kind = numbered.schema["item"].dataType.simpleString()
    left = numbered.select("tree", "block", "place", "total", "item", "leaf").groupBy("tree", "block")
    right = uppers.select("tree", "block", "upper", "subroot", "root").groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(prove, f"item {kind}, leaf string, subroot string, root string, proof {PROOF}")


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    id_col: str = "doc_id",
    source_col: str = "source",
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof``: one row per document.

    ``proof`` lists, from the leaf up, the digests to the left and right of the document's
    node; ``fold_proof`` leads from a leaf over it to ``root``. A null source is a source of
    its own and comes first; null ids come first in theirs. Rows that share an id go by
    digest, and repeated rows are leaves of their own. An empty table has no manifest rows;
    other columns don't matter.
    """
    # A mark before every name keeps null apart from an empty name, and first.
    tree = F.when(F.col(source_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source_col).cast("string")))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("item"), leaf_digest(*columns).alias("leaf"))
    shape = fanout, block_levels
    block = F.floor(F.col("place") / fanout**block_levels).alias("block")
    numbered = materialize(number_leaves(leaves).select("*", block))
    sources = exchange(block_roots(numbered, *shape), fanout)
    subroots = sources.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("digest").alias("leaf"))
    ranked = number_leaves(subroots).select("*", block)
    tops = exchange(block_roots(ranked, *shape), fanout).withColumns({"subroot": F.col("digest"), "root": F.col("digest")})
    joined = leaf_proofs(ranked, tops, *shape).select(F.col("item").alias("tree"), "root", F.col("proof").alias("top"))
    uppers = sources.join(joined, "tree").select("tree", "block", F.concat("upper", "top").alias("upper"), F.col("digest").alias("subroot"), "root")
    return leaf_proofs(numbered, uppers, *shape).withColumnRenamed("item", "doc_id")
