"""Mix sources to target weights by Pareto order sampling.

Every document of a source is first taken as many whole times as its source's target holds
the source. The rest of the target is a sample of one more copy: documents are ranked by
random odds divided by their inclusion odds, and the first ones that fill it are taken. The
size of the sample is thus fixed, and longer documents, whose inclusion odds are higher, are
more often among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BUCKETS = 4096
SEED = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_hash(document: str, text: str, seed: int = SEED) -> Column:
    """What decides a document's draw; with the id it also tells documents apart that share one."""
    return F.xxhash64(document, text, F.lit(seed))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, documents, target``: the words each source should give.

    Sources in code-point order, null last, take the weights in turn and share the size of
    the whole corpus. A target stops at ``max_copies`` times its source; what is left over
    goes to the others by weight. Sources reach their limit in the order of limit over
    weight, so one running total finds those that do. The table has a row per source.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(order) - 1) % len(weights)).cast("int")
    weighted = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * max_copies)
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (F.sum("source_size").over(whole) - before) / left
    shared = limited.withColumn("share", share)
    # The first source that stays under its limit has the largest such share, and fixes it for the rest.
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(whole)
    target = F.least(F.col("limit").cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return shared.select("source", "source_size", "documents", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, hash, source, size, source_size, target, copies``: one row per input row.

    ``size`` counts words (null text: none); ``copies`` says how often the mix takes the
    document, from 0 to ``max_copies``. ``hash``, of id and text, decides its draw, so
    those without an id are drawn apart. Null sources form a source of their own, repeated
    rows are drawn one by one, and the same input gives the same mix. An empty table gives
    an empty mix; other columns are ignored.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            draw_hash(id_col, text_col, seed).alias("hash"),
        )
    )
    targets = materialize(source_targets(sized, weights, max_copies))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    same = sized["source"].eqNullSafe(plan["source"])
    wanted = sized.join(plan, same).select(
        sized["doc_id"], sized["source"], "size", "hash", "source_size", "documents", "target", "whole", "rest"
    )
    draw = (F.pmod("hash", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.least(F.col("rest") / F.greatest("source_size", F.lit(1)), F.lit(1 - 1e-9))
    longer = F.sqrt(F.greatest("size", F.lit(1)) * F.col("documents") / F.greatest("source_size", F.lit(1)))
    inclusion_odds = F.greatest(part / (1 - part), F.lit(1e-12)) * longer
    rank = (draw / (1 - draw)) / inclusion_odds
    # The rank without its source's factor spreads over all buckets and keeps the order.
    spread = (draw / (1 - draw)) / longer
    bucket = F.floor(spread / (1 + spread) * BUCKETS).cast("int")
    ranked = materialize(wanted.withColumns({"rank": rank, "bucket": bucket}))

    # Bucket totals find where a source's sample ends; only that bucket is ranked row by row.
    totals = ranked.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket")
    ends = (
        totals.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select(F.col("source").alias("s"), F.col("bucket").alias("last"), "before")
    )
    placed = ranked.join(ends, ranked["source"].eqNullSafe(ends["s"]), "left").drop("s")
    within = Window.partitionBy("source").orderBy("rank", "doc_id", "hash", "size")
    edge = placed.where("bucket = last").withColumn("upto", F.col("before") + F.sum("size").over(within))
    edge = edge.withColumn("taken", (F.col("upto") <= F.col("rest")).cast("int"))
    others = placed.where("last IS NULL OR bucket <> last")
    others = others.withColumn("taken", (F.col("last").isNotNull() & (F.col("bucket") < F.col("last"))).cast("int"))
    columns = ["doc_id", "hash", "source", "size", "source_size", "target", "whole", "rest", "rank", "taken"]
    sampled = others.select(columns).union(edge.select(columns))
    sampled = materialize(sampled.withColumn("taken", F.when(F.col("whole") < max_copies, F.col("taken")).otherwise(0)))
    return _close_gaps(sampled, max_copies)


def _close_gaps(sampled: DataFrame, max_copies: int) -> DataFrame:
    """Take one more document per source: the one whose size comes nearest to what is missing."""
    gaps = sampled.groupBy("source").agg((F.first("rest") - F.sum(F.col("size") * F.col("taken"))).alias("gap"))
    free = sampled.where((F.col("taken") == 0) & (F.col("whole") < max_copies))
    closing = (
        free.join(gaps.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where(F.abs(F.col("gap") - F.col("size")) < F.col("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "rank", "hash")).alias("c"))
        .select(F.col("source").alias("s"), F.col("c.hash").alias("closing"))
    )
    chosen = F.col("closing").eqNullSafe(F.col("hash")) & (F.col("taken") == 0)
    return sampled.join(closing, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "doc_id", "hash", "source", "size", "source_size", "target", (F.col("whole") + F.col("taken") + chosen.cast("int")).alias("copies")
    )
