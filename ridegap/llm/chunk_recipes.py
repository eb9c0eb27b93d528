"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal chunks wherever
they stand. Chunks get short identifiers, which are verified against the chunks' bytes: each
distinct chunk moves once. Documents are then compared by their ordered identifier lists,
a few bytes per kilobyte of text, and the texts themselves never move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.session import materialize

# A chunk has 512 to 4,096 characters and ends, if it can, after a vowel, one more character and a space.
CHUNK = r"(?s).{512,4096}?(?<=[aeiouáéíóúäöü]. )|.{1,4096}"
SPACES = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """Each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def chunk_identifier(chunk: Column, bits: int = 64) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def shared_identifiers(chunked: DataFrame, bits: int = 64) -> DataFrame:
    """``id`` of each identifier that different chunks share.

    One aggregation compares the chunks' bytes, so each distinct chunk moves once.
    """
    chunks = chunked.select(F.explode("chunks").alias("chunk"))
    ends = chunks.groupBy(chunk_identifier(F.col("chunk"), bits).alias("id")).agg(F.min("chunk").alias("first"), F.max("chunk").alias("last"))
    return ends.where("first <> last").select("id")


def chunk_variants(chunked: DataFrame, shared: DataFrame, bits: int = 64) -> DataFrame:
    """``chunk, id, variant`` of the distinct chunks with a shared identifier.

    Variants number the chunks of one identifier in byte order, from zero.
    """
    distinct = chunked.select(F.explode("chunks").alias("chunk")).distinct()
    among = distinct.withColumn("id", chunk_identifier(F.col("chunk"), bits)).join(shared, "id")
    lower = among.select("id", F.col("chunk").alias("other"))
    return (
        among.join(lower, "id")
        .groupBy("id", "chunk")
        .agg(F.count(F.when(F.col("other") < F.col("chunk"), 1)).alias("variant"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifier_bits: int = 64
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per input row.

    Texts are equal when they agree after white space is normalised; null counts as empty.
    Of equal texts the smallest document id stays; where a whole row is repeated, ``kept``
    holds for each copy of the row that stays. Other columns are ignored.
    """
    text = normalized_text(F.col(text_col))
    chunked = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks")
    )
    identifiers = F.transform("chunks", lambda c: chunk_identifier(c, identifier_bits))
    shared = materialize(shared_identifiers(chunked, identifier_bits))
    if shared.isEmpty():
        recipes = chunked.select("doc_id", "text_sha256", identifiers.alias("recipe"))
    else:
        variants = materialize(chunk_variants(chunked, shared, identifier_bits))
        recipes = _with_variants(chunked, variants, identifier_bits)
    recipes = materialize(recipes)
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = materialize(groups)  # a join of two written tables can split the rows of a huge group
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _with_variants(chunked: DataFrame, variants: DataFrame, bits: int) -> DataFrame:
    """Recipes in which identifiers shared by different chunks carry their variant."""
    rows = chunked.withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows)
    places = rows.select("row", F.posexplode("chunks").alias("at", "chunk"))
    places = places.join(variants.select("chunk", "variant"), "chunk", "left")
    listed = places.select(
        "row", F.struct("at", chunk_identifier(F.col("chunk"), bits).alias("id"), F.coalesce("variant", F.lit(0)).alias("variant")).alias("p")
    )
    ordered = listed.groupBy("row").agg(F.sort_array(F.collect_list("p")).alias("p"))
    recipe = F.coalesce(F.flatten(F.transform("p", lambda p: F.array(p["id"], p["variant"]))), F.array().cast("array<long>"))
    return rows.join(ordered, "row", "left").select("doc_id", "text_sha256", recipe.alias("recipe"))
