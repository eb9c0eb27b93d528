"""The corpus operators applied to a folder of tables, each as ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.llm import (
    chat_masks,
    chunk_recipes,
    metric_join,
    pseudonyms,
    quality_neighbours,
    simhash_golay,
    source_mix,
    token_orc,
    toxic_passages,
    vector_tree,
    word_transducer,
)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SURROGATE_KEY = "ridegap"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for held-out evaluation, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    decoded = word_transducer.decode_documents(word_transducer.encode_documents(_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_golay.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from four of five folds of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(5) == 0
    model = quality_neighbours.fit_quality(docs, _table(spark, data_dir, "labels"), usable=~held_out)
    scored = quality_neighbours.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_tree.search_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each one is linked to, and which one stays of those connected."""
    linked = metric_join.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return chunk_recipes.exact_duplicates(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from two of three folds of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    terms = toxic_passages.fit_toxic_terms(docs, _table(spark, data_dir, "labels"), usable=~held_out)
    scored = toxic_passages.score_toxicity(docs, terms)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "passages")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    read = chat_masks.read_formatted(formatted)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars"),
    )


def replaced_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return pseudonyms.replace_personal_data(_table(spark, data_dir, "documents"), SURROGATE_KEY)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in newly written token files."""
    path = token_orc.token_file_folder(spark)
    token_orc.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_orc.read_token_index(spark, path)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
