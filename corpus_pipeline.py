"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run`` applies the stages in order. Each stage's result is written as Parquet to the shared
folder for job state and read again, so a lost executor never repeats an earlier stage.
Every stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.llm.chunk_recipes import exact_duplicates
from ridegap.llm.quality_neighbours import add_quality, fit_quality
from ridegap.llm.simhash_golay import near_duplicate_groups
from ridegap.llm.source_mix import draw_hash, mix_sources
from ridegap.llm.word_transducer import decode_documents, encode_documents
from ridegap.session import ensure_checkpoint_dir, save_table

MIN_QUALITY = 0.3
ROW, SCORE = "row_key", "quality_score"


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the folder's labels, scores as poor."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = add_quality(docs, fit_quality(docs, labels), score_col=SCORE)
    return scored.where(F.col(SCORE) >= MIN_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with equal text."""
    rows = _numbered(spark, docs)
    groups = exact_duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _numbered(spark, docs)
    groups = near_duplicate_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return _first_of_each(rows, groups).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    mixed = mix_sources(docs).where("copies > 0").groupBy("doc_id", "hash").agg(F.max("copies").alias("copies"))
    rows = docs.withColumn(ROW, draw_hash("doc_id", "text"))
    same = (rows[ROW] == mixed["hash"]) & rows["doc_id"].eqNullSafe(mixed["doc_id"])
    taken = rows.join(mixed, same).select(*(rows[c] for c in docs.columns), "copies")
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them.

    The ids are written out before they are decoded. In one pass, each task would hold two
    Python workers, one for each direction.
    """
    return decode_documents(save_table(encode_documents(docs)))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as different ones may share an id or have none.

    They are written out so that the numbers stay the same.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}/numbered"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest document id of each group; rows without an id come last."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = rows.select("doc_id", ROW).join(groups, ROW).groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col(f"first.{ROW}").alias(ROW)), ROW, "left_semi")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last stage's result."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
