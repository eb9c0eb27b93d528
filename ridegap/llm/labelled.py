"""A bounded sample of labelled documents, the same on every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """At most ``limit`` rows, the same on every run: those whose keys hash lowest.

    Only about twice as many rows as wanted are sorted, however many there are.
    """
    total = rows.count()
    place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40))
    share = min(1.0, (2 * limit + 100) / max(total, 1))
    return rows.where(place < int(share * (1 << 40))).orderBy(place, key).limit(limit)


def sample_labels(labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", usable: Column | None = None) -> DataFrame:
    """``doc_id, label``: at most ``per_class`` rows of label 0 and of label 1, by hashed id.

    Rows with a null id or label, or for which ``usable`` does not hold, are left out.
    """
    rows = labels.where(F.col(id_col).isNotNull())
    rows = rows if usable is None else rows.where(usable)
    rows = rows.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    return reduce(DataFrame.union, (first_by_hash(rows.where(F.col("label") == k), "doc_id", per_class) for k in (0, 1)))


def labelled_texts(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text, label`` of the sampled documents; the sample's fixed bound lets it be broadcast."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label")
