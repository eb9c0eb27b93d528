"""Document quality by similarity-weighted votes of labelled neighbours.

Texts become hashed character trigrams, which see word forms, capitals, symbols and markup
alike, plus how repetitive they are. A truncated singular value decomposition of a bounded
labelled sample gives a latent space; the sample's vectors go to every executor, which
computes the cosines of each document with all of them, block by block, and lets the
nearest vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridegap.llm.labelled import labelled_texts, sample_labels

TRIGRAMS = 4096
REPETITION_STEPS = 16
STRETCH = 1000
FEATURES = TRIGRAMS + REPETITION_STEPS
DIMENSIONS = 64
SAMPLE_PER_CLASS = 2000
NEIGHBOURS = 15
BLOCK = 1000


def count_features(text: bytes) -> np.ndarray:
    """Log counts of hashed trigrams, and a step that says how many of them are distinct."""
    out = np.zeros(FEATURES, np.float32)
    if len(text) < 3:
        return out
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    code = a[:-2] << 16 | a[1:-1] << 8 | a[2:]
    counts = np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=TRIGRAMS)
    out[:TRIGRAMS] = np.log1p(counts)
    fresh = _distinct_share(code)
    norm = np.linalg.norm(out)
    out[TRIGRAMS + min(int(fresh * REPETITION_STEPS), REPETITION_STEPS - 1)] = norm / 2
    return out


def _distinct_share(code: np.ndarray) -> float:
    """Share of trigrams that are new within their stretch of the text.

    Stretches are equally long, at most ``STRETCH`` places, so that length does not count.
    """
    stretches = -(-len(code) // STRETCH)
    parts = np.array_split(code, stretches)
    return sum(len(np.unique(p)) for p in parts) / len(code)


@dataclass
class NeighbourModel:
    weights: np.ndarray  # of each feature
    axes: np.ndarray  # features x latent dimensions
    vectors: np.ndarray  # of the labelled sample, unit length
    labels: np.ndarray
    blank: float  # the score of texts without features

    @staticmethod
    def fit(features: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourModel:
        """Fit on one row of features per document; ``features`` is overwritten to spare memory."""
        without = ~features.any(axis=1)
        blank = float(labels[without if without.any() else slice(None)].mean())
        documents = (features > 0).sum(axis=0)
        weights = np.log((1 + len(features)) / (1 + documents)).astype(np.float32) + 1
        x = features
        x *= weights
        x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]
        rng = np.random.default_rng(0)
        basis = x @ rng.standard_normal((x.shape[1], min(dimensions + 16, *x.shape)), dtype=np.float32)
        for _ in range(3):
            basis = np.linalg.qr(x @ (x.T @ np.linalg.qr(basis)[0]))[0]
        axes = np.linalg.svd(basis.T @ x, full_matrices=False)[2][:dimensions].T.copy()
        return NeighbourModel(weights, axes, _unit(x @ axes), labels.astype(np.float32), blank)

    def score(self, features: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest, weighted by similarity.

        Texts without features have no nearest: they get the share of label 1 among such texts
        of the sample, or else among all of it.
        """
        cosines = _unit(_unit(features * self.weights) @ self.axes) @ self.vectors.T
        k = min(neighbours, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64) ** 8
        shares = np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)
        return np.where(features.any(axis=1), shares, self.blank)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", usable: Column | None = None, per_class: int = SAMPLE_PER_CLASS
) -> NeighbourModel | None:
    """Fit on at most ``per_class`` documents of each label; None without any."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [count_features(t.as_py()).astype(np.float16).tobytes() for t in b.column(0)]
            yield pa.record_batch({"features": pa.array(rows, pa.binary()), "label": b.column(1)})

    sample = labelled_texts(docs, sample_labels(labels, label_col, per_class, usable=usable))
    rows = sample.select(F.col("text").cast("binary"), "label").mapInArrow(features, "features binary, label int").toArrow()
    if not rows.num_rows:
        return None
    # The same model whatever order tasks end in.
    rows = rows.take(pc.sort_indices(rows, [("features", "ascending"), ("label", "ascending")]))
    x, labels = np.empty((rows.num_rows, FEATURES), np.float32), rows["label"].to_numpy()
    for i, packed in enumerate(rows["features"]):
        x[i] = np.frombuffer(packed.as_buffer(), np.float16)
    del rows
    return NeighbourModel.fit(x, labels)


def score_quality(docs: DataFrame, model: NeighbourModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text has label 1, one row per input row.

    Null and very short texts have no features and get the labelled share of label 1 among
    such texts, or else among all. Without labelled documents every score is 0.5. Repeated
    rows have equal scores; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return _scored(rows, model, ["doc_id"], "text", "score")


def add_quality(docs: DataFrame, model: NeighbourModel | None, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and their rows' scores, as ``score_quality`` gives them.

    Documents are filtered by their scores without being matched by an id or moved.
    """
    return _scored(docs, model, docs.columns, text_col, score_col)


def _scored(rows: DataFrame, model: NeighbourModel | None, kept: list[str], text_col: str, score_col: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                part = b.slice(at, BLOCK)
                if shared.value is None:
                    scores = np.full(part.num_rows, 0.5)
                else:
                    texts = part.column(text_col).cast(pa.binary())
                    scores = shared.value.score(np.stack([count_features(t.as_py() or b"") for t in texts]))
                yield part.select(kept).append_column(score_col, pa.array(scores.astype(np.float64)))

    schema = StructType([*(rows.schema[c] for c in kept), StructField(score_col, DoubleType())])
    return rows.mapInArrow(scored, schema)
