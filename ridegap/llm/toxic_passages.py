"""Toxic passages by maximal scoring segments of token log-odds.

Log-odds of words and word beginnings come from labelled documents, shrunk by an informative
Dirichlet prior so that rare words say little. A linear scan finds every maximal segment of
a text, where each telling word adds its log-odds and each other word takes a little away.
Extreme-value theory gives the chance of such segments in clean text of the same length;
the score is the probability that they are no accident.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.llm.labelled import labelled_texts, sample_labels
from ridegap.session import materialize

WORD = re.compile(r"[^\W\d_]+")
BEGINNING = 4
SAMPLE_PER_CLASS = 10_000
MAX_TERMS = 20_000
PRIOR_SHARE = 0.1
CHANCE_TERMS = 10
TEXTS, ALL_WORDS = "", " "
OTHER_WORD = 0.2


@dataclass
class ToxicTerms:
    """Telling words and word beginnings with their log-odds, and the chance model's values."""

    words: dict[str, float]
    beginnings: dict[str, float]
    decay: float = 1.0  # of the chance of a segment in clean text, with its sum

    def scores(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Places and log-odds of the telling words."""
        own, start = self.words, self.beginnings
        places = [i for i, w in enumerate(words) if w in own or w[:BEGINNING] in start]
        return places, [max(own.get(words[i], 0.0), start.get(words[i][:BEGINNING], 0.0)) for i in places]

    def passages(self, text: str) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words, and each maximal segment's sum, first word and end."""
        words = WORD.findall(text.lower())
        return len(words), maximal_segments(*self.scores(words))

    def score(self, text: str) -> tuple[float, int]:
        """Probability that the text's segments are no accident, and how many are significant."""
        n, found = self.passages(text)
        normal = sorted((self.decay * s - log(n + 1) for s, _, _ in found), reverse=True)
        best, total = 1.0, 0.0
        for r, value in enumerate(normal, 1):
            total += value
            if value <= 0:
                break
            # Chance that r segments reach this sum, doubled for each further r that is tried.
            chance = exp(-total + (r - 1) * log(max(total, 1e-9)) - lgamma(r + 1) - lgamma(r) + r * log(2))
            best = min(best, chance)
        return 1 - best, sum(v > 0 for v in normal)


def maximal_segments(places: list[int], gains: list[float], loss: float = OTHER_WORD) -> list[tuple[float, int, int]]:
    """All maximal scoring segments of a text, by one scan over its telling words.

    Candidates keep the running total before and after them; a new one joins the latest that
    began lower when it also ends higher, and swallows all between. Each keeps a link to the
    latest before it that began lower, so that none is searched twice and the scan is linear.
    """
    found: list[list[float]] = []  # total before, total after, first place, end, link
    total, end = 0.0, 0
    for place, gain in zip(places, gains):
        total -= loss * (place - end)
        now = [total, total + gain, place, place + 1]
        total, end, j = now[1], place + 1, len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= now[0]:
                j = found[j][4]
            if j < 0 or found[j][1] >= now[1]:
                found.append([*now, j])
                break
            now, link = [found[j][0], now[1], found[j][2], now[3]], found[j][4]
            del found[j:]
            j = link
    return [(after - before, int(a), int(z)) for before, after, a, z, _ in found]


def count_terms(texts: DataFrame) -> DataFrame:
    """``term, toxic, clean``: how many texts of each label hold a word or a word beginning.

    Beginnings end in ``*``. The terms ``TEXTS`` and ``ALL_WORDS`` stand for the number of
    texts and of all their words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for b in batches:
            for text, label in zip(b.column(0), b.column(1).to_pylist()):
                words = WORD.findall(text.as_py().lower())
                own = set(words)
                counts[label].update(own | {w[:BEGINNING] + "*" for w in own if len(w) > BEGINNING})
                counts[label][TEXTS] += 1
                counts[label][ALL_WORDS] += len(words)
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch(
            {"term": pa.array(terms, pa.string()), "toxic": pa.array([counts[1][t] for t in terms], pa.int64()), "clean": pa.array([counts[0][t] for t in terms], pa.int64())}
        )

    partial = texts.select("text", "label").mapInArrow(counted, "term string, toxic long, clean long")
    return partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling_terms(counts: DataFrame, toxic_texts: int, clean_texts: int) -> DataFrame:
    """``term, log_odds, clean`` of the terms that clearly favour toxic texts.

    The prior adds to either label a share of what the term's frequency in all texts would
    give it. A term counts if its log-odds exceed their error so far that, of all terms
    tried, only ``CHANCE_TERMS`` would be expected to do so by chance.
    """
    both = F.col("toxic") + F.col("clean")

    def smoothed(n: Column, texts: int) -> tuple[Column, Column]:
        count = n + both * PRIOR_SHARE * texts / (toxic_texts + clean_texts)
        return count, F.log(count / (texts * (1 + PRIOR_SHARE) - count + 0.5))

    (toxic, toxic_odds), (clean, clean_odds) = smoothed(F.col("toxic"), toxic_texts), smoothed(F.col("clean"), clean_texts)
    z = (toxic_odds - clean_odds) / F.sqrt(1 / toxic + 1 / clean)
    rows = counts.where(~F.col("term").isin(TEXTS, ALL_WORDS))
    least = NormalDist().inv_cdf(1 - CHANCE_TERMS / max(rows.count(), 2 * CHANCE_TERMS))
    rows = rows.select("term", (toxic_odds - clean_odds).alias("log_odds"), z.alias("z"), "clean")
    return rows.where(F.col("z") > least).orderBy(F.desc("z"), "term").limit(MAX_TERMS)


def fit_toxic_terms(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", usable: Column | None = None, per_class: int = SAMPLE_PER_CLASS
) -> ToxicTerms:
    """Learn from at most ``per_class`` documents of each label; at most ``MAX_TERMS`` terms."""
    sample = labelled_texts(docs, sample_labels(labels, label_col, per_class, usable=usable)).distinct()
    counts = materialize(count_terms(sample))
    totals = {r.term: r for r in counts.where(F.col("term").isin(TEXTS, ALL_WORDS)).collect()}
    if not totals or not totals[TEXTS].toxic or not totals[TEXTS].clean:
        return ToxicTerms({}, {})
    rows = telling_terms(counts, totals[TEXTS].toxic, totals[TEXTS].clean).collect()
    gains = np.array([r.log_odds for r in rows])
    share = np.array([r.clean + 1 / len(rows) for r in rows]) / max(totals[ALL_WORDS].clean, 1)
    return ToxicTerms(
        {r.term: r.log_odds for r in rows if r.term[-1] != "*"},
        {r.term[:-1]: r.log_odds for r in rows if r.term[-1] == "*"},
        _decay(gains, share),
    )


def _decay(gains: np.ndarray, share: np.ndarray) -> float:
    """The positive root of: expected exponential of a clean word's score equals one."""
    rest = max(1 - share.sum(), 0.5)
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        if (share * np.exp(np.minimum(mid * gains, 700))).sum() + rest * exp(-mid * OTHER_WORD) > 1:
            high = mid
        else:
            low = mid
    return low


def score_toxicity(docs: DataFrame, terms: ToxicTerms, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, passages``: one row per input row.

    ``score`` runs from 0 to 1 and ``passages`` counts the significant segments. Null and
    empty texts score 0, as does every text where no labelled documents were given. Repeated
    rows have equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            results = [shared.value.score(t.as_py() or "") for t in b.column(1)]
            scores, passages = zip(*results) if results else ((), ())
            yield pa.record_batch(
                {"doc_id": b.column(0), "score": pa.array(scores, pa.float64()), "passages": pa.array(passages, pa.int64())}
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(scored, "doc_id long, score double, passages long")
