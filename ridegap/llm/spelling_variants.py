"""Group spelling variants: words one letter apart, found by asymmetric chunks.

A word is cut into two disjoint chunks, and one inserted, deleted or replaced letter leaves one
of them whole. So the word's chunks are joined with all positional grams of the other words,
at most one place apart, and the pairs found are verified. Where a chunk is so common that its
words would meet in large groups, they meet instead at what is left of them without one
letter: a rest that only a bounded number of words can share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.session import materialize

FULL_CHUNK = 200
MIN_RATIO = 2


def _texts_at(word: Column, length: Column, places: Column) -> Column:
    """``struct(text, at)`` for the word's grams of one length at the given places."""
    return F.transform(places, lambda at: F.struct(F.substr(word, at + 1, length).alias("text"), at.cast("int").alias("at")))


def chunk_keys(words: DataFrame) -> DataFrame:
    """``word, text, at``: both halves of each word, each at its own place and one to either side."""
    word, n = F.col("word"), F.length("word")
    half = F.floor(n / 2).cast("int")
    halves = F.array(
        F.struct(F.substr(word, F.lit(1), half).alias("text"), F.lit(0).alias("at")), F.struct(F.substr(word, half + 1, n).alias("text"), half.alias("at"))
    )
    shifted = F.flatten(F.transform(halves, lambda h: F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda d: F.struct(h["text"], (h["at"] + d).alias("at")))))
    return words.select("word", F.inline(F.filter(shifted, lambda k: (k["at"] >= 0) & (k["text"] != ""))))


def gram_keys(words: DataFrame) -> DataFrame:
    """``word, text, at``: all positional grams as long as a half of a word of about the same length."""
    n = F.length("word")
    lengths = F.sequence(F.greatest(F.floor((n - 1) / 2), F.lit(1)).cast("int"), F.floor((n + 2) / 2).cast("int"))
    sized = words.select("word", F.explode(lengths).alias("size"))
    places = F.when(F.col("size") <= n, F.sequence(F.lit(0), n - F.col("size")))
    return sized.select("word", F.inline(_texts_at(F.col("word"), F.col("size"), places)))


def near_words(words: DataFrame, full_chunk: int = FULL_CHUNK) -> DataFrame:
    """``word, near``, both ways round: all pairs of distinct words exactly one edit apart."""
    chunks, grams = chunk_keys(words), gram_keys(words)
    key = ["text", "at"]
    common = materialize(grams.groupBy(*key).agg(F.count("*").alias("words")).where(F.col("words") > full_chunk).select(*key))
    met = chunks.join(common, key, "left_anti").join(grams.withColumnRenamed("word", "near"), key).select("word", "near")

    # Nothing is left of a single letter that is replaced, so these words meet here as well.
    crowded = grams.union(chunks).join(common, key, "left_semi").select("word").union(words.where(F.length("word") == 1)).distinct()
    n = F.length("word")
    without = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.concat(F.substr("word", F.lit(1), i - 1), F.substr("word", i + 1, n))
    )
    rests = materialize(crowded.select("word", F.explode(F.array_distinct(F.array_append(without, F.col("word")))).alias("rest")))
    met = met.union(rests.join(rests.withColumnRenamed("word", "near"), "rest").select("word", "near"))
    one_edit = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    return met.where(F.col("word") != F.col("near")).where(one_edit).distinct()


def group_variants(words: DataFrame, min_ratio: float = MIN_RATIO, full_chunk: int = FULL_CHUNK) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row per word.

    ``words`` hold distinct words and their counts ``word, n``; rows that repeat a word add
    up, null and empty words are left out, and so are other columns. ``form`` is the most
    frequent word one edit away, the first of equals, if it is at least ``min_ratio`` times as
    frequent (above 1), else null. ``root`` is where following forms ends. Letters are
    compared as they are. An empty table gives an empty result.
    """
    words = words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(words)
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words.select("word"), full_chunk).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = F.when(-F.col("best.less") >= F.col("n") * min_ratio, F.col("best"))
    formed = words.join(near, "word", "left").select(
        "word", known["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-known["less"]).alias("form_n")
    )
    formed = materialize(formed)
    # Counts grow along a chain of forms, so it has an end; each pass doubles the step along it.
    steps = materialize(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
