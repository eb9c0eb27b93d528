"""Spelling variants against all pairs of words, on words made up for the tests."""

import random

import pytest

from ridegap.llm.spelling_variants import group_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    form, out = {}, []
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        out.append([w, form[w], None, n, len(near), counts[form[w]] if form[w] else None])
    for row in out:
        row[2] = row[0]
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, out))


@pytest.mark.parametrize("full_chunk", [200, 3])
def test_variants_equal_all_pairs_even_for_common_chunks(spark, full_chunk):
    rng = random.Random(9)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(350)} | {"stone" + x for x in "abcdefghij"} | {"x", "xy", "long" * 50, "long" * 49 + "lon", "\U0001f600a", "\U0001f600"}
    counts = {w: rng.choice([1, 2, 4, 9, 40, 200]) for w in sorted(words)}
    rows = [(w, n, "extra") for w, n in counts.items()] + [(None, 5, "x"), ("", 5, "x")]
    frame = spark.createDataFrame(rows, "word string, n long, form string")
    assert sorted(map(tuple, group_variants(frame, full_chunk=full_chunk).collect())) == brute_force(counts)


def test_repeated_rows_add_up_and_no_words_give_no_rows(spark):
    frame = spark.createDataFrame([("river", 3), ("river", 4), ("rivr", 3)], "word string, n long")
    assert sorted(map(tuple, group_variants(frame).collect())) == [("river", None, "river", 7, 1, None), ("rivr", "river", "river", 3, 1, 7)]
    assert group_variants(frame.limit(0)).count() == 0
