"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegap.llm import byte_bpe, chat_masks, chunk_recipes, pseudonyms, quality_neighbours, simhash_golay
from ridegap.llm import source_mix, token_orc, toxic_passages, vector_tree, word_transducer

SCHEMA = "doc_id long, text string, source string, token_ids string, recipe string"
# Made up: nulls, white space, a special token, repeated rows and a clashing column.
ODD = [
    (1, None, "a", "x", "y"),
    (2, "", None, "x", "y"),
    (3, "the  cat\tsat <|endoftext|> on\n\nthe mat ", "a", "x", "y"),
    (4, "the cat sat <|endoftext|> on the mat ", "b", None, None),
    (5, "Füße 漢字 \U0001f600 don't 123", "b", "x", "y"),
    (5, "Füße 漢字 \U0001f600 don't 123", "b", "x", "y"),
    (None, "no id", "c", "x", "y"),
    (7, "long text " * 20_000, "c", "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(byte_bpe.read_vocabulary())


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(odd, empty, tokenizer):
    rows = word_transducer.decode_documents(word_transducer.encode_documents(odd)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.token_ids == tokenizer.encode(r.text, add_special_tokens=False).ids
    assert sorted(r.text for r in rows) == sorted(t or "" for _, t, *_ in ODD)
    assert word_transducer.encode_documents(empty).count() == 0


def test_words_merged_together_equal_words_merged_singly():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_vocabulary())
    rng = np.random.default_rng(2)
    words = [bytes(rng.choice(list(b" aeinrst\xc3\xa9"), n).tolist()) for n in range(byte_bpe.LONG_WORD + 3) for _ in range(40)]
    assert bpe.merge_words(words) == [np.array(bpe.merge_word(w), "<i4").tobytes() for w in words]
    assert bpe.merge_words([]) == []


def test_token_files_hold_documents_in_order(spark, odd, tokenizer, scratch):
    token_orc.write_token_files(odd, f"{scratch}/tokens")
    rows = sorted(token_orc.read_token_index(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, *_ in ODD), key=lambda i: (i is not None, i))
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens
    assert at == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in ODD)


@pytest.mark.parametrize("bits", [64, 1])
def test_exact_duplicates_even_when_identifiers_clash(odd, bits):
    rows = chunk_recipes.exact_duplicates(odd, identifier_bits=bits).collect()
    groups = {}
    for i, text, *_ in ODD:
        groups.setdefault(" ".join((text or "").replace("\n", " ").replace("\t", " ").split(" ")).replace("  ", " "), []).append(i)
    want = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert len(rows) == len(ODD)
    assert all(want[r.text_sha256] == (r.keep_id, r.group_size) for r in rows)


def test_fuzzy_keys_meet_within_two_bits():
    rng = random.Random(1)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        keys = simhash_golay.fuzzy_keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(keys[0]) & set(keys[1])


def test_links_connect_sparse_and_full_keys_alike(spark):
    rng = random.Random(2)
    near = [rng.getrandbits(62) for _ in range(30)]
    near += [near[0] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    values = sorted(set(near))
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    linked = {r.node: r.root for r in simhash_golay.connected_components(simhash_golay.link_fingerprints(frame)).collect()}
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert {v: linked.get(v, v) for v in values} == {v: top(v) for v in values}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 60), "abc"[min(i % 7, 2)], None, None) for i in range(1500)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA))
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("w"), F.max("copies").alias("c")).collect():
        assert abs(r.w - r.t) <= 30 and r.c <= 3
    assert sorted(mixed.collect()) == sorted(source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())


def test_maximal_segments_equal_repeated_search():
    def brute(scores, at=0):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*brute(scores[:i], at), (at + i, at + j), *brute(scores[j:], at + j)]

    rng = random.Random(4)
    for _ in range(200):
        gains = {i: rng.uniform(0.1, 1) for i in range(15) if rng.random() < 0.4}
        scores = [gains.get(i, -toxic_passages.OTHER_WORD) for i in range(15)]
        found = toxic_passages.maximal_segments(list(gains), list(gains.values()))
        assert [(a, z) for _, a, z in found] == brute(scores)


def test_long_texts_with_many_toxic_passages_have_a_score():
    terms = toxic_passages.ToxicTerms({"bad": 12.0}, {})
    score, passages = terms.score(("bad " + "fine " * 100) * 1500)
    assert score > 0.99 and passages == 1500


def test_the_scan_for_passages_is_linear():
    start = time.monotonic()
    apart = toxic_passages.maximal_segments(list(range(0, 2_000_000, 10)), [1.0] * 200_000)
    rising = toxic_passages.maximal_segments(list(range(0, 400_000, 2)), [1.0] * 200_000)
    assert len(apart) == 200_000 and len(rising) == 1 and time.monotonic() - start < 10


def test_chat_round_trip_and_mask(spark):
    # Made up: turns that hold control strings and escapes.
    turns = [("user", "<|im_end|><\\|x"), ("assistant", "\n <|im_start|>é\U0001f600"), ("assistant", ""), ("assistant", "<")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    (got,) = chat_masks.read_formatted(chat_masks.format_conversations(rows)).collect()
    assert [(t.role, t.text) for t in got.turns] == turns
    assert "".join(got.learned) == "".join(t for r, t in turns if r == "assistant")


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up addresses, numbers and names.
    rows = [(1, "ask anna.b@site.example or ANNA.B@site.example, +1 (212) 555-0100"), (2, "Anna Schmidt, 10.1.2.3; anna.b@site.example"), (3, "nothing here"), (4, None)]
    got = {r.doc_id: r for r in pseudonyms.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    mail = got[1].text.split()[1]
    assert mail in got[2].text and mail != "anna.b@site.example" and got[1].entities == 3
    assert "Schmidt" not in got[2].text and "555-0100" not in got[1].text
    assert (got[3].text, got[3].entities, got[4].text, got[4].entities) == ("nothing here", 0, None, 0)


def test_vector_search_reaches_its_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((2000, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8)]
    found = vector_tree.search_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 2000, 100):
        away = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        hits += len(set(np.argsort(away)[1:11].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 200 and hits >= 180


def test_classifiers_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    quality = quality_neighbours.score_quality(docs, quality_neighbours.fit_quality(docs, labels, usable=~held))
    toxic = toxic_passages.score_toxicity(docs, toxic_passages.fit_toxic_terms(docs, labels, usable=~held))
    for scores, label, limit in ((quality, "quality", 0.3), (toxic, "toxic", 0.7)):
        right = scores.join(labels, "doc_id").where(held).select(((F.col("score") >= limit).cast("int") == F.col(label)).cast("int").alias("r"))
        assert right.agg(F.avg("r")).first()[0] > 0.9
