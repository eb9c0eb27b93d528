"""Corpus operators on empty tables and odd rows, and against plain versions of their rules.

All texts are made up for the tests.
"""

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridegap.llm import chat_masks, chunk_recipes, metric_join, pseudonyms, quality_neighbours, simhash_golay
from ridegap.llm import source_mix, token_orc, toxic_passages, vector_tree, word_transducer
from tests.llm.test_corpus_operators import ODD, SCHEMA

# Columns whose names the operators also use.
CLASHING = ["hash", "bits", "size", "label", "score", "copies", "entity", "target", "key", "component_id", "n"]
TERMS = toxic_passages.ToxicTerms({"cat": 3.0}, {})
OPERATORS = {
    "encode": word_transducer.encode_documents,
    "fingerprint": simhash_golay.near_duplicate_groups,
    "quality": lambda d: quality_neighbours.score_quality(d, None),
    "duplicates": chunk_recipes.exact_duplicates,
    "toxicity": lambda d: toxic_passages.score_toxicity(d, TERMS),
    "surrogates": lambda d: pseudonyms.replace_personal_data(d, "key"),
    "mix": source_mix.mix_sources,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_odd_row_has_one_result_and_an_empty_table_none(spark, name):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumns({c: F.lit("x") for c in CLASHING})
    got = [r.doc_id for r in OPERATORS[name](docs).collect()]
    assert sorted(got, key=str) == sorted((i for i, *_ in ODD), key=str)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_empty_tables_of_vectors_and_turns(spark, scratch):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_tree.search_vectors(vectors, F.col("vec_id") % 100 == 0).count() == 0
    assert metric_join.near_duplicate_vectors(vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_masks.read_formatted(chat_masks.format_conversations(turns)).count() == 0
    token_orc.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/tokens")
    assert token_orc.read_token_index(spark, f"{scratch}/tokens").count() == 0


def test_vectors_of_an_uncommon_length_are_reported(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(9, [1.0])]
    with pytest.warns(UserWarning, match="^1 vectors are not 2 long"):
        usable = vector_tree.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert sorted(r.vec_id for r in usable.collect()) == list(range(5))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices("one Two three FOUR five six".split(), k=rng.randint(0, 60))) for _ in range(25)]
    texts = [*base, *(t + " end" for t in base), None, " \t", "É x", "one two three"]
    rows = [(i * 3 + 1, t, None, None, None) for i, t in enumerate(texts)]

    def fingerprint(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in bits}
    for _ in bits:  # as often as the longest chain may need
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
    got = simhash_golay.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.bits % (1 << 64) for r in got} == bits
    assert {r.doc_id: r.component_id for r in got} == group


def test_votes_equal_plain_cosines_and_blank_texts_get_the_labelled_share():
    rng = np.random.default_rng(9)
    texts = [bytes(rng.integers(97, 105 + 9 * (i % 2), 200).tolist()) for i in range(60)]
    features = np.stack([quality_neighbours.count_features(t) for t in [*texts, b"", b"", b"a", b""]])
    labels = np.array([i % 2 for i in range(60)] + [1, 0, 0, 0])
    model = quality_neighbours.NeighbourModel.fit(features.copy(), labels, dimensions=8)
    got = model.score(features, neighbours=5)
    assert got[60:].tolist() == [0.25] * 4
    latent = (features * model.weights) @ model.axes
    for i in range(60):
        cosines = [latent[i] @ v / np.linalg.norm(latent[i]) for v in model.vectors]
        near = sorted(range(len(cosines)), key=lambda j: -cosines[j])[:5]
        votes = [max(cosines[j], 1e-6) ** 8 for j in near]
        assert got[i] == pytest.approx(sum(v * labels[j] for v, j in zip(votes, near)) / sum(votes), abs=1e-3)
    some = quality_neighbours.NeighbourModel.fit(features[:60].copy(), labels[:60], dimensions=8)
    assert some.score(features[60:61]).tolist() == [0.5]


def test_token_files_hold_the_checksum_of_each_document(spark, scratch):
    from tokenizers import Tokenizer

    from ridegap.llm.byte_bpe import read_vocabulary

    tokenizer = Tokenizer.from_buffer(read_vocabulary())
    rows = [r for r in ODD if r[0] is not None][:-2]
    token_orc.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/tokens")
    got = sorted((r.doc_id, r.ids_crc32) for r in token_orc.read_token_index(spark, f"{scratch}/tokens").collect())
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t, *_ in rows]
    assert got == sorted((r[0], zlib.crc32(np.array(i, "<u4").tobytes())) for r, i in zip(rows, ids))


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(10)
    for _ in range(4):
        sizes = {s: rng.choice([1, 5, 40, 1000]) for s in rng.sample("abcdefgh", 6)} | {None: 7}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
        want, open_sources = {}, set(sizes)
        while open_sources:
            left = sum(sizes.values()) - sum(want.values())
            share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
            full = {s for s in open_sources if share[s] > 3 * sizes[s]}
            want |= {s: 3 * sizes[s] for s in full} if full else share
            open_sources = open_sources - full if full else set()
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        assert {r.source: r.target for r in source_mix.source_targets(rows).collect()} == pytest.approx(want)


def test_documents_without_an_id_are_drawn_apart(spark):
    rows = [(None, f"w{i} " * 10, "a" if i % 4 else "b", None, None) for i in range(400)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA)).where("source = 'a'")
    assert mixed.select("copies").distinct().count() == 2
