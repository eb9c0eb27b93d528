"""Near-duplicate groups by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ in at most two
bits agree on a whole segment, and in the next segment they differ in at most two bits. The
perfect binary Golay code turns the second fact into equal keys: every 23-bit word lies
within three bits of exactly one codeword, and a segment gets the codewords nearest to
itself and to each word one bit away. Segments two bits apart have a word between them, so
they share a codeword. The exact segment and one codeword index make a join key; joined
pairs are verified by counting the bits in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.components import connected_components
from ridegap.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, length
PAIRED_MEMBERS = 16
GENERATOR = 0b110001110101  # of the cyclic (23, 12) Golay code


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; without words zero."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = list(map(xxhash.xxh64_intdigest, shingles, repeat(42))) or [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    cells = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _byte_bits()
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


@cache
def _byte_bits() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: each whole text's fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [fingerprint(t.as_py() or b"") for t in b.column(1)]
            yield pa.record_batch({"doc_id": b.column(0), "bits": np.array(bits, np.uint64).view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits, and the error pattern of each remainder."""
    one = []
    for bit in range(23):
        r = 1 << bit
        for high in range(22, 10, -1):
            if r >> high & 1:
                r ^= GENERATOR << (high - 11)
        one.append(r)
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        errors[one[i]] = 1 << i
        for j in range(i):
            errors[one[i] ^ one[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[one[i] ^ one[j] ^ one[k]] = 1 << i | 1 << j | 1 << k
    return np.array(one), errors


def golay_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    one, errors = _golay_tables()
    remainder = np.zeros_like(words)
    for bit in range(23):
        remainder ^= np.where(words >> bit & 1, one[bit], 0)
    return (words ^ errors[remainder]) >> 11


def fuzzy_keys(bits: np.ndarray) -> np.ndarray:
    """Join keys of each fingerprint, one row each; a key may repeat within its row."""
    parts = [(bits >> np.int64(at)) & ((1 << n) - 1) for at, n in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        for flip in [0, *(1 << b for b in range(SEGMENTS[j][1]))]:
            keys.append(np.int64(i) << 60 | exact << 12 | golay_index(parts[j] ^ flip))
    return np.stack(keys, axis=1)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints at most two bits apart.

    Keys with few members are joined and verified pair by pair. The members of fuller keys
    meet instead at the words one bit away from them, each linked to the smallest that
    reaches the same word: the same connections from 65 rows a member, not all pairs.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = b.column(0).to_numpy()
            for part in np.array_split(bits, len(bits) // 5000 + 1):
                keys = np.sort(fuzzy_keys(part), axis=1)
                new = np.diff(keys, axis=1, prepend=-1) != 0
                yield pa.record_batch({"bits": np.repeat(part, new.sum(axis=1)), "key": keys[new]})

    keys = materialize(distinct.select("bits").mapInArrow(keyed, "bits long, key long"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(keys.join(sizes, "key"))
    few = shared.where(F.col("members") <= PAIRED_MEMBERS)
    pairs = (
        few.select("key", F.col("bits").alias("a"))
        .join(few.select("key", F.col("bits").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .select("a", "b")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    around = (
        shared.where(F.col("members") > PAIRED_MEMBERS)
        .select("bits")
        .distinct()
        .select("bits", F.explode(flips).alias("flip"))
        .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("word"))
    )
    nearest = around.groupBy("word").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = around.join(nearest, "word").where("bits <> a").select("a", F.col("bits").alias("b"))
    return pairs.union(met).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits, component_id``: one row per input row.

    ``component_id`` is the smallest document id reachable over fingerprints that differ in
    at most two bits. Null, empty and blank texts have fingerprint zero and link like any
    other; repeated rows share a fingerprint; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct)).toDF("bits", "root")
    rooted = materialize(
        distinct.join(roots, "bits", "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(components, "bits").select("doc_id", "bits", "component_id")
