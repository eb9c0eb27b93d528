"""BPE encoding with a minimal acyclic transducer of the corpus's frequent words.

Words are counted over the whole corpus; the most frequent ones are compiled, with their
token ids, into an automaton that shares prefixes and suffixes. Each executor maps the file
into memory, so its workers share one copy. A word found in the automaton costs a walk over
its bytes; every other word goes through the exact merges, so the result never depends on
which words were compiled.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.byte_bpe import ByteBpe, PieceEncoder, cut, read_vocabulary, slices
from ridegap.session import ensure_checkpoint_dir, materialize
from ridegap.sources.files import write_file

LEXICON_WORDS = 50_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each piece occurs in all texts, with the space before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 0):
                words, n = cut(part.column(0))[0].value_counts().flatten()
                yield pa.record_batch({"word": words, "n": n})

    partial = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pieces that occur at least twice.

    Classes of similar frequency are counted first, and as many whole classes are taken as
    hold at most ``limit`` words, so no more than these words ever reach the driver.
    """
    counts = materialize(count_words(docs, text_col).where("n > 1"))
    by_class = F.floor(F.log2("n") * 16).cast("int")
    words, lowest = 0, None
    for r in counts.groupBy(by_class.alias("class")).count().orderBy(F.desc("class")).collect():
        words += r["count"]
        if words > limit:
            break
        lowest = r["class"]
    if lowest is None:
        return []
    return [r.word for r in counts.where(by_class >= lowest).select("word").collect()]


def build_transducer(outputs: dict[bytes, bytes]) -> dict[str, np.ndarray]:
    """Compile words and their packed token ids into a minimal acyclic transducer.

    Words are added in byte order; once a branch can no longer grow, its states are replaced
    by equal ones already registered. Each transition carries the number of words that sort
    before the ones behind it, so the numbers along a word's path add up to its rank, and
    the rank selects the word's ids.
    """
    words = sorted(outputs)
    register: dict[tuple, int] = {}
    accepted: list[int] = []  # words accepted from each registered state
    final: list[bool] = []
    moves: list[tuple[int, int, int, int]] = []  # state, byte, target, number

    def settle(node: list) -> int:
        signature = (node[0], tuple(node[1]))
        if signature not in register:
            state = register[signature] = len(final)
            before = int(node[0])
            for byte, target in node[1]:
                moves.append((state, byte, target, before))
                before += accepted[target]
            accepted.append(before)
            final.append(node[0])
        return register[signature]

    path: list[list] = [[False, []]]  # unsettled states along the last word
    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        for depth in range(len(last), shared, -1):
            state = settle(path.pop())
            path[-1][1].append((last[depth - 1], state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        state = settle(path.pop())
        path[-1][1].append((last[depth - 1], state))
    start = settle(path.pop())

    table = np.array(sorted(moves), np.int64).reshape(-1, 4)
    ids = [outputs[w] for w in words]
    return {
        "start": np.array([start], np.int64),
        "key": table[:, 0] * 256 + table[:, 1],
        "target": table[:, 2].copy(),
        "number": table[:, 3].copy(),
        "final": np.array(final, np.int64),
        "ends": np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int64),
        "ids": np.frombuffer(b"".join(ids) + bytes(-len(b"".join(ids)) % 8), np.int64),
    }


PARTS = ("start", "key", "target", "number", "final", "ends", "ids")


class Transducer:
    """A transducer file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        at = len(PARTS)
        for name, size in zip(PARTS, data[:at].tolist()):
            setattr(self, name, data[at : at + size])
            at += size
        values = pa.Array.from_buffers(pa.int32(), int(self.ends[-1]), [None, pa.py_buffer(self.ids)])
        self.outputs = pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), values)

    @staticmethod
    def packed(parts: dict[str, np.ndarray]) -> bytes:
        """The content of the file."""
        return np.concatenate([[len(parts[p]) for p in PARTS], *(parts[p] for p in PARTS)]).astype(np.int64).tobytes()

    def find(self, words: pa.StringArray) -> np.ndarray:
        """Each word's place in ``outputs``, or -1 where the word was not compiled.

        All words advance together, one byte per step.
        """
        if not len(words) or not len(self.key):
            return np.full(len(words), -1)
        _, ends, text = words.buffers()
        ends, text = np.frombuffer(ends, np.int32)[words.offset :][: len(words) + 1], np.frombuffer(text, np.uint8)
        begins, lengths = ends[:-1], np.diff(ends)
        state = np.full(len(words), self.start[0])
        rank = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0)
        step = 0
        while len(alive):
            wanted = state[alive] * 256 + text[begins[alive] + step]
            move = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            found = self.key[move] == wanted
            state[alive[~found]] = -1
            alive, move = alive[found], move[found]
            state[alive] = self.target[move]
            rank[alive] += self.number[move]
            step += 1
            alive = alive[lengths[alive] > step]
        known = (lengths > 0) & (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        return np.where(known, rank, -1)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(name: str, bpe: ByteBpe) -> PieceEncoder:
    """This worker's encoder, kept between tasks."""
    if name not in _ENCODERS:
        words = Transducer(SparkFiles.get(name))

        def resolve(pieces: pa.StringArray) -> pa.ListArray:
            place = words.find(pieces)
            unseen = place < 0
            merged = bpe.encode_pieces(pieces.filter(pa.array(unseen)).to_pylist())
            place[unseen] = len(words.outputs) + np.arange(len(merged))
            return pa.concat_arrays([words.outputs, merged]).take(pa.array(place))

        _ENCODERS.clear()
        _ENCODERS[name] = PieceEncoder(resolve, bpe.special)
    return _ENCODERS[name]


def encode_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_file: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """``doc_id, token_ids``: every whole text as BPE ids, one row per input row.

    Null and empty texts give an empty list; repeated rows and null ids stay as they are;
    other input columns are ignored. An empty table gives an empty result. Special tokens
    written out in a text become their own id, as the tokenizers library reads them.
    """
    spark = docs.sparkSession
    bpe = ByteBpe(read_vocabulary(tokenizer_file))
    words = frequent_words(docs, text_col, lexicon_words)
    lexicon = {w.encode(): np.array(ids, "<i4").tobytes() for w, ids in zip(words, bpe.encode_pieces(words).to_pylist())}
    lexicon |= {w.encode(): np.array([i], "<i4").tobytes() for w, i in bpe.special.items()}
    name = f"words-{uuid.uuid4().hex}.bin"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/lexicons/{name}"
    write_file(spark, path, Transducer.packed(build_transducer(lexicon)))
    spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(bpe)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, shared.value)
        for b in batches:
            for part in slices(b, 1):
                yield pa.record_batch({"doc_id": part.column(0), "token_ids": encoder.encode(part.column(1))})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, token_ids, text``: the text each id list stands for.

    Null lists give an empty text; bytes that are no UTF-8 become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(read_vocabulary(tokenizer_file)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 1):
                texts = shared.value.decode(part.column(1))
                yield pa.record_batch({"doc_id": part.column(0), "token_ids": part.column(1), "text": texts})

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
