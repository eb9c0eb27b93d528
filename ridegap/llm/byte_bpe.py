"""Byte-level BPE over Arrow arrays of text pieces, for use inside tasks.

A byte-level BPE never merges across a space that stands before a visible character, so a
text may be cut there. The pieces of many texts form one Arrow array over the texts' own
bytes; each distinct piece is encoded once, and the texts' ids are put together from them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VOCABULARY_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 8_000_000
NO_MERGE = 1 << 62
LONG_WORD = 24
# Bytes that begin a visible character. Some characters that begin with C2, E1, E2 or E3 are white space.
VISIBLE = np.array([33 <= b < 127 or 195 <= b < 245 and b not in (225, 226, 227) for b in range(256)])


def read_vocabulary(path: str | None = None) -> bytes:
    """The tokenizer file's content; ``path`` defaults to the file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Merges, token bytes and special tokens of a byte-level BPE tokenizer file, as small tables."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        vocab, to_byte = file["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        rows = np.array([(vocab[a] * self.size + vocab[b], vocab[a + b]) for a, b in pairs], np.int64).reshape(-1, 2)
        self.merged = rows[:, 1].copy()  # token of each rank
        self.ranks = rows[:, 0].argsort()
        self.pairs = rows[self.ranks, 0]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def merge_word(self, word: bytes) -> list[int]:
        """Apply the merges to one word: always the lowest rank, and of its places the first."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        get, size = self.rank_of.get, self.size
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := get(a * size + b)) is not None]
        heapify(queue)
        while queue:
            rank, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    a, b = ids[left], ids[after[left]]
                    if (r := get(a * size + b)) is not None:
                        heappush(queue, (r, left, a, b))
        return [t for t in ids if t >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Each word's packed ids. Words of one length are merged together, a merge per step."""
        out = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w), []).append(i)
        for length, places in by_length.items():
            if length > LONG_WORD or not len(self.pairs):
                for i in places:
                    out[i] = np.array(self.merge_word(words[i]), "<i4").tobytes()
            elif length:
                data = np.frombuffer(b"".join([words[i] for i in places]), np.uint8).reshape(-1, length)
                self._merge_equally_long(self.byte_ids[data], np.array(places), out)
        return out

    def _merge_equally_long(self, ids: np.ndarray, places: np.ndarray, out: list[bytes]) -> None:
        # The last column stands for the end of the word, where nothing merges.
        ranks = np.full(ids.shape, NO_MERGE)
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(places):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(best)), best]
            more = lowest < NO_MERGE
            packed, width = ids[~more].astype("<i4").tobytes(), 4 * ids.shape[1]
            for k, i in enumerate(places[~more].tolist()):
                out[i] = packed[k * width : (k + 1) * width]
            places, ids, ranks, best, lowest = places[more], ids[more], ranks[more], best[more], lowest[more]
            rows, columns = np.arange(len(best)), np.arange(ids.shape[1])
            ids[rows, best] = self.merged[lowest]
            ids = ids[columns != best[:, None] + 1].reshape(len(rows), -1) if len(rows) else ids
            ranks = ranks[columns != best[:, None]].reshape(len(rows), -1) if len(rows) else ranks
            for first in (best - 1, best):
                r = np.flatnonzero((first >= 0) & (first < ids.shape[1] - 1))
                at = first[r]
                ranks[r, at] = self._ranks(ids[r, at], ids[r, at + 1])

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Each piece's ids; a word that several pieces hold is merged once."""
        return from_words(pieces, lambda words: ids_column(self.merge_words([w.encode() for w in words])))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each id list; null lists are empty, bytes that are no UTF-8 become replacement characters."""
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        tokens = self.token_bytes.take(ids.flatten())
        _, offsets, data = tokens.buffers()
        offsets = np.frombuffer(offsets, np.int32)[tokens.offset :][ends]
        try:
            texts = pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets), data)
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            whole = memoryview(data)
            return pa.array([bytes(whole[a:z]).decode(errors="replace") for a, z in zip(offsets.tolist(), offsets[1:].tolist())], pa.string())


def from_words(pieces: list[str], encode: Callable[[list[str]], pa.ListArray]) -> pa.ListArray:
    """Each piece's ids from those of its words; ``encode`` gets every distinct word once."""
    # Most pieces are one word of letters, which needs no pattern.
    split = [[p] if p[1:].isalpha() and (p[0] == " " or p[0].isalpha()) else WORDS.findall(p) for p in pieces]
    place: dict[str, int] = {}
    places = np.fromiter((place.setdefault(w, len(place)) for w in chain.from_iterable(split)), np.int64)
    return joined(encode(list(place)), places, np.cumsum([0, *map(len, split)]))


def joined(lists: pa.ListArray, places: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Lists put together: the i-th holds the items of ``lists`` at ``places[first[i]:first[i + 1]]``."""
    taken = lists.take(pa.array(places))
    return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[first], pa.int32()), taken.values)


def ids_column(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow column of id lists from packed ids."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts or id lists take about ``SLICE_BYTES``."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    run = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64)) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, z in zip(starts, starts[1:]):
        if z > a:
            yield batch.slice(a, z - a)


def cut(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts, each with the space before it, and where each text's pieces begin and end.

    Null counts as empty; an empty text has no pieces.
    """
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    begins = np.zeros(len(data), bool)
    begins[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
    filled = np.flatnonzero(np.diff(ends))
    begins[ends[1:][filled] - 1] = False  # what follows a text's last space is another text
    begins[ends[:-1][filled]] = True
    places = np.flatnonzero(begins)
    offsets = np.append(places, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(places, ends)


class PieceEncoder:
    """Encodes Arrow columns of texts.

    ``resolve`` gives the ids of each distinct piece, a special token among them being its own
    id. Special tokens hold no spaces.
    """

    def __init__(self, resolve: Callable[[pa.StringArray], pa.ListArray], special: dict[str, int]):
        self.resolve, self.special = resolve, special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            return self._plain(texts)
        parts = [self.split_special.split(t or "") for t in texts.to_pylist()]
        found = self._plain(pa.array(chain.from_iterable(parts), pa.string()))
        ends = found.offsets.to_numpy()[np.cumsum([0, *map(len, parts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)

    def _plain(self, texts: pa.StringArray) -> pa.ListArray:
        pieces, first = cut(texts)
        coded = pieces.dictionary_encode()
        return joined(self.resolve(coded.dictionary), coded.indices.to_numpy(), first)
