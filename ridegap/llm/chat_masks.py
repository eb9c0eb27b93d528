"""Chat conversations as token ids with a loss mask on the assistant's texts.

A conversation is rendered whole and encoded once. Its turns leave sorted character spans,
the tokenizer gives each token's span, and binary search finds the tokens of each turn.
Control strings are tokens of their own, so no token reaches over the edge of a text; texts
that contain them are escaped, reversibly.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.llm.byte_bpe import read_vocabulary

START, TEXT, END = "<|im_start|>", "<|im_text|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string remains."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and the spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + TEXT, escape(text)
        begin = at + len(head)
        if role == LEARNED_ROLE:
            spans.append((begin, begin + len(body)))
        parts.append(head + body + END)
        at += len(parts[-1])
    return "".join(parts), spans


def token_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that lie in a span; both lists are in order of place."""
    mask = np.zeros(len(starts), bool)
    if spans:
        begins, stops = np.array(spans).T
        for a, z in zip(np.searchsorted(ends, begins, "right"), np.searchsorted(starts, stops, "left")):
            mask[a:z] = True
    return mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The stretches of text under the mask, unescaped."""
    on = np.flatnonzero(mask)
    if not len(on):
        return []
    begins, reach = starts[on], np.maximum.accumulate(ends[on])
    apart = np.flatnonzero(begins[1:] > reach[:-1])
    first, last = np.append(0, apart + 1), np.append(apart, len(on) - 1)
    return [unescape(formatted[a:z]) for a, z in zip(begins[first].tolist(), reach[last].tolist())]


def _list_column(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(r) for r in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows)))


def _list_rows(column: pa.ListArray) -> list[np.ndarray]:
    ends, values = column.offsets.to_numpy().tolist(), column.values.to_numpy(zero_copy_only=False)
    return [values[a:z] for a, z in zip(ends[:-1], ends[1:])]


_TOKENIZERS: dict[int, object] = {}


def _tokenizer(content: bytes):
    key = zlib.crc32(content)
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([START, TEXT, END])
        _TOKENIZERS[key] = tokenizer
    return _TOKENIZERS[key]


SCHEMA = "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def format_conversations(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: its text, token ids, their character spans and the loss mask.

    Rows hold ``conv_id, turn, role, text``. Turns go by number, null first; equal numbers
    go by role and text, and repeated rows stay repeated turns. A null role or text counts
    as empty, rows with a null ``conv_id`` form one conversation, and a turn without text
    has no masked tokens. An empty table gives no rows; other columns are ignored. One
    conversation must fit into a task's memory.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                b = batch.slice(at, 500)
                texts, spans = zip(*(render([(t["role"], t["text"]) for t in c]) for c in b.column(1).to_pylist()))
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for text, turns in zip(texts, spans):
                    encoding = tokenizer.encode(text, add_special_tokens=False)
                    offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int32).reshape(-1, 2)
                    starts, ends = offsets[:, 0], offsets[:, 1]
                    values = np.array(encoding.ids, np.int32), starts, ends, token_mask(starts, ends, turns)
                    for column, value in zip(columns, values):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(texts, pa.string()), *map(_list_column, columns)],
                    names=["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"],
                )

    return whole.mapInArrow(formatted, SCHEMA)


def read_formatted(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted_chars, turns, learned``: turns and masked texts, read back from the output."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for b in batches:
            texts = b.column(1).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            learned = list(map(masked_texts, texts, *(_list_rows(b.column(i)) for i in (2, 3, 4))))
            yield pa.record_batch({"conv_id": b.column(0), "formatted_chars": pa.array(map(len, texts), pa.int64()), "turns": pa.array(turns, turn), "learned": pa.array(learned, pa.list_(pa.string()))})

    rows = formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")
    return rows.mapInArrow(parsed, "conv_id long, formatted_chars long, turns array<struct<role:string,text:string>>, learned array<string>")
