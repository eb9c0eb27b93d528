"""Token-id files in ORC: written in document order, pruned by stripe metadata, read in parallel.

Ids lie in integer columns, which ORC stores run-length encoded. Every stripe has row-index
statistics and a Bloom filter on the document id, so a reader that wants one document skips
the other stripes. Each row also holds its offset within its file; a reader adds the totals
of the files before, which come from the narrow count column alone.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegap.llm.byte_bpe import PieceEncoder, byte_characters, from_words, read_vocabulary, slices
from ridegap.session import ensure_checkpoint_dir

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
}
BYTE_CHARACTERS = {byte: c for c, byte in byte_characters().items()}


def library_resolver(tokenizer) -> Callable[[pa.StringArray], pa.ListArray]:
    """Resolve pieces word by word with the BPE model of the tokenizers library."""
    tokenize = tokenizer.model.tokenize
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encode(words: list[str]) -> pa.ListArray:
        shown = [w.encode().decode("latin-1").translate(BYTE_CHARACTERS) for w in words]
        return pa.array([[t.id for t in tokenize(w)] for w in shown], pa.list_(pa.int32()))

    def resolve(pieces: pa.StringArray) -> pa.ListArray:
        texts = pieces.to_pylist()
        own = [i for i, p in enumerate(texts) if p in special]
        if not own:
            return from_words(texts, encode)
        place = np.arange(len(texts))
        place[own] = len(texts) + np.arange(len(own))
        ids = pa.array([[special[texts[i]]] for i in own], pa.list_(pa.int32()))
        return pa.concat_arrays([from_words(texts, encode), ids]).take(pa.array(place))

    return resolve


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(content: bytes) -> PieceEncoder:
    key = zlib.crc32(content)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        _ENCODERS[key] = PieceEncoder(library_resolver(tokenizer), special)
    return _ENCODERS[key]


def _with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    ends = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(values, pa.int32()))


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> None:
    """Write every text's ids plus ``end_id`` to ORC files in ascending document order.

    Columns: ``doc_id, file_offset, n_tokens, token_ids``. Null texts count as empty and
    hold the end id alone; rows with a null id come first; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = _encoder(shared.value), 0
        for b in batches:
            for part in slices(b, 1):
                ids = _with_end(encoder.encode(part.column(1)), end_id)
                counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                before = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                yield pa.record_batch({"doc_id": part.column(0), "file_offset": before, "n_tokens": counts, "token_ids": ids})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, file_offset long, n_tokens long, token_ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(3)
            ends, values = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * z]) for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch(
                {"file": b.column(0), "doc_id": b.column(1), "file_offset": b.column(2), "n_tokens": np.diff(ends).astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())}
            )

    files = spark.read.schema("doc_id long, file_offset long, n_tokens long, token_ids array<int>").orc(path)
    files = files.withColumn("file", F.col("_metadata.file_path"))
    # One row per file: small enough for one ordered running total.
    totals = files.groupBy("file").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"), F.sum("n_tokens").alias("n")
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    schema = "file string, doc_id long, file_offset long, n_tokens long, ids_crc32 long"
    rows = files.select("file", "doc_id", "file_offset", "token_ids").mapInArrow(checksum, schema)
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_folder(spark: SparkSession) -> str:
    """A new folder for token files on the storage that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
