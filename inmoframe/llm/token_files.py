"""Token-id files: documents as blocks of packed integers, in order of their ids.

Format of one segment of whole documents (all integers little-endian)::

    ids            u32   number of token ids
    block          u32   ids in each block but the last
    starts         u32 x blocks   byte at which each block begins, from the segment's start
    then each block:
    least          u32   smallest id of the block
    width          u8    bits of each packed difference to ``least``
    exceptions     u16   number of differences that need more bits
    packed         ids x width bits, lowest bit first, filled up to whole bytes
    positions      u16 x exceptions
    values         u32 x exceptions   their whole differences

The width is what a given percentile of a block's differences needs, so a few
rare ids do not widen the rest. Segments are rows of Parquet files, which Spark
writes to any store, with their documents' ids and lengths beside them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, text_column
from inmoframe.llm.tokenizing import end_of_document, word_tokenizer
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.session import run_folder

BLOCK_IDS = 4096
SEGMENT_IDS = 1 << 18
PERCENTILE = 0.97

_SEGMENT = (
    T.StructType()
    .add("file", "long")
    .add("first", "long")
    .add("tokens", "long")
    .add("doc_ids", T.ArrayType(T.LongType()))
    .add("doc_tokens", T.ArrayType(T.LongType()))
    .add("data", "binary")
)
_DOCUMENT = T.StructType().add("doc_id", "long").add("start", "long").add("ids", "binary")


def encode_segment(ids: np.ndarray, block: int = BLOCK_IDS, percentile: float = PERCENTILE) -> bytes:
    """Token ids in the file format above."""
    blocks = [_encode_block(ids[at : at + block], percentile) for at in range(0, len(ids), block)]
    head = 8 + 4 * len(blocks)
    starts = head + np.cumsum([0, *map(len, blocks)])[:-1]
    return struct.pack("<II", len(ids), block) + starts.astype("<u4").tobytes() + b"".join(blocks)


def _encode_block(ids: np.ndarray, percentile: float) -> bytes:
    least = int(ids.min())
    rest = (ids - least).astype("<u4")
    usual = int(np.partition(rest, place := int(percentile * (len(rest) - 1)))[place])
    width = usual.bit_length()
    odd = np.flatnonzero(rest >> width) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else np.empty(0, np.uint8)
    packed = np.packbits(bits.ravel(), bitorder="little").tobytes()
    return struct.pack("<IBH", least, width, len(odd)) + packed + odd.astype("<u2").tobytes() + rest[odd].tobytes()


def decode_segment(data: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of a segment from position ``begin`` to ``end``; reads only the blocks that hold them."""
    total, block = struct.unpack_from("<II", data)
    end = total if end is None else min(end, total)
    if begin >= end:
        return np.empty(0, "<u4")
    starts = np.frombuffer(data, "<u4", -(-total // block), 8)
    first, last = begin // block, (end - 1) // block
    parts = [_decode_block(data, int(starts[k]), min(block, total - k * block)) for k in range(first, last + 1)]
    return np.concatenate(parts)[begin - first * block : end - first * block]


def _decode_block(data: bytes, at: int, count: int) -> np.ndarray:
    least, width, odd = struct.unpack_from("<IBH", data, at)
    at += 7
    size = (count * width + 7) // 8
    wide = np.zeros((count, 4), np.uint8)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little")
        narrow = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
        wide[:, : narrow.shape[1]] = narrow
    rest = wide.view("<u4").ravel()
    rest[np.frombuffer(data, "<u2", odd, at + size)] = np.frombuffer(data, "<u4", odd, at + size + 2 * odd)
    return rest + np.uint32(least)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None, end_id: int = 1
) -> None:
    """Tokenize all documents and write them to the folder ``path`` in order of ``doc_id``.

    A null text counts as empty; each document ends with ``end_id``. Null ids
    come first, repeated rows stay side by side.
    """
    result = arrow_schema(_SEGMENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, tokenizer_dir)
        file, first, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def segment() -> pa.RecordBatch:
            data = encode_segment(np.frombuffer(b"".join(ids), "<u4"))
            return record_batch([(file, first, held, doc_ids, [len(part) // 4 for part in ids], data)], result)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                ids.append(end_of_document(words.encode(text), end_id))
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    first, held, doc_ids, ids = first + held, 0, [], []
        if ids:
            yield segment()

    ordered = docs.select("doc_id", text_column(docs).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SEGMENT).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    segments = spark.read.schema(_SEGMENT).parquet(path)
    # One row for each file, however many documents it holds.
    sizes = segments.groupBy("file").agg(F.sum("tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(F.col("file").alias("_file"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = segments.join(bounded_broadcast(bases), F.col("file") == F.col("_file"))
    result = arrow_schema(_DOCUMENT)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, doc_tokens, data in zip(*[column.to_pylist() for column in batch.columns]):
                ids, rows, at = decode_segment(data).tobytes(), [], 0
                for doc_id, size in zip(doc_ids, doc_tokens):
                    rows.append((doc_id, start + at, ids[4 * at : 4 * (at + size)]))
                    at += size
                yield record_batch(rows, result)

    return placed.select(F.col("base") + F.col("first"), "doc_ids", "doc_tokens", "data").mapInArrow(decode, _DOCUMENT)


def token_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report each one from the files: place, length and checksum."""
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'token-files')}/data"
    write_token_files(docs, path, tokenizer_dir=tokenizer_dir)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
