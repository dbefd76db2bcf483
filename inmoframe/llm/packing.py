"""Packing of tokenized documents into training sequences of fixed length.

Every task keeps a fixed number of open sequences and places each document's
remainder where it fits best. When none has room, the fullest is topped up and
closed. What is still open at a task's end meets the leftovers of a few other
tasks and is packed again, so hardly a token of padding remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, sorted_groups, text_column
from inmoframe.llm.storage import stored
from inmoframe.llm.tokenizing import end_of_document, word_tokenizer

# Tasks whose leftovers are packed together.
TASKS_PER_MERGE = 16
# Sequences made from leftovers are numbered from here, all others below.
FIRST_MERGED = 1 << 62
# Bytes of ids handed to Spark at once.
_FLUSH_BYTES = 8_000_000

_PIECE = (
    T.StructType()
    .add("doc_id", "long")
    .add("start", "long")
    .add("length", "long")
    .add("ids", "binary")
    .add("doc_tokens", "long")
    .add("sequence_id", "long")
    .add("offset", "long")
)
_PLACED = T.StructType([*_PIECE.fields]).add("task", "long").add("left_over", "boolean")


class OpenSequences:
    """A bounded set of sequences under construction.

    ``add`` and ``close`` return finished sequences, each a list of pieces
    (doc_id, start, ids, doc_tokens).
    """

    def __init__(self, capacity: int, limit: int, least_cut: int):
        self.capacity, self.limit, self.least_cut = capacity, limit, least_cut
        self.open: list[tuple[int, list[tuple]]] = []  # (tokens so far, pieces)

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> list[list[tuple]]:
        whole = len(ids) // 4 // self.capacity * self.capacity
        finished = [
            [(doc_id, start + at, ids[4 * at : 4 * (at + self.capacity)], doc_tokens)] for at in range(0, whole, self.capacity)
        ]
        start, ids = start + whole, ids[4 * whole :]
        while ids:
            size = len(ids) // 4
            fitting = [place for place, (used, _) in enumerate(self.open) if used + size <= self.capacity]
            if fitting:
                used, pieces = self.open.pop(max(fitting, key=lambda place: self.open[place][0]))
                taken = size
            elif len(self.open) < self.limit:
                used, pieces, taken = 0, [], size
            else:
                used, pieces = self.open.pop(max(range(self.limit), key=lambda place: self.open[place][0]))
                taken = self.capacity - used
                if taken < self.least_cut:
                    finished.append(pieces)
                    continue
            pieces.append((doc_id, start, ids[: 4 * taken], doc_tokens))
            start, ids = start + taken, ids[4 * taken :]
            if used + taken == self.capacity:
                finished.append(pieces)
            else:
                self.open.append((used + taken, pieces))
        return finished

    def close(self) -> list[list[tuple]]:
        rest, self.open = [pieces for _, pieces in self.open], []
        return rest


def _rows(pieces: list[tuple], sequence_id: int, *more) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, doc_tokens in pieces:
        yield doc_id, start, len(ids) // 4, ids, doc_tokens, sequence_id, offset, *more
        offset += len(ids) // 4


def pack_documents(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    open_sequences: int = 16,
    least_cut: int = 16,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    ``ids`` are the piece's tokens as little-endian 32-bit integers, ``start``
    counts the document's tokens before it. Each document ends with
    ``end_id``, so an empty or null text is one token. A document is cut when
    it is longer than a sequence or when a hole of at least ``least_cut``
    tokens would stay. Repeated rows are packed each; other columns are ignored.
    """
    placed_arrow, piece_arrow = arrow_schema(_PLACED), arrow_schema(_PIECE)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, tokenizer_dir)
        task = TaskContext.get().partitionId()
        packer, made, rows, held = OpenSequences(capacity, open_sequences, least_cut), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = end_of_document(words.encode(text), end_id)
                for pieces in packer.add(doc_id, 0, ids, len(ids) // 4):
                    rows.extend(_rows(pieces, (task << 32) + made, task, False))
                    made += 1
                held += len(ids)
                if held >= _FLUSH_BYTES:
                    yield record_batch(rows, placed_arrow)
                    rows, held = [], 0
        for pieces in packer.close():
            rows.extend(_rows(pieces, (task << 32) + made, task, True))
            made += 1
        yield record_batch(rows, placed_arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group,), rows in sorted_groups(batches, 1):
            packer, sequences = OpenSequences(capacity, 1, 1), []
            for _, _, doc_id, start, ids, doc_tokens in rows:
                sequences += packer.add(doc_id, start, ids, doc_tokens)
            first = FIRST_MERGED + (group << 32)
            yield record_batch(
                [row for n, pieces in enumerate(sequences + packer.close()) for row in _rows(pieces, first + n)], piece_arrow
            )

    placed = stored(docs.select("doc_id", text_column(docs).alias("text")).mapInArrow(place, _PLACED), "packed")
    left = placed.where("left_over").select(
        (F.col("task") / TASKS_PER_MERGE).cast("long").alias("merge"), "sequence_id", "offset", "doc_id", "start", "ids", "doc_tokens"
    )
    merged = left.repartition("merge").sortWithinPartitions("merge", "sequence_id", "offset").mapInArrow(merge, _PIECE)
    return placed.where(~F.col("left_over")).select(_PIECE.names).unionByName(merged)


def packing(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of the packed documents with a checksum of its token ids, and the ids themselves if wanted."""
    return pack_documents(docs, tokenizer_dir=tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids
    )
