"""Texts compared by the words they share, many at a time.

Spark hands each call the texts of one small group of rows (see
``operators.comparables``); the module is shipped to the executors by value, so
it imports nothing from this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, groupby, product

import numpy as np
import pyarrow as pa

# Texts, and words, that a comparison holds as one table.
BLOCK_TEXTS, BLOCK_WORDS = 1000, 4000

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def similar_rows(texts: list[str], second: int | None, min_similarity: float) -> Iterator[Found]:
    """Row numbers and similarity of every two texts that share enough words, block by block.

    A text is its distinct words, set apart by spaces. From row ``second`` on the
    texts are a second side, and only pairs between both sides count.
    """
    numbers: dict[str, int] = {}
    words = [[numbers.setdefault(word, len(numbers)) for word in text.split(" ")] for text in texts]
    sizes = np.array([len(held) for held in words])
    word, row = np.concatenate(words), np.repeat(np.arange(len(texts)), sizes)
    # A word that one text alone has is never shared.
    common = np.bincount(word) > 1
    word, row = (np.cumsum(common) - 1)[word][common[word]], row[common[word]]
    width = int(common.sum())

    def table(block: range, at: int) -> np.ndarray:
        begin, end = np.searchsorted(row, [block.start, block.stop])
        near = (word[begin:end] >= at) & (word[begin:end] < at + BLOCK_WORDS)
        held = np.zeros((len(block), min(BLOCK_WORDS, width - at)), np.float32)
        held[row[begin:end][near] - block.start, word[begin:end][near] - at] = 1
        return held

    def blocks(start: int, stop: int) -> list[range]:
        return [range(at, min(at + BLOCK_TEXTS, stop)) for at in range(start, stop, BLOCK_TEXTS)]

    if second is None:
        meetings = combinations_with_replacement(blocks(0, len(texts)), 2)
    else:
        meetings = product(blocks(0, second), blocks(second, len(texts)))
    for one, two in meetings:
        shared = np.zeros((len(one), len(two)), np.float32)
        for at in range(0, width, BLOCK_WORDS):
            first = table(one, at)
            shared += first @ (first if one == two else table(two, at)).T
        similarity = shared / (sizes[one.start : one.stop, None] + sizes[None, two.start : two.stop] - shared.astype(np.float64))
        a, b = np.nonzero(similarity >= min_similarity)
        if one == two:
            a, b = a[a < b], b[a < b]
        if len(a):
            yield a + one.start, b + two.start, similarity[a, b]


def tied_rows(count: int, found: Iterator[Found]) -> np.ndarray:
    """For each of ``count`` rows the first row that pairs connect it with, directly or through others."""
    first = np.arange(count)
    for a, b, _ in found:
        while len(a):
            low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
            np.minimum.at(first, high, low)
            while (first[first] != first).any():
                first = first[first]
            apart = first[a] != first[b]
            a, b = a[apart], b[apart]
    return first


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int | None, list, list, list]]:
    """Each group of rows sorted by town, area, both pieces and own piece: where its second piece begins, ids, prices, texts."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for (town, area, one, two), group in groupby(rows, key=lambda row: row[:4]):
        pieces, ids, prices, texts = zip(*[row[4:] for row in group])
        second = None if one == two else pieces.count(one)
        if len(ids) > 1 and second not in (0, len(ids)):
            yield town, area, second, ids, prices, texts


def pairs_from_batches(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    """A row for each pair of similar texts, the smaller id first."""
    for town, area, second, ids, prices, texts in _groups(batches):
        ids, prices = np.array(ids), pa.array(prices, pa.int32())
        for a, b, similarity in similar_rows(texts, second, min_similarity):
            a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
            other = ids[a] != ids[b]
            a, b = a[other], b[other]
            yield pa.RecordBatch.from_pydict({
                "p_id_a": ids[a], "p_id_b": ids[b],
                "poblacion": pa.repeat(town, len(a)), "metros": pa.repeat(pa.scalar(area, pa.int32()), len(a)),
                "precio_a": prices.take(pa.array(a)), "precio_b": prices.take(pa.array(b)), "similarity": similarity[other],
            })


def ties_from_batches(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect what pairs of similar texts connect, fewer than there are texts."""
    for _, _, second, ids, _, texts in _groups(batches):
        ids = np.array(ids)
        first = tied_rows(len(ids), similar_rows(texts, second, min_similarity))
        tied = np.flatnonzero(first != np.arange(len(ids)))
        yield pa.RecordBatch.from_pydict({"a": ids[first[tied]], "b": ids[tied]})
