"""Removal of benchmark passages from training texts, tolerant of changed words.

Spaced seeds hash only some places of a word window, so a hash survives
substitutions at the others. Hashes of all benchmark items are joined with
those of every text; around each hit the two word sequences are aligned and
the overlap is counted word by word. Items too short for the seeds are searched
for as a whole, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, text_column
from inmoframe.llm.words import WordHashes, window_hashes

# Places of a window that each seed compares; the others may differ.
SEEDS = [[0, 1, 2, 3, 4, 5], [0, 1, 3, 5, 8, 9], [0, 2, 3, 6, 7, 10], [0, 1, 4, 6, 7, 9]]
# Equal words that make an overlap; an item with few words needs this share of them.
LEAST_EQUAL = 8
LEAST_SHARE = 0.6
# Items with fewer words are found only if all of them stand in a row.
LEAST_WORDS = 6
# Characters of benchmark text that are sent to every executor at once. A larger benchmark is
# searched for in several passes over the texts.
SENT_CHARS = 8_000_000

_HIT = (
    T.StructType()
    .add("doc_id", "long")
    .add("item_id", "long")
    .add("first_word", "long")
    .add("n_words", "long")
    .add("n_equal", "long")
)


class BenchmarkIndex:
    """The spaced-seed hashes of a set of benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], least_words: int = 1):
        self.hash_words = WordHashes()
        words = [(item_id, self.hash_words.bare(text)) for item_id, text in items]
        self.items = [(item_id, found) for item_id, found in words if len(found) >= least_words]
        self.seeds = []
        short = sorted({len(found) for _, found in self.items if len(found) < LEAST_WORDS})
        for places in [*SEEDS, *(list(range(size)) for size in short)]:
            # A seed with fewer places is for the items of just that length.
            fits = [len(found) == len(places) if len(places) < LEAST_WORDS else len(found) >= LEAST_WORDS for _, found in self.items]
            hashes = [window_hashes(found if fit else found[:0], places) for fit, (_, found) in zip(fits, self.items)]
            item = np.repeat(np.arange(len(hashes)), [len(part) for part in hashes])
            at = np.concatenate([np.arange(len(part)) for part in hashes]) if hashes else np.empty(0, int)
            values = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
            order = np.argsort(values, kind="stable")
            # Most windows of a text fail this look at 22 bits and never reach the search.
            likely = np.zeros(1 << 22, bool)
            likely[values >> np.uint64(42)] = True
            self.seeds.append((places, likely, values[order], item[order], at[order]))

    def overlaps(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """(item_id, first word in the text, words, equal words) of the best overlap with each item found."""
        words = self.hash_words.bare(text)
        aligned = set()
        for places, likely, values, item, at in self.seeds:
            hashes = window_hashes(words, places)
            hits = np.flatnonzero(likely[hashes >> np.uint64(42)])
            if len(places) < LEAST_WORDS:
                # Each place of a short item is as good as its first.
                hits = hits[np.unique(hashes[hits], return_index=True)[1]]
            for place in hits:
                first, last = np.searchsorted(values, hashes[place], "left"), np.searchsorted(values, hashes[place], "right")
                aligned.update((int(item[k]), int(place) - int(at[k])) for k in range(first, last))
        best: dict[int, tuple[int, int, int]] = {}
        for number, shift in sorted(aligned):
            own = self.items[number][1]
            begin, end = max(0, shift), min(len(words), shift + len(own))
            first, size, equal = _longest_overlap(words[begin:end] == own[begin - shift : end - shift])
            if equal >= min(LEAST_EQUAL, LEAST_SHARE * len(own)) and equal > best.get(number, (0, 0, 0))[2]:
                best[number] = begin + first, size, equal
        return [(self.items[number][0], *found) for number, found in best.items()]


def _longest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """(start, length, equal words) of the stretch with most equal words, less the others."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -1))])
    gain = score - np.minimum.accumulate(score)
    end = int(gain.argmax())
    start = int(end - np.argmin(score[: end + 1][::-1]))
    return start, end - start, int(equal[start:end].sum())


def _benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's (item_id, text) in parts of bounded size."""
    items = benchmark.select("item_id", text_column(benchmark).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // SENT_CHARS)
    for part in range(parts):
        here = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield [tuple(row) for row in here.collect()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap: where, how long, how many equal words.

    An overlap has at least eight equal words on one alignment (six tenths of a
    short item), with fewer different words between them. An item under six
    words must stand in the text as a whole. In scripts without spaces each
    letter counts as a word. Null and empty texts overlap with nothing.
    """
    result, found = arrow_schema(_HIT), None
    texts = docs.select("doc_id", text_column(docs).alias("text"))
    for items in _benchmark_parts(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(sent.value)
            for batch in batches:
                rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                yield record_batch([(doc_id, *hit) for doc_id, text in rows for hit in index.overlaps(text)], result)

        part = texts.mapInArrow(search, _HIT)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], _HIT) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that overlap with no benchmark item, with their own columns. Shuffles nothing.

    Items of fewer than ``least_words`` words drop nothing: an answer such as
    "Yes" stands in too many clean texts.
    """
    place = docs.columns.index("text")
    for items in _benchmark_parts(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(sent.value, max(1, least_words))
            for batch in batches:
                texts = batch.column(place).to_pylist()
                yield batch.filter(pa.array([not index.overlaps(text or "") for text in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
