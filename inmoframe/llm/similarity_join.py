"""Self-join of texts by the Jaccard similarity of their word five-grams.

Texts with the same five-grams are one class from the start. Each class has
MinHash values; classes that agree on a band of them are candidates. Within a
band's bucket the values are compared a few at a time, and a pair is dropped as
soon as the chance that its similarity reaches the threshold, given the values
seen, falls below a tolerance. What survives falls apart into small groups, in
which every pair is verified exactly on the texts.

Groups of any size are cut into pieces, and pairs of pieces are dealt to tasks,
so no task holds a whole large group and no pair of texts is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, free_name, record_batch, sorted_groups, text_column
from inmoframe.llm.storage import stored
from inmoframe.llm.words import WordHashes, window_hashes
from inmoframe.operators.components import components

WORDS = 5
THRESHOLD = 0.8
# 30 bands of 5 values: a pair at the threshold shares no band once in 150,000 times.
BANDS, BAND_VALUES = 30, 5
# Values compared at a time, and the chance below which a pair is dropped.
STEP = 30
TOLERANCE = 1e-6
# Rows of one group that meet in a task, at most twice as many.
PIECE_SIGNATURES = 4000
PIECE_TEXTS = 500

_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(1, 2**32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * BAND_VALUES, np.uint32)

_SIGNED = (
    T.StructType()
    .add("doc_id", "long")
    .add("class", "long")
    .add("bands", T.ArrayType(T.LongType()))
    .add("values", "binary")
)
_LINK = T.StructType().add("a", "long").add("b", "long")
_COUNTED = T.StructType().add("a", "long").add("b", "long").add("links", "long")


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct five-grams of a text as hashes; a shorter text is one gram."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, list(range(min(WORDS, len(words))))))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of the grams under each hash function."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        mixed = short[at : at + 256] * _FACTORS[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        mixed += _SHIFTS[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def least_agreement(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values of ``compared`` that leave a pair a chance to reach the threshold.

    With every similarity equally likely beforehand, the chance after ``equal``
    of ``compared`` values is that of at most ``equal`` heads in ``compared + 1``
    throws of a coin that shows heads with the threshold's probability.
    """
    chance = 0.0
    for equal in range(compared + 1):
        chance += comb(compared + 1, equal) * threshold**equal * (1 - threshold) ** (compared + 1 - equal)
        if chance >= tolerance:
            return equal
    return compared


_LEAST = {compared: least_agreement(compared) for compared in range(STEP, BANDS * BAND_VALUES + 1, STEP)}


def similar_to(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of ``others`` may reach the threshold with ``one``, comparing values step by step."""
    alive, equal = np.arange(len(others)), np.zeros(len(others), np.int32)
    for at in range(0, others.shape[1], STEP):
        equal += (others[alive, at : at + STEP] == one[at : at + STEP]).sum(axis=1, dtype=np.int32)
        keep = equal >= _LEAST[at + STEP]
        alive, equal = alive[keep], equal[keep]
    return alive


def tied_groups(count: int, neighbours) -> np.ndarray:
    """The first member of each row's connected group; ``neighbours(row, rows)`` picks those tied to it.

    A row leaves the search once reached, so a group of copies takes one look.
    """
    first, left = np.arange(count), np.arange(count)
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            reached = neighbours(waiting.pop(), left)
            first[left[reached]] = start
            waiting.extend(left[reached])
            left = np.delete(left, reached)
    return first


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result, hashes = arrow_schema(_SIGNED), WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            grams = shingles(hashes.spaced(text))
            if not len(grams):
                rows.append((doc_id, None, None, None))
                continue
            values = min_hashes(grams)
            bands = [xxhash.xxh64_intdigest(band.tobytes(), k) - 2**63 for k, band in enumerate(values.reshape(BANDS, BAND_VALUES))]
            rows.append((doc_id, _name(grams), bands, values.astype("<u2").tobytes()))
        yield record_batch(rows, result)


def _name(grams: np.ndarray) -> int:
    """A 64-bit name for a set of grams."""
    return xxhash.xxh64_intdigest(grams.tobytes()) - 2**63


def _deal(rows: DataFrame, size: Column, most: int, name: str, with_itself: bool) -> DataFrame:
    """Give each row the pairs of pieces (``one``, ``two``) in which its group is compared.

    A group of at most ``most`` rows is one piece. ``with_itself`` also pairs
    each piece of a larger group with itself.
    """
    pieces = F.ceil(size / most).cast("int")
    piece = F.pmod(F.xxhash64(name, F.lit(7)), pieces).cast("int")
    dealt = rows.withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    if not with_itself:
        dealt = dealt.where((pieces == 1) | (F.col("piece") != F.col("other")))
    return dealt.withColumn("one", F.least("piece", "other")).withColumn("two", F.greatest("piece", "other"))


def _candidate_links(classes: DataFrame) -> DataFrame:
    """Links that tie together all classes whose MinHash values leave them a chance to be similar."""
    buckets = classes.select(F.explode("bands").alias("bucket"), "class")
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(crowded, "bucket").join(classes.select("class", "values"), "class")
    dealt = _deal(members, F.col("size"), PIECE_SIGNATURES, "class", with_itself=False)
    result = arrow_schema(_LINK)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, 3):
            names = [name for name, _ in rows]
            values = np.frombuffer(b"".join(part for _, part in rows), "<u2").reshape(len(rows), -1)
            first = tied_groups(len(rows), lambda row, left: similar_to(values[row], values[left]))
            yield record_batch([(names[row], names[to]) for row, to in enumerate(first) if row != to], result)

    keys = ["bucket", "one", "two"]
    return dealt.select(*keys, "class", "values").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(prune, _LINK).distinct()


def similar_pairs(one: list[np.ndarray], two: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which sets of ``one`` and ``two`` have a Jaccard similarity of at least ``threshold``, exactly."""
    grams, column, held = np.unique(np.concatenate([*one, *two]), return_inverse=True, return_counts=True)
    sizes = np.array([len(part) for part in [*one, *two]])
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Grams that one set alone has are in no intersection.
    column, row = (np.cumsum(held > 1) - 1)[column][held[column] > 1], row[held[column] > 1]
    common, width = np.zeros((len(one), len(two)), np.float32), int((held > 1).sum())
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for at in range(0, width, 4096):
        begin, end = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sizes), min(4096, width - at)), np.float32)
        part[row[begin:end], column[begin:end] - at] = 1
        common += part[: len(one)] @ part[len(one) :].T
    union = sizes[: len(one), None] + sizes[None, len(one) :] - common
    return common >= threshold * union - 1e-6 * union


def both_sides(similar: np.ndarray) -> np.ndarray:
    """The pairs between two pieces as a symmetric table over the rows of the first, then those of the second."""
    height, width = similar.shape
    table = np.zeros((height + width, height + width), bool)
    table[:height, height:], table[height:, :height] = similar, similar.T
    return table


def _verified(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """For each class the number of documents similar to it, and links that tie similar classes."""
    groups = stored(components(stored(_candidate_links(classes), "candidate-links")), "candidate-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = groups.join(sizes, "component").join(classes.select("class", "holder", "copies"), F.col("node") == F.col("class"))
    texts = docs.join(members, F.col("doc_id").eqNullSafe(F.col("holder")))
    dealt = _deal(texts, F.col("size"), PIECE_TEXTS, "class", with_itself=True)
    result = arrow_schema(_COUNTED)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for (_, one, two), rows in sorted_groups(batches, 3):
            # An id that several texts share brings other texts, too; a class is taken once.
            kept = {}
            for piece, name, copies, text in rows:
                if name not in kept and _name(grams := shingles(hashes.spaced(text))) == name:
                    kept[name] = piece, copies, grams
            sides = [[(name, copies, grams) for name, (piece, copies, grams) in kept.items() if piece == side] for side in (one, two)]
            if not all(sides):
                continue
            names, copies, grams = zip(*[list(zip(*side)) for side in sides])
            similar = similar_pairs(*map(list, grams))
            if one == two:
                np.fill_diagonal(similar, False)
                names, counts = names[0], similar @ np.array(copies[1], np.int64)
            else:
                counts = np.concatenate([similar @ np.array(copies[1], np.int64), similar.T @ np.array(copies[0], np.int64)])
                names, similar = names[0] + names[1], both_sides(similar)
            # Ties keep every connection within these pieces, whichever pairs they stand for; counts are of all pairs.
            first = tied_groups(len(similar), lambda row, left: np.flatnonzero(similar[row, left]))
            yield record_batch([(names[row], names[first[row]], int(counts[row])) for row in np.flatnonzero(counts)], result)

    keys = ["component", "one", "two"]
    rows = dealt.select(*keys, "piece", "class", "copies", "text")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, _COUNTED)


def join_similar(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, its ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose word five-grams have a Jaccard
    similarity of at least 0.8 with its own, copies included. ``class_id`` is
    the smallest id among all documents that such links connect. Words are
    lower-case runs between white space; a text of fewer than five words is one
    gram. A null text or one without words has no links and is its own class.
    """
    texts = docs.select("doc_id", text_column(docs).alias("text"))
    signed = stored(texts.mapInArrow(_sign, _SIGNED), "signatures")
    classes = stored(
        signed.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("holder"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("values").alias("values")),
        "classes",
    )
    found = stored(_verified(texts, classes), "verified-links")
    groups = components(found.select("a", "b"))
    named = classes.select("class", "holder", "copies").join(groups, F.col("class") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("holder").alias("class_id"))
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    known = stored(
        named.join(least, "component")
        .join(links, F.col("class") == F.col("linked"), "left")
        .select("class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "similar-classes",
    )
    return signed.select("doc_id", "class").join(known, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each class of similar ones (that with the smallest id), with its own columns.

    Of rows that share this id, or have none, one stays. Texts without words all stay.
    """
    # Written once, so that each row keeps its number.
    number = free_name(docs, "row_number")
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    similar = join_similar(rows.select(F.col(number).alias("doc_id"), "text")).where("n_links > 0").select(F.col("doc_id").alias("row"), "class_id")
    ids = rows.select(F.col(number).alias("numbered"), "doc_id")
    grouped = stored(similar.join(ids, F.col("row") == F.col("numbered")).select("row", "class_id", "doc_id"), "similar-rows")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    kept = grouped.groupBy("class_id").agg(F.min(order)["row"].alias("kept"))
    extra = stored(grouped.join(kept, F.col("row") == F.col("kept"), "left_anti").select(F.col("row").alias(number)), "dropped-rows")
    return rows.join(extra, number, "left_anti").select(docs.columns)
