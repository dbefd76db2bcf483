"""Near copies among documents, found by fast similarity sketches.

A sketch has a fixed number of places. In each round every shingle of a text
falls into one place at random, and a place keeps the least value it was given;
later rounds give larger values, so they only fill places that are still empty.
From a fixed round on each round fills one place for certain, so no place stays
empty however short the text is, and long texts need one round only. Two texts
agree in a place as often as their sets of shingles are similar.

Texts whose sketches agree in a whole band become candidates. Candidates are
then compared exactly, on their full sets of shingles. A group of candidates of
any size is cut into pieces: each is compared within itself and with the first
piece, and only texts that this leaves apart from their group's largest part
meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, sorted_groups, text_column
from inmoframe.llm.similarity_join import tied_groups
from inmoframe.llm.storage import stored
from inmoframe.llm.words import WordHashes, window_hashes
from inmoframe.operators.components import components

WORDS = 4
# Least Jaccard similarity of near copies, in percent.
PERCENT = 80
# 64 bands of 8 places: two texts at the threshold share no band once in 120,000 times.
PLACES, BAND_PLACES = 512, 8
# Shingles of one group that meet in a task, at most twice as many: at first, and for texts still apart then.
FIRST_SHINGLES, LATER_SHINGLES = 100_000, 1_000_000

_STEPS = np.array([0x9E3779B97F4A7C15 * k % 2**64 for k in range(1, 2 * PLACES + 1)], np.uint64)
_FACTORS = _STEPS[:BAND_PLACES] | np.uint64(1)

_SIGNED = (
    T.StructType()
    .add("doc_id", "long")
    .add("text_hash", "long")
    .add("n_shingles", "long")
    .add("name", "binary")
    .add("bands", T.ArrayType(T.LongType()))
)
_MEMBER = T.StructType().add("component", "long").add("class", "long").add("shingles", "binary")
_LINK = T.StructType().add("a", "long").add("b", "long")


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct four-word shingles of a text as hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, list(range(min(WORDS, len(words))))))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit values; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The least value in each of ``PLACES`` places, after rounds of placing every shingle.

    In the first ``PLACES`` rounds a hash chooses each shingle's place; the
    rounds after them fill one place each, in order. Rounds are done a few at a
    time, which changes nothing: a later round never lowers a value.
    """
    least = np.full(PLACES, 2**64 - 1, np.uint64)
    together = max(1, 8 * PLACES // len(grams))
    for first in range(0, 2 * PLACES, together):
        rounds = np.arange(first, min(first + together, 2 * PLACES), dtype=np.uint64)[:, None]
        random = _mixed(grams[None, :] + _STEPS[rounds])
        # 9 bits choose the place; the round and 54 other bits are the value.
        place = np.where(rounds < PLACES, random >> np.uint64(55), rounds - np.uint64(PLACES))
        value = (rounds << np.uint64(54)) | (random & np.uint64(2**54 - 1))
        np.minimum.at(least, place.ravel().astype(np.intp), value.ravel())
        if least.max() < 2**64 - 1:
            break
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One hash for each band of places."""
    rows = _mixed(least).reshape(-1, BAND_PLACES)
    return _mixed((rows * _FACTORS).sum(axis=1, dtype=np.uint64) + _STEPS[: len(rows)]).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result, hashes = arrow_schema(_SIGNED), WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(*[column.to_pylist() for column in batch.columns]):
            grams = shingles(hashes.plain(text))
            if len(grams):
                rows.append((doc_id, text_hash, len(grams), xxhash.xxh3_128_digest(grams.tobytes()), bands(sketch(grams))))
            else:
                rows.append((doc_id, text_hash, 0, None, None))
        yield record_batch(rows, result)


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result, hashes = arrow_schema(_MEMBER), WordHashes()
    for batch in batches:
        rows = zip(*[column.to_pylist() for column in batch.columns])
        yield record_batch([(component, name, shingles(hashes.plain(text)).tobytes()) for component, name, text in rows], result)


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that similar sets connect it to, compared exactly."""
    sizes = np.array([len(part) for part in sets])
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])

    def similar(row: int, left: np.ndarray) -> np.ndarray:
        size = sizes[row]
        near = np.flatnonzero((100 * np.minimum(sizes[left], size) >= PERCENT * np.maximum(sizes[left], size)))
        if not len(near):
            return near
        own = np.zeros(len(known), np.int64)
        own[places[row]] = 1
        others = left[near]
        common = np.add.reduceat(own[np.concatenate([places[other] for other in others])], np.cumsum(sizes[others]) - sizes[others])
        return near[100 * common >= PERCENT * (size + sizes[others] - common)]

    return tied_groups(len(sets), similar)


def _ties(dealt: DataFrame) -> DataFrame:
    """Links between similar classes among those with the same ``component``, ``one`` and ``two``."""
    result = arrow_schema(_LINK)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, 3):
            sets = dict(rows)
            names = list(sets)
            first = similar_groups([np.frombuffer(grams, np.uint64) for grams in sets.values()])
            yield record_batch([(names[row], names[to]) for row, to in enumerate(first) if row != to], result)

    keys = ["component", "one", "two"]
    return dealt.select(*keys, "class", "shingles").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, _LINK)


def _piece(pieces: str) -> Column:
    return F.pmod(F.xxhash64("class", F.lit(3)), F.col(pieces)).cast("int")


def _pieces(shingle_count: Column, most: int) -> Column:
    return F.ceil(shingle_count / most).cast("int")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, component`` for all classes that agree in a band with another one, directly or through others."""
    buckets = classes.select(F.explode("bands").alias("bucket"), "class")
    shared = buckets.groupBy("bucket").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last")
    links = buckets.join(shared, "bucket").where("class <> first").select(F.col("class").alias("a"), F.col("first").alias("b"))
    return stored(components(links.distinct()), "candidate-groups")


def _similar_classes(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, component`` for all classes that links of similar texts connect."""
    groups = _candidate_groups(classes)
    wanted = groups.join(classes.select("class", "holder", "n_shingles"), F.col("node") == F.col("class"))
    total = F.sum("n_shingles")
    sizes = wanted.groupBy("component").agg(_pieces(total, FIRST_SHINGLES).alias("pieces"), _pieces(total, LATER_SHINGLES).alias("later_pieces"))
    same_text = (F.col("text_hash") == F.col("holder.text_hash")) & F.col("doc_id").eqNullSafe(F.col("holder.doc_id"))
    sets = texts.join(wanted.select("component", "class", "holder"), same_text).select("component", "class", "text")
    members = stored(sets.mapInArrow(_shingle, _MEMBER).join(sizes, "component").withColumn("piece", _piece("pieces")), "candidate-sets")

    # The first piece meets all others, and each piece is compared within itself.
    meets = F.when((F.col("piece") > 0) | (F.col("pieces") == 1), F.array("piece")).otherwise(F.sequence(F.lit(1), F.greatest(F.col("pieces") - 1, F.lit(1))))
    links = stored(_ties(members.withColumn("one", F.explode(meets)).withColumn("two", F.lit(0))), "similar-texts")

    # In groups of several pieces, texts outside the largest part are then compared with all.
    large = members.where("pieces > 1")
    if not large.isEmpty():
        found = components(links).withColumnRenamed("component", "part")
        parts = large.join(found, F.col("class") == F.col("node"), "left").withColumn("part", F.coalesce("part", "class"))
        parts = stored(parts.select("component", "class", "part", F.length("shingles").alias("bytes")), "similar-parts")
        largest = parts.groupBy("component", "part").agg(F.count(F.lit(1)).alias("size"))
        largest = largest.groupBy("component").agg(F.max(F.struct("size", "part"))["part"].alias("largest"))
        apart = parts.join(largest, "component").where("part <> largest")
        loose_sizes = apart.groupBy("component").agg(_pieces(F.sum("bytes") / 8, LATER_SHINGLES).alias("loose_pieces"))
        loose = large.join(apart.select("class"), "class", "left_semi").join(loose_sizes, "component")
        loose = loose.withColumn("one", F.explode(F.sequence(F.lit(0), F.col("later_pieces") - 1))).withColumn("two", _piece("loose_pieces"))
        others = large.join(loose_sizes, "component").withColumn("one", _piece("later_pieces"))
        others = others.withColumn("two", F.explode(F.sequence(F.lit(0), F.col("loose_pieces") - 1)))
        links = links.unionByName(_ties(loose.unionByName(others)))
    return components(links)


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if the sets of their distinct four-word shingles have a
    Jaccard similarity of at least 0.8. ``component_id`` is the smallest id that
    links connect a document to, and ``kept`` marks the document with this id.
    Words lie between ASCII white space, and only A to Z are lower-cased; fewer
    than four words are one shingle. A null text or one without words has none,
    is linked to nothing and kept. Documents without an id can be linked; they
    are kept only if none in their component has an id. Repeated rows count as
    copies of each other, so rows that share the smallest id all stay. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", text_column(docs).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = stored(texts.select("doc_id", "text_hash", "text").mapInArrow(_sign, _SIGNED), "sketches")
    # Texts with the same set of shingles are one class from the start.
    classes = signed.where("name is not null").groupBy("name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("holder"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"),
    )
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "classes")
    groups = _similar_classes(texts, classes)
    named = classes.select("name", "class", "holder.doc_id").join(groups, F.col("class") == F.col("node"), "left")
    named = named.select("name", F.coalesce("component", "class").alias("component"), "doc_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = stored(named.join(least, "component").select("name", "component_id"), "near-copy-classes")
    result = signed.select("doc_id", "n_shingles", "name").join(known, "name", "left")
    component = F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
