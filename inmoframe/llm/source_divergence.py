"""How the sources of a corpus differ in their words, language by language.

The frequent terms of each language, in ascending order, are built into minimal
acyclic transducers. The texts then stream through these a second time, which
recounts the frequent terms by source without a shuffle of words: only counts by
ordinal leave a task. Ordinals follow the order of the terms, so they also settle ties.

A transducer holds a bounded range of terms and is built in a task of its own.
Tasks that recount get as many as fit a fixed size; a larger vocabulary takes
further passes over the texts of its languages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, sorted_groups
from inmoframe.llm.storage import stored
from inmoframe.llm.transducer import Transducer, plain_text
from inmoframe.operators.ordering import global_positions

LEAST_DOCS = 30
MOST_TERMS = 50
# Shares are whole billionths, with this many occurrences added to each term.
UNITS, ADDED = 1_000_000_000, 5
# Terms of one transducer, and bytes of transducers that a recounting task gets.
TRANSDUCER_TERMS = 500_000
BROADCAST_BYTES = 64 * 2**20
# Terms and sources compared in one task.
SLICE_TERMS, BLOCK_SOURCES = 4096, 128

_TERM_DOCS = T.StructType().add("lang", "string").add("term", "string").add("docs", "long")
_BUILT = T.StructType().add("lang", "string").add("terms", "long").add("transducer", "binary")
_COUNTED = T.StructType().add("lang", "string").add("source", "string").add("ordinal", "long").add("n", "long")
_DISTANCE = T.StructType().add("lang", "string").add("a", "integer").add("b", "integer").add("value", "long")


def _frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, ordinal``: terms in at least ``least_docs`` documents, numbered in ascending order."""
    result = arrow_schema(_TERM_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[lang].update(set(plain_text(text).split()))
            yield record_batch([(lang, term.decode(), docs) for lang, terms in found.items() for term, docs in terms.items()], result)

    counted = docs.select("lang", "text").mapInArrow(count, _TERM_DOCS)
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    numbered = global_positions(kept.select("lang", "term"), [F.col("lang"), F.col("term")], "position")
    firsts = numbered.groupBy("lang").agg(F.min("position").alias("start"))
    return stored(numbered.join(firsts, "lang").select("lang", "term", (F.col("position") - F.col("start")).alias("ordinal")), "frequent-terms")


def _transducers(terms: DataFrame) -> DataFrame:
    """Transducers of each language's terms, in pieces of ``TRANSDUCER_TERMS``."""
    result = arrow_schema(_BUILT)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _), rows in sorted_groups(batches, 2):
            built = Transducer((term.encode() for _, term in rows), first=rows[0][0])
            yield record_batch([(lang, built.size, built.packed())], result)

    pieces = terms.select("lang", F.floor(F.col("ordinal") / TRANSDUCER_TERMS).alias("piece"), "ordinal", "term")
    return stored(pieces.repartition("lang", "piece").sortWithinPartitions("lang", "piece", "ordinal").mapInArrow(build, _BUILT), "transducers")


def _passes(transducers: DataFrame) -> Iterator[dict[str, list[bytes]]]:
    """The transducers by language, as many at a time as ``BROADCAST_BYTES`` allows."""
    together, size = defaultdict(list), 0
    for row in transducers.select("lang", "transducer").toLocalIterator():
        if size and size + len(row.transducer) > BROADCAST_BYTES:
            yield dict(together)
            together, size = defaultdict(list), 0
        together[row.lang].append(bytes(row.transducer))
        size += len(row.transducer)
    if size:
        yield dict(together)


def _recounted(docs: DataFrame, transducers: DataFrame) -> DataFrame:
    """``lang, source, ordinal, n``: occurrences of frequent terms, by streaming all texts through the transducers."""
    result = arrow_schema(_COUNTED)
    passes = []
    for by_lang in _passes(transducers):
        sent = docs.sparkSession.sparkContext.broadcast(by_lang)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = {lang: [Transducer.unpacked(packed) for packed in pieces] for lang, pieces in sent.value.items()}
            for batch in batches:
                texts = defaultdict(list)
                for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
                    texts[lang, source].append(plain_text(text))
                for (lang, source), parts in texts.items():
                    for transducer in known.get(lang, ()):
                        ordinals, counts = np.unique(transducer.ordinals(b" ".join(parts)), return_counts=True)
                        yield record_batch([(lang, source, ordinal, n) for ordinal, n in zip(ordinals.tolist(), counts.tolist())], result)

        passes.append(docs.where(F.col("lang").isin(*by_lang)).select("lang", "source", "text").mapInArrow(count, _COUNTED))
    if not passes:
        return docs.sparkSession.createDataFrame([], _COUNTED)
    counted = passes[0]
    for more in passes[1:]:
        counted = counted.unionByName(more)
    return stored(counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term-counts")


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a count of terms, in whole units from 1; exact at any size."""
    return F.expr(f"1 + cast({UNITS} as decimal(10,0)) * cast({n} + {ADDED} as decimal(19,0)) div ({total} + {ADDED} * {terms})")


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, a, b, value``: for each two sources of a language, the sum of all terms' differences in share.

    A task compares two blocks of sources over a slice of the terms. Terms that a
    source lacks have the share of a zero count, which is sent once for each slice.
    """
    result = arrow_schema(_DISTANCE)
    slices = F.greatest(F.ceil(F.col("terms") / SLICE_TERMS), F.lit(1)).cast("int")
    absent = sources.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    width = F.least(F.col("terms") - F.col("slice") * SLICE_TERMS, F.lit(SLICE_TERMS)).cast("int")
    columns = ["lang", "slice", "number", "sources", "place", "share"]
    absent = absent.select("lang", "slice", "number", "sources", (-1 - width).alias("place"), F.coalesce("absent", F.lit(0)).alias("share"))
    present = shares.withColumn("slice", F.floor(F.col("ordinal") / SLICE_TERMS).cast("int"))
    present = present.withColumn("place", (F.col("ordinal") % SLICE_TERMS).cast("int"))
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int")
    block = F.floor(F.col("number") / BLOCK_SOURCES).cast("int")
    dealt = absent.unionByName(present.select(columns)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("one", F.least(block, "other")).withColumn("two", F.greatest(block, "other"))
    keys = ["lang", "slice", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _, one, two), rows in sorted_groups(batches, 4):
            # A negative place tells how many terms the slice has.
            numbers = {number: row for row, number in enumerate(sorted({number for number, place, _ in rows if place < 0}))}
            table = np.zeros((len(numbers), max(-1 - place for _, place, _ in rows)), np.int64)
            for number, place, share in rows:
                if place < 0:
                    table[numbers[number]] = share
                else:
                    table[numbers[number], place] = share
            found = []
            for a, row in numbers.items():
                for b, value in zip(numbers, np.abs(table - table[row]).sum(axis=1).tolist()):
                    if a != b and {a // BLOCK_SOURCES, b // BLOCK_SOURCES} == {one, two}:
                        found.append((lang, a, b, value))
            yield record_batch(found, result)

    # Shares of zero counts come first, and those of found terms replace them.
    rows = dealt.select(*keys, "number", "place", "share").repartition(*keys).sortWithinPartitions(*keys, "number", "place")
    return rows.mapInArrow(compare, _DISTANCE).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    Terms are runs of letters A to Z (in lower case) and of characters beyond
    ASCII; those in at least ``least_docs`` documents of a language are compared.
    A term's share p in a source is ``1 + floor(10^9 (n + 5) / (N + 5 V))`` for n
    of N occurrences and V terms. Rows of part ``pair`` give each other source of
    the language and the sum of all differences in share, the farthest source
    first. Rows of part ``term`` give the ``most_terms`` terms whose share most
    exceeds that in the whole language. Ties go by item, ascending in UTF-8.

    Missing texts, languages and sources are read as empty; repeated rows count
    each time; a source without terms is compared by its equal shares. Other
    columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms = _frequent_terms(docs, least_docs)
    transducers = _transducers(terms)
    counts = _recounted(docs, transducers)

    sizes = transducers.groupBy("lang").agg(F.sum("terms").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = sources.fillna(0, ["terms", "total"]).withColumns(
        {"number": F.row_number().over(by_name) - 1, "sources": F.count(F.lit(1)).over(Window.partitionBy("lang"))}
    )
    absent = F.when(F.col("terms") > 0, _share("0", "total", "terms"))
    sources = stored(sources.withColumn("absent", absent), "sources")
    shares = stored(counts.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "terms")), "term-shares")

    names = sources.select("lang", "number", "source")
    pairs = _distances(shares, sources).join(names.withColumnRenamed("number", "a"), ["lang", "a"])
    pairs = pairs.join(names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    farthest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(farthest).alias("rank"))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    common = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n")).join(whole, "lang").join(sizes, "lang")
    common = common.select("lang", "ordinal", _share("lang_n", "lang_total", "terms").alias("lang_share"))
    above = shares.join(common, ["lang", "ordinal"]).withColumn("value", F.col("share") - F.col("lang_share")).where("value > 0")
    strongest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "ordinal")
    above = above.select("lang", "source", "ordinal", "value", F.row_number().over(strongest).alias("rank")).where(F.col("rank") <= most_terms)
    above = above.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionByName(above)
