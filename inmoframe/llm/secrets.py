"""Search for credentials in every version of every document, each distinct text once.

A ledger keeps, per rule set, the spans found in each distinct text under the
text's SHA-256 address. A run computes the addresses of all documents, scans
only the texts the ledger does not have yet for these rules, adds them, and
joins the spans back to every document that holds the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, free_name, record_batch, text_column
from inmoframe.llm.storage import nullable, stored
from inmoframe.session import run_folder
from inmoframe.sources.tables import path_exists

# Kind of secret -> (pattern, group whose length counts, least length). Order is the order of
# kinds that start at the same place.
RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    # Starts only where a run of its letters does, and never looks at a run twice: linear in any text.
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 0),
}

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
_FOUND = T.StructType().add("address", "string").add("spans", SPANS)


def rules_version(rules: dict[str, tuple[str, int, int]]) -> str:
    """A short name for a rule set that changes with any of its rules."""
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def find_spans(text: str, rules: dict[str, tuple[re.Pattern, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret: leftmost matches per kind, too short ones dropped."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(rules.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), place, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_secrets(
    docs: DataFrame, ledger: str | None = None, rules: dict[str, tuple[str, int, int]] = RULES
) -> DataFrame:
    """Each row's ``doc_id`` with ``spans``, the secrets in its text (an array, empty if none).

    ``ledger`` is the shared folder that remembers scanned texts from run to
    run; without one every distinct text is scanned. One run may write to a
    ledger at a time. A null text counts as empty. Repeated rows and null ids
    each keep their row; other columns are ignored.
    """
    addresses, known = _scanned(docs, ledger, rules)
    return addresses.join(known, "address", "left").select("doc_id", "spans")


def _scanned(docs: DataFrame, ledger: str | None, rules: dict[str, tuple[str, int, int]]) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id`` and text ``address``, and the ledger once it has all these texts."""
    spark = docs.sparkSession
    folder = f"{ledger or run_folder(spark, 'secret-ledger')}/rules-{rules_version(rules)}"
    versions = docs.select("doc_id", text_column(docs).alias("text"), _address(docs).alias("address"))
    addresses = stored(versions.select("doc_id", "address"), "secret-addresses")

    unseen = addresses.groupBy("address").agg(F.min("doc_id").alias("holder"))
    if path_exists(spark, folder):
        unseen = unseen.join(_read_ledger(spark, folder), "address", "left_anti")
    texts = versions.join(
        unseen.withColumnRenamed("address", "unseen"),
        (F.col("address") == F.col("unseen")) & F.col("doc_id").eqNullSafe(F.col("holder")),
    )
    result = arrow_schema(_FOUND)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {kind: (re.compile(pattern), *rest) for kind, (pattern, *rest) in rules.items()}
        for batch in batches:
            columns = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            yield record_batch(
                [
                    (address, [dict(zip(("kind", "start", "end"), span)) for span in find_spans(text, compiled)])
                    for address, text in zip(*columns)
                ],
                result,
            )

    # A repeated row brings its text twice; the ledger keeps one entry for each address.
    found = texts.select("address", "text").mapInArrow(scan, _FOUND).groupBy("address").agg(F.first("spans").alias("spans"))
    found.write.mode("append").parquet(folder)
    return addresses, _read_ledger(spark, folder)


def _address(docs: DataFrame) -> F.Column:
    return F.sha2(text_column(docs), 256)


def _read_ledger(spark, folder: str) -> DataFrame:
    return spark.read.schema(nullable(_FOUND)).parquet(folder)


def describe_spans(spans: F.Column) -> F.Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind))


def secret_scan(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, all spans."""
    base = ["assign", "access", "hex"]
    found = scan_secrets(docs, ledger)
    counts = [_count(kind).cast("long").alias(f"n_{kind}") for kind in base]
    of_base = F.filter("spans", lambda span: span["kind"].isin(base))
    return found.select(
        "doc_id", *counts, F.sha2(describe_spans(of_base), 256).alias("base_sha256"), describe_spans(F.col("spans")).alias("spans")
    )


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each span, or group of overlapping ones, replaced by the kind of the first."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """The documents with every secret replaced by ``[kind]``; texts without secrets stay as they are.

    Overlapping spans are replaced together under the kind of the first. Keeps
    the columns of ``docs``; ``n_chars``, if there, follows the new text. Spans
    belong to texts, so ids may be null or shared.
    """
    addresses, known = _scanned(docs, ledger, RULES)
    held, spans = free_name(docs, "held"), free_name(docs, "spans")
    found = known.where(F.size("spans") > 0).join(addresses, "address", "left_semi")
    marked = docs.join(found.select(F.col("address").alias(held), F.col("spans").alias(spans)), _address(docs) == F.col(held), "left")
    place, result = docs.columns.index("text"), arrow_schema(docs.schema)
    chars = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, rows = batch.columns[:-1], batch.column(len(batch.columns) - 1).to_pylist()
            if any(rows):
                texts = [redacted(text, found) if found else text for text, found in zip(columns[place].to_pylist(), rows)]
                columns[place] = pa.array(texts, result.field(place).type)
                if chars is not None:
                    counts = [len(text) if found else count for text, found, count in zip(texts, rows, columns[chars].to_pylist())]
                    columns[chars] = pa.array(counts, result.field(chars).type)
            yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return marked.select(*docs.columns, spans).mapInArrow(replace, docs.schema)
