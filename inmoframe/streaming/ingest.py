"""Incremental merges and running counts over landed pages and card feeds.

Each job is a Structured Streaming query over a Parquet folder (or file
pattern) with an explicit schema and a checkpoint, so a restart resumes after
the last committed batch. Batches are handled in ``foreachBatch``:

- the batch's output is written to a version folder named by the batch id
  and published only after the write has committed;
- the snapshot and the first sightings are bucketed tables (``KeyedTable``): a
  batch adds its own rows and rewrites only buckets that have changed a lot;
- a batch always builds on the version published for the batch before it,
  never on "whatever is current", so re-running a finished batch (after a
  crash between publishing and committing the checkpoint) gives the same
  output and leaves the published result unchanged;
- the merge and the first-sighting state are order-independent minima and
  maxima, so late rows and repeats need no watermark and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inmoframe.operators import cleaning, extract, store
from inmoframe.plans.history import FIRST_SIGHTING_COLUMNS, first_sightings
from inmoframe.sources import schemas, tables
from inmoframe.sources.keyed import KeyedTable


def batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A file stream of Parquet data with a declared schema.

    ``path`` is a landing folder or a pattern of files and folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _previous(spark: SparkSession, table_dir: str, version: str, initial: DataFrame | None, schema):
    prev = tables.latest_version_before(spark, table_dir, version)
    if prev is not None:
        return spark.read.schema(schema).parquet(f"{table_dir}/{prev}")
    return initial


# -- merging cards or pages into the snapshot -------------------------------------


def snapshot_table(out_dir: str) -> KeyedTable:
    """The listing snapshot that merges keep under ``out_dir``."""
    return KeyedTable(f"{out_dir}/snapshot", "p_id", schemas.LISTING_SNAPSHOT, store.upsert_listings)


def _merge_batch_handler(base_snapshot: DataFrame, out_dir: str, from_pages: bool, max_floor: int):
    snapshot = snapshot_table(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        cards = tables.spread_input(batch)
        if from_pages:
            cards = extract.dedupe_cards(extract.extract_cards(cards))
        staged = cleaning.validate_listings(
            cleaning.exclude_walkups(cleaning.clean_listings(cards), max_floor)
        ).persist()
        try:
            tables.write_version(
                staged.filter(F.col("reject_reason").isNotNull()),
                f"{out_dir}/rejects",
                version,
            )
            valid = cleaning.to_snapshot_rows(staged.filter(F.col("reject_reason").isNull()))
            snapshot.update(store.latest_rows(valid), version, initial=base_snapshot)
        finally:
            staged.unpersist()

    return handle


def merge_stream(
    stream: DataFrame,
    base_snapshot: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    from_pages: bool,
    max_floor: int = 3,
) -> DataFrame:
    """Merge a stream of cards (or landed pages) into the snapshot, batch by batch.

    Returns the published snapshot after all available input was processed.
    """
    spark = stream.sparkSession
    _run(stream, _merge_batch_handler(base_snapshot, out_dir, from_pages, max_floor), checkpoint_dir)
    current = snapshot_table(out_dir).read(spark)
    return current if current is not None else base_snapshot


# -- running counts of newly seen listings ------------------------------------------

_FIRST_SEEN = (
    StructType()
    .add("p_id", "long")
    .add("first_key", StructType().add("fecha_crawl", "timestamp_ntz").add("page_id", "long").add("card_pos", "integer"))
    .add("day", "date")
    .add("poblacion", "string")
)
_COUNTS_SCHEMA = "day date, poblacion string, n long"


def _earliest(known: DataFrame, more: DataFrame) -> DataFrame:
    """The first sighting of each listing in two tables of first sightings."""
    rows = known.unionByName(more).groupBy("p_id").agg(F.min_by(F.struct("first_key", "day", "poblacion"), "first_key").alias("_s"))
    return rows.select("p_id", "_s.first_key", "_s.day", "_s.poblacion")


def first_seen_table(out_dir: str) -> KeyedTable:
    """Each listing's first sighting, kept under ``out_dir``."""
    return KeyedTable(f"{out_dir}/first_seen", "p_id", _FIRST_SEEN, _earliest)


def _new_listings_handler(out_dir: str):
    first_seen = first_seen_table(out_dir)
    counts_dir = f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_version(batch_id)
        sightings = cleaning.valid_sightings(
            extract.dedupe_cards(tables.spread_input(batch)), FIRST_SIGHTING_COLUMNS
        )
        incoming = first_sightings(sightings)
        counts = _previous(spark, counts_dir, version, spark.createDataFrame([], _COUNTS_SCHEMA), _COUNTS_SCHEMA)
        # Only the batch's own listings are looked up among the stored ones.
        state = first_seen.stored_rows(spark, first_seen.manifest(spark, before=version))
        known = incoming.select("p_id").join(state, "p_id").groupBy("p_id").agg(F.min(F.struct("first_key", "day", "poblacion")).alias("s"))
        # Listings whose first sighting moves (new, or an earlier card arrived late).
        moved = incoming.alias("i").join(known, "p_id", "left").where("s is null or i.first_key < s.first_key").persist()
        try:
            plus = moved.select("i.day", "i.poblacion", F.lit(1).alias("d"))
            minus = moved.where("s is not null").select("s.day", "s.poblacion", F.lit(-1).alias("d"))
            new_counts = (
                counts.select("day", "poblacion", F.col("n").alias("d"))
                .unionByName(plus)
                .unionByName(minus)
                .groupBy("day", "poblacion")
                .agg(F.sum("d").cast("long").alias("n"))
                .filter(F.col("n") > 0)
            )
            # The counts go first: once the first sightings are published, a replay would find nothing new.
            tables.write_version(new_counts, counts_dir, version)
            first_seen.update(moved.select("p_id", "i.first_key", "i.day", "i.poblacion"), version)
        finally:
            moved.unpersist()

    return handle


def new_listings_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep per-listing first sightings as state and publish day/town counts per batch."""
    spark = stream.sparkSession
    _run(stream, _new_listings_handler(out_dir), checkpoint_dir)
    counts = tables.read_current(spark, f"{out_dir}/counts", _COUNTS_SCHEMA)
    return counts if counts is not None else spark.createDataFrame([], _COUNTS_SCHEMA)


# -- running outcome counts ---------------------------------------------------------

_OUTCOME_SCHEMA = "outcome string, n long, share double"


def reject_counts_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, max_floor: int = 3) -> DataFrame:
    """Running counts of card outcomes as a streaming aggregation (state in the checkpoint).

    Every arriving row counts, repeats included; the complete result table is
    published per batch with each outcome's share.
    """
    spark = stream.sparkSession
    counts = (
        cleaning.clean_listings(stream)
        .select(cleaning.outcome(max_floor).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table_dir = f"{out_dir}/outcomes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        total = batch.select(F.sum("n")).scalar()
        out = batch.select("outcome", "n", (F.col("n") / total).alias("share"))
        tables.write_version(out, table_dir, batch_version(batch_id))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = tables.read_current(spark, table_dir, _OUTCOME_SCHEMA)
    return current if current is not None else spark.createDataFrame([], _OUTCOME_SCHEMA)
