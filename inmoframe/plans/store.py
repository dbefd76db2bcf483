"""Store jobs: merge cards or pages into the listing snapshot.

A merge run writes three things under its own run folder:

- ``staged``: the cleaned, validated rows of this run (written once, so the
  valid rows and the rejects are not computed twice);
- ``rejects``: quarantined rows with their ``reject_reason``;
- ``snapshot``: the new snapshot, published only once its write committed.

The input snapshot is never written to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.operators import cleaning, extract, store
from inmoframe.session import run_folder
from inmoframe.sources import schemas, tables
from inmoframe.sources.tables import read_table


@dataclass
class MergeOutputs:
    snapshot: DataFrame
    rejects: DataFrame
    snapshot_path: str
    rejects_path: str


def stage_cards(cards: DataFrame, run_dir: str, max_floor: int = 3) -> DataFrame:
    """Clean, drop walk-ups and validate cards, write them once and read them back."""
    staged = cleaning.validate_listings(
        cleaning.exclude_walkups(cleaning.clean_listings(cards), max_floor)
    )
    path = f"{run_dir}/staged"
    staged.write.mode("errorifexists").parquet(path)
    return cards.sparkSession.read.parquet(path)


def merge_cards(
    current: DataFrame, cards: DataFrame, run_dir: str, version: str = "v0", max_floor: int = 3
) -> MergeOutputs:
    """Merge raw cards into ``current``; write rejects and the new snapshot."""
    spark = cards.sparkSession
    staged = stage_cards(cards, run_dir, max_floor)
    rejects = staged.filter(F.col("reject_reason").isNotNull())
    rejects_path = f"{run_dir}/rejects"
    rejects.write.mode("errorifexists").parquet(rejects_path)
    valid = cleaning.to_snapshot_rows(staged.filter(F.col("reject_reason").isNull()))
    merged = store.upsert_listings(current, valid)
    snap_dir = f"{run_dir}/snapshot"
    path = tables.write_version(merged, snap_dir, version)
    snapshot = tables.read_current(spark, snap_dir, schemas.LISTING_SNAPSHOT)
    return MergeOutputs(snapshot, spark.read.parquet(rejects_path), path, rejects_path)


def upsert_listings(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    """The snapshot after merging the whole card sightings feed."""
    current = read_table(spark, data_dir, "listing_snapshot")
    cards = read_table(spark, data_dir, "card_sightings", spread=True)
    out = merge_cards(current, cards, run_folder(spark, "upsert_listings"), max_floor=max_floor)
    return out.snapshot


def merge_change_log(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    """Per listing of the merged snapshot: inserted, updated or unchanged."""
    current = read_table(spark, data_dir, "listing_snapshot")
    cards = read_table(spark, data_dir, "card_sightings", spread=True)
    staged = stage_cards(cards, run_folder(spark, "merge_change_log"), max_floor)
    incoming = cleaning.to_snapshot_rows(staged.filter(F.col("reject_reason").isNull()))
    return store.merge_change_log(current, incoming)


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot with its declared types."""
    return tables.scan_listings(spark, tables.table_path(data_dir, "listing_snapshot"))


def daily_crawl_ingest(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    """Extract every stored result page, clean and merge its cards into the snapshot.

    Raw cards are written to the run folder first (the extraction is the one
    Python step, so it runs once), then staged, quarantined and merged.
    """
    run_dir = run_folder(spark, "daily_crawl_ingest")
    pages = read_table(spark, data_dir, "listing_pages", spread=True)
    current = read_table(spark, data_dir, "listing_snapshot")
    raw_path = f"{run_dir}/raw_cards"
    extract.dedupe_cards(extract.extract_cards(pages)).write.mode("errorifexists").parquet(raw_path)
    cards = spark.read.schema(schemas.RAW_CARDS).parquet(raw_path)
    return merge_cards(current, cards, run_dir, max_floor=max_floor).snapshot
