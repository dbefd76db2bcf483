"""Streaming jobs over the stored tables.

Each job streams one table of ``data_dir``, a file or a folder of files (a landing folder holding
more files works the same way, one or more files per batch), keeps its
checkpoint and versioned outputs in a fresh run folder under the shared work
folder, and returns the result published after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inmoframe.session import run_folder
from inmoframe.sources import schemas
from inmoframe.sources.tables import read_table
from inmoframe.streaming import ingest


def _stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    # As a pattern, the path matches a table stored as one file as well as a folder of part files.
    path = f"{data_dir.rstrip('/')}/{{{table}}}.parquet"
    return ingest.read_stream(spark, path, schemas.TABLE_SCHEMAS[table], files_per_batch=files_per_batch)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages, batch by batch, merged into the stored snapshot."""
    run_dir = run_folder(spark, "incremental_ingest")
    return ingest.merge_stream(
        _stream(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "listing_snapshot"),
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        from_pages=True,
    )


def card_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card feed, batch by batch, merged into the stored snapshot."""
    run_dir = run_folder(spark, "card_stream_upsert")
    return ingest.merge_stream(
        _stream(spark, data_dir, "card_sightings"),
        read_table(spark, data_dir, "listing_snapshot"),
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        from_pages=False,
    )


def new_listings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = run_folder(spark, "new_listings_stream")
    return ingest.new_listings_stream(
        _stream(spark, data_dir, "card_sightings"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = run_folder(spark, "stream_reject_counts")
    return ingest.reject_counts_stream(
        _stream(spark, data_dir, "card_sightings"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )
