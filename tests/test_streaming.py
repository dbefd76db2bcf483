"""Streaming jobs equal their batch counterparts across batch splits, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from inmoframe.operators import cleaning, extract, store
from inmoframe.plans import cards as card_jobs
from inmoframe.plans import history, streams
from inmoframe.plans import store as store_jobs
from inmoframe.plans.cards import summarize_outcomes
from inmoframe.plans.history import first_sightings
from inmoframe.sources import schemas, tables
from inmoframe.streaming import ingest


def land_in_files(df, folder, n_files, order_col):
    """Write ``df`` as ``n_files`` Parquet files ordered by ``order_col`` (landing order).

    Returns the file paths; a test links them into its landing folder one by one.
    """
    ranked = df.withColumn("_f", F.ntile(n_files).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, n_files + 1):
        out = os.path.join(folder, f"part{i:03d}")
        ranked.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    return files


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_card_stream_equals_batch_merge_with_restart(spark, small, tmp_path):
    cards = tables.read_table(spark, small, "card_sightings")
    base = tables.read_table(spark, small, "listing_snapshot")
    staging = tmp_path / "staging"
    parts = land_in_files(cards, str(staging), 4, "page_id")
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def link(i):
        os.symlink(parts[i], landing / f"b{i}.parquet")

    link(0)
    link(1)
    stream = ingest.read_stream(spark, str(landing), schemas.CARD_SIGHTINGS, files_per_batch=1)
    ingest.merge_stream(stream, base, out, ckpt, from_pages=False)
    # Stopped after two batches; more files land, and the job restarts from its checkpoint.
    link(2)
    link(3)
    stream = ingest.read_stream(spark, str(landing), schemas.CARD_SIGHTINGS, files_per_batch=1)
    result = ingest.merge_stream(stream, base, out, ckpt, from_pages=False)
    expected = store.upsert_listings(base, cleaning.storable_listings(cards))
    assert as_set(result) == as_set(expected)
    versions = tables.published_versions(spark, f"{out}/snapshot")
    assert len(versions) == 4


def test_replayed_batch_leaves_output_unchanged(spark, small, tmp_path):
    cards = tables.read_table(spark, small, "card_sightings")
    base = tables.read_table(spark, small, "listing_snapshot")
    out = str(tmp_path / "out")
    handle = ingest._merge_batch_handler(base, out, from_pages=False, max_floor=3)
    first, second = cards.filter(F.col("page_id") % 2 == 0), cards.filter(F.col("page_id") % 2 == 1)
    handle(first, 0)
    handle(second, 1)
    snapshot = ingest.snapshot_table(out)
    published = as_set(snapshot.read(spark))
    assert published == as_set(store.upsert_listings(base, cleaning.storable_listings(cards)))
    handle(second, 1)  # a finished batch run again
    assert as_set(snapshot.read(spark)) == published
    handle(first, 0)  # even an older batch replayed builds on its own predecessor
    assert as_set(snapshot.read(spark)) == published
    assert tables.current_version(spark, f"{out}/snapshot") == "batch-000000000001"


def test_replayed_batch_leaves_new_listing_counts_unchanged(spark, small, tmp_path):
    cards = tables.read_table(spark, small, "card_sightings")
    handle = ingest._new_listings_handler(str(tmp_path))
    parts = [cards.filter(F.col("page_id") % 2 == part) for part in (0, 1)]
    handle(parts[0], 0)
    handle(parts[1], 1)
    counts = as_set(tables.read_current(spark, f"{tmp_path}/counts"))
    handle(parts[0], 0)
    assert as_set(tables.read_current(spark, f"{tmp_path}/counts")) == counts


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streams.card_stream_upsert, store_jobs.upsert_listings),
        (streams.incremental_ingest, store_jobs.daily_crawl_ingest),
        (streams.new_listings_stream, history.new_listings_by_day),
        (streams.stream_reject_counts, card_jobs.reject_summary),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, small, tmp_path, stream, batch):
    for name in ("card_sightings", "listing_pages", "listing_snapshot"):
        tables.read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert as_set(stream(spark, str(tmp_path))) == as_set(batch(spark, small))


def test_new_listings_stream_with_late_cards(spark, small, tmp_path):
    cards = tables.read_table(spark, small, "card_sightings")
    # Land newest pages first so earlier sightings arrive late.
    parts = land_in_files(cards.withColumn("_neg", -F.col("page_id")), str(tmp_path / "staging"), 3, "_neg")
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(parts):
        os.symlink(p, landing / f"b{i}.parquet")
    schema = StructType([*schemas.CARD_SIGHTINGS.fields, StructField("_neg", LongType())])
    stream = ingest.read_stream(spark, str(landing), schema, files_per_batch=1).drop("_neg")
    got = ingest.new_listings_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    batch = first_sightings(cleaning.valid_sightings(extract.dedupe_cards(cards)))
    expected = batch.groupBy("day", "poblacion").agg(F.count(F.lit(1)).alias("n"))
    assert as_set(got) == as_set(expected)


def test_reject_counts_stream(spark, small, tmp_path):
    cards = tables.read_table(spark, small, "card_sightings")
    parts = land_in_files(cards, str(tmp_path / "staging"), 3, "page_id")
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(parts):
        os.symlink(p, landing / f"b{i}.parquet")
    stream = ingest.read_stream(spark, str(landing), schemas.CARD_SIGHTINGS, files_per_batch=1)
    got = ingest.reject_counts_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    expected = summarize_outcomes(cleaning.clean_listings(cards).select(cleaning.outcome().alias("outcome")))
    assert {(r.outcome, r.n) for r in got.collect()} == {(r.outcome, r.n) for r in expected.collect()}


def test_page_stream_equals_batch_ingest(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    pages = tables.read_table(spark, data_dir, "listing_pages")
    base = tables.read_table(spark, data_dir, "listing_snapshot")
    parts = land_in_files(pages, str(tmp_path / "staging"), 3, "landed_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(parts + parts[1:2]):  # the middle file is delivered twice
        os.symlink(p, landing / f"b{i}.parquet")
    stream = ingest.read_stream(spark, str(landing), schemas.LISTING_PAGES, files_per_batch=1)
    got = ingest.merge_stream(stream, base, str(tmp_path / "out"), str(tmp_path / "ckpt"), from_pages=True)
    cards = extract.dedupe_cards(extract.extract_cards(pages))
    expected = store.upsert_listings(base, cleaning.storable_listings(cards))
    assert as_set(got) == as_set(expected)
