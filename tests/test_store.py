"""Merge properties: latest row wins, NULLs overwrite, order and batches do not matter."""

from __future__ import annotations

import datetime as dt
import random

from inmoframe.operators import cleaning, store
from inmoframe.plans import cards
from inmoframe.sources import tables
from inmoframe.sources.schemas import LISTING_SNAPSHOT

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def row(p_id, minutes, page_id, card_pos, precio=100000, nombre="Piso"):
    return (p_id, nombre, T0 + dt.timedelta(minutes=minutes), precio, 70, 3, 2, 1, "Mataró",
            f"https://www.portal-pisos.example/inmueble/{p_id}/", "desc", "", page_id, card_pos)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_SNAPSHOT)


def as_dict(df):
    return {r.p_id: tuple(r) for r in df.collect()}


def test_latest_row_wins_and_null_overwrites(spark):
    current = frame(spark, [row(1, 0, 10, 0, 90000), row(2, 0, 10, 1, 80000)])
    incoming = frame(spark, [row(1, 5, 20, 3, None), row(1, 1, 30, 0, 70000), row(3, 2, 20, 4, 60000)])
    merged = as_dict(store.upsert_listings(current, incoming))
    assert merged[1][3] is None  # the newest sighting has no price: the stored price becomes NULL
    assert merged[2] == row(2, 0, 10, 1, 80000)  # not sighted again: stays
    assert merged[3][3] == 60000  # inserted
    assert len(merged) == 3


def test_order_batches_and_repeats_do_not_matter(spark):
    rnd = random.Random(7)
    rows = [row(rnd.randint(1, 20), rnd.randint(0, 50), rnd.randint(1, 9), rnd.randint(0, 5), rnd.randint(1, 9) * 1000) for _ in range(300)]
    # Distinct (page_id, card_pos) keys carry one row each, as in the feed.
    by_key = {}
    for r in rows:
        by_key.setdefault((r[12], r[13]), r)
    rows = list(by_key.values())
    current = frame(spark, [row(p, -10, 1, p) for p in range(1, 25, 2)])
    once = as_dict(store.upsert_listings(current, frame(spark, rows)))
    shuffled = rows + rows[:40]  # repeated deliveries
    rnd.shuffle(shuffled)
    step = current
    for i in range(0, len(shuffled), 70):  # any batch split
        step = store.upsert_listings(step, frame(spark, shuffled[i : i + 70])).checkpoint()
    assert as_dict(step) == once
    again = as_dict(store.upsert_listings(frame(spark, list(once.values())), frame(spark, rows)))
    assert again == once  # merging the same feed twice changes nothing


def test_change_log(spark):
    current = frame(spark, [row(1, 0, 10, 0), row(2, 0, 10, 1), row(4, 9, 10, 2)])
    incoming = frame(spark, [row(1, 5, 20, 3, 1), row(2, 0, 10, 1), row(2, 0, 10, 1), row(3, 1, 20, 0), row(4, 1, 20, 1)])
    log = {r.p_id: (r.change, r.sightings) for r in store.merge_change_log(current, incoming).collect()}
    assert log == {1: ("updated", 1), 2: ("unchanged", 2), 3: ("inserted", 1), 4: ("unchanged", 1)}


def test_excluded_or_rejected_cards_change_nothing(spark):
    cards = spark.createDataFrame(
        [
            # Made-up cards: a walk-up (5th floor, no lift), an over-long title, a card without a link.
            (1, 0, T0, "https://www.portal-pisos.example/inmueble/100000001/", "Piso en Mataró", "1.000", ["Planta 5ª"], "x"),
            (1, 1, T0, "https://www.portal-pisos.example/inmueble/100000002/", "P" * 300 + " en Mataró", "1.000", ["Planta 1ª"], "x"),
            (1, 2, T0, None, "Piso en Mataró", "1.000", [], "x"),
            (1, 3, T0, "https://www.portal-pisos.example/inmueble/100000003/", "Piso en Mataró", "99.999.999.999", [], "x"),
        ],
        "page_id long, card_pos int, fetched_at timestamp_ntz, url string, title string, price_text string, details array<string>, description string",
    )
    current = frame(spark, [row(100000001, -60, 0, 0), row(100000002, -60, 0, 1)])
    merged = as_dict(store.upsert_listings(current, cleaning.storable_listings(cards)))
    assert merged == as_dict(current)
    outcomes = sorted(r[0] for r in cleaning.clean_listings(cards).select(cleaning.outcome()).collect())
    assert outcomes == ["bad_id", "excluded_walkup", "int_range", "too_long"]


def test_merge_does_not_aggregate_stored_rows(spark, sf001):
    current = tables.read_table(spark, sf001, "listing_snapshot")
    merged = store.upsert_listings(current, current.where("p_id % 2 = 0"))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    joins = plan.count("Join")
    assert joins == 2 and plan.count("Aggregate") <= 2  # the feed, for updates and for new ids


def test_validated_rows_are_written_apart(spark, sf001, tmp_path):
    cleaned = cleaning.clean_listings(tables.read_table(spark, sf001, "card_sightings"))
    both = cards.validated_outputs(cleaned, str(tmp_path))
    expected = cleaning.validate_listings(cleaning.exclude_walkups(cleaned))
    assert sorted(map(repr, both.collect())) == sorted(map(repr, expected.collect()))
    valid, rejects = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("valid", "rejects"))
    assert valid.where("reject_reason is not null").isEmpty() and rejects.where("reject_reason is null").isEmpty()
    assert valid.count() + rejects.count() == expected.count()
