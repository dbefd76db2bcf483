"""Distinct homes, filled gaps, forecasts, suggested rents and crawl monitoring against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from inmoframe.functions.text import TOWN_SENTINEL
from inmoframe.operators import comparables, forecast, monitoring
from inmoframe.operators.ordering import with_running_totals
from inmoframe.plans import cards, history, reports
from inmoframe.sources.schemas import LISTING_SNAPSHOT
from inmoframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshot").collect()


def in_order(row):
    return row.fecha_crawl, row.page_id, row.card_pos


def homes_from_pairs(snapshot, pairs):
    """Homes by relabelling both ends of each pair until nothing changes."""
    home = {row.p_id: row.p_id for row in snapshot}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if home[a] != home[b]:
                home[a] = home[b] = min(home[a], home[b])
                changed = True
    groups = defaultdict(list)
    for row in snapshot:
        groups[home[row.p_id]].append(row)
    expected = set()
    for home_id, rows in groups.items():
        offers = sorted((row.precio, row.p_id) for row in rows if row.precio is not None) or [(None, None)]
        expected.add((home_id, rows[0].poblacion, rows[0].metros, len(rows), offers[0][0], offers[-1][0], offers[0][1]))
    return expected


@pytest.mark.parametrize("limit", [0.5, 0.3])
def test_distinct_homes(spark, data_dir, snapshot, limit):
    pairs = [(row.p_id_a, row.p_id_b) for row in reports.possible_duplicate_listings(spark, data_dir, limit).collect()]
    got = [tuple(row) for row in reports.distinct_homes(spark, data_dir, limit).collect()]
    assert len(got) == len(set(got)) and set(got) == homes_from_pairs(snapshot, pairs)


def test_homes_linked_through_others(spark):
    # Adverts made up for the test: 1-2-3 form a chain, 4 repeats 2 elsewhere, 5 and 6 say nothing, 7 and 8 have no area.
    texts = {1: "a b c d", 2: "c d e b", 3: "e b f g c", 4: "c d e b", 5: "", 6: "", 7: "a b", 8: "a b", 9: "D C b E"}
    rows = [
        {**dict.fromkeys(LISTING_SNAPSHOT.names), "p_id": p_id, "descripcion": text, "precio": None if p_id == 1 else 100 - p_id,
         "poblacion": "Argelet" if p_id == 4 else "Vilanou", "metros": None if p_id in (7, 8) else 50}
        for p_id, text in texts.items()
    ]
    got = {r.home_id: (r.listings, r.min_precio, r.cheapest_p_id) for r in comparables.distinct_homes(spark.createDataFrame(rows, LISTING_SNAPSHOT)).collect()}
    assert got == {1: (4, 91, 9), 4: (1, 96, 4), 5: (1, 95, 5), 6: (1, 94, 6), 7: (1, 93, 7), 8: (1, 92, 8)}


def test_gap_filled_listings(spark, data_dir, snapshot):
    missing = {"precio": (None,), "metros": (None, 0), "habitaciones": (None,), "poblacion": (TOWN_SENTINEL,)}
    told = defaultdict(dict)
    for row in sorted(history.valid_sightings(spark, data_dir).collect(), key=in_order):
        for fact, blanks in missing.items():
            if row[fact] not in blanks:
                told[row.p_id][fact] = row[fact]
    expected = set()
    for row in snapshot:
        replaced = [fact for fact, blanks in missing.items() if row[fact] in blanks and fact in told[row.p_id]]
        expected.add((row.p_id, *[told[row.p_id][fact] if fact in replaced else row[fact] for fact in missing], len(replaced)))
    got = history.gap_filled_listings(spark, data_dir).collect()
    assert len(got) == len(snapshot) and {tuple(row) for row in got} == expected
    assert any(row.filled for row in got)


def test_extraction_alarms(spark, data_dir):
    read, total = Counter(), Counter()
    for row in cards.clean_listings(spark, data_dir).dropDuplicates(["page_id", "card_pos"]).collect():
        day = row.fecha_crawl.date()
        total[day] += 1
        for field in monitoring.WATCHED_FIELDS:
            read[day, field] += row[field] not in (None, "", TOWN_SENTINEL)
    got = history.extraction_alarms(spark, data_dir, 0.9).collect()
    assert {(row.day, row.field) for row in got} == set(read) and len(got) == len(read)
    for row in got:
        week = [row.day - timedelta(days=back) for back in range(1, 8)]
        cards_before = sum(total[day] for day in week)
        usual = sum(read[day, row.field] for day in week) / cards_before if cards_before else None
        share = read[row.day, row.field] / total[row.day]
        assert (row.cards, row.readable, row.share, row.usual_share) == (total[row.day], read[row.day, row.field], share, usual)
        assert row.alarm == (usual is not None and share < 0.9 * usual)


def test_price_drop_forecast(spark, data_dir):
    priced = history.valid_sightings(spark, data_dir).where("precio IS NOT NULL").select("p_id", "page_id", "card_pos", "fecha_crawl", "precio")
    rows = history.price_drop_forecast(spark, data_dir).collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(tuple(row) for row in priced.collect())
    assert all(0 <= row.drop_probability <= 1 for row in rows)
    by_listing = defaultdict(list)
    for row in sorted(rows, key=in_order):
        by_listing[row.p_id].append(row)
    judged = [(a.drop_probability, b.precio < a.precio) for seen in by_listing.values() for a, b in zip(seen, seen[1:])]
    usual = fmean(outcome for _, outcome in judged)
    assert fmean((p - outcome) ** 2 for p, outcome in judged) <= 0.9 * usual * (1 - usual)

    busiest = max(by_listing.values(), key=len)
    half = busiest[len(busiest) // 2]
    later = (F.col("p_id") == half.p_id) & (F.struct("fecha_crawl", "page_id", "card_pos") > F.struct(F.lit(half.fecha_crawl).cast("timestamp_ntz"), F.lit(half.page_id), F.lit(half.card_pos)))
    again = forecast.price_drop_forecast(priced.where(~later)).where(F.col("p_id") == half.p_id).collect()
    assert len(again) == len(busiest) // 2 + 1
    before = {in_order(row): row.drop_probability for row in busiest}
    assert all(row.drop_probability == pytest.approx(before[in_order(row)], abs=1e-9) for row in again)


def test_forecast_of_a_single_listing(spark):
    row = spark.sql("SELECT 1L AS p_id, 2L AS page_id, 0 AS card_pos, timestamp_ntz'2026-01-01 00:00:00' AS fecha_crawl, 0L AS precio")
    assert forecast.price_drop_forecast(row).first().drop_probability == 0.5
    assert forecast.price_drop_forecast(row.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 5, 60])
def test_running_totals_that_span_partitions(spark, partitions):
    keys = ["a"] * 3 + ["b"] * 250 + ["c"] + ["d"] * 40
    rows = spark.createDataFrame([(key, at, at % 7) for at, key in enumerate(keys)], "k string, at int, v int").repartition(6)
    got = with_running_totals(rows, "k", ["at"], {"total": F.col("v").cast("long")}, partitions).orderBy("at").collect()
    expected = [total for key in "abcd" for total in accumulate(at % 7 for at, other in enumerate(keys) if other == key)]
    assert [row.total for row in got] == expected
