"""Alerts, versions, estimates, duplicates and outlooks against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F

from inmoframe.operators import comparables, reports as report_operators
from inmoframe.operators.ordering import equal_runs
from inmoframe.plans import history, reports, valuation
from inmoframe.sources.schemas import LISTING_SNAPSHOT
from inmoframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshot").collect()


@pytest.fixture(scope="module")
def sightings(spark, data_dir):
    """Every listing's valid sightings in order."""
    by_listing = defaultdict(list)
    for row in history.valid_sightings(spark, data_dir).collect():
        by_listing[row.p_id].append(row)
    return {p_id: sorted(rows, key=lambda r: (r.fecha_crawl, r.page_id, r.card_pos)) for p_id, rows in by_listing.items()}


def test_listing_versions(spark, data_dir, sightings):
    expected = set()
    for p_id, rows in sightings.items():
        runs = []
        for row in rows:
            state = tuple(row[name] for name in history.CONTENT_COLUMNS)
            if not runs or runs[-1][1] != state:
                runs.append([row.fecha_crawl, state, 0])
            runs[-1][2] += 1
        ends = [start for start, _, _ in runs[1:]] + [None]
        for version, ((start, state, count), end) in enumerate(zip(runs, ends), 1):
            expected.add((p_id, version, start, end, count, *state))
    got = history.listing_versions(spark, data_dir).collect()
    assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_runs_that_span_partitions(spark):
    values = [1, 1, 2, 2, 2, 1, None, None, 3] * 40
    rows = spark.createDataFrame([("a" if at < 300 else "b", at, value) for at, value in enumerate(values)], "k string, at int, v int")
    expected, run = [], 0
    for at, value in enumerate(values):
        if at in (0, 300) or value != values[at - 1]:
            run = 1 if at in (0, 300) else run + 1
            expected.append([at, run, 0])
        expected[-1][2] += 1
    got = equal_runs(rows.repartition(7), "k", ["at"], "v").orderBy("at").collect()
    assert [[r.at, r.run, r.run_rows] for r in got] == expected
    nexts = [b[0] if b[0] != 300 and b[1] > 1 else None for b in expected[1:]] + [None]
    assert [r.next_start for r in got] == nexts


def test_time_on_market(spark, data_dir, sightings):
    newest = max((rows[-1].fecha_crawl for rows in sightings.values()), default=None)
    towns = defaultdict(list)
    for rows in sightings.values():
        gone = rows[-1].fecha_crawl < newest - timedelta(days=30)
        towns[rows[-1].poblacion].append((rows[-1].fecha_crawl - rows[0].fecha_crawl).days if gone else None)
    expected = {}
    for town, lasted in towns.items():
        gone = [days for days in lasted if days is not None]
        expected[town] = (len(lasted), len(gone), median_low(gone) if gone else None)
    assert {row.poblacion: tuple(row)[1:] for row in history.time_on_market_by_town(spark, data_dir).collect()} == expected


def test_town_scenario_outlook(spark, data_dir, snapshot):
    town = {row.p_id: row.poblacion for row in snapshot}
    groups = defaultdict(list)
    for row in valuation.what_if_valuation(spark, data_dir).collect():
        groups[town[row.p_id], row.scenario_id].append(row)
    expected = {}
    for key, rows in groups.items():
        flows = [row.c_flow for row in rows if row.c_flow is not None]
        yields = [row.r_neta for row in rows if row.r_neta is not None]
        paying = sum(flow > 0 for flow in flows)
        expected[key] = (len(flows), paying, paying / len(flows) if flows else None, median_low(yields) if yields else None)
    assert {tuple(row)[:2]: tuple(row)[2:] for row in valuation.town_scenario_outlook(spark, data_dir).collect()} == expected


def test_possible_duplicates(spark, data_dir, snapshot):
    def words(text):
        return set("".join(char if char.isalpha() or char.isdecimal() else " " for char in (text or "").lower()).split())

    groups = defaultdict(list)
    for row in snapshot:
        if (row.metros or 0) > 0 and words(row.descripcion):
            groups[row.poblacion, row.metros].append(row)
    for limit in (0.5, 0.3):
        expected = set()
        for (town, area), rows in groups.items():
            for a, b in combinations(sorted(rows, key=lambda row: row.p_id), 2):
                wa, wb = words(a.descripcion), words(b.descripcion)
                similarity = len(wa & wb) / len(wa | wb)
                if similarity >= limit:
                    expected.add((a.p_id, b.p_id, town, area, a.precio, b.precio, similarity))
        got = reports.possible_duplicate_listings(spark, data_dir, limit).collect()
        assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_fair_prices_are_close_and_ignore_the_own_price(spark, data_root):
    listings = read_table(spark, os.path.join(data_root, "sf0.1"), "listing_snapshot")
    rows = {row.p_id: row for row in listings.collect()}
    estimates = {row.p_id: row for row in comparables.fair_prices(listings).collect()}
    assert estimates.keys() == {p_id for p_id, row in rows.items() if (row.metros or 0) > 0}
    assert all(row.estimated_precio > 0 for row in estimates.values())
    per_area = defaultdict(list)
    for p_id in estimates:
        if (rows[p_id].precio or 0) > 0:
            per_area[rows[p_id].poblacion].append(rows[p_id].precio / rows[p_id].metros)
    typical = {town: median(values) for town, values in per_area.items()}
    priced = [row for row in estimates.values() if (row.precio or 0) > 0]
    error = median(abs(row.estimated_precio / row.precio - 1) for row in priced)
    plain = median(abs(rows[row.p_id].metros * typical[rows[row.p_id].poblacion] / row.precio - 1) for row in priced)
    assert error <= 1.05 * plain

    changed = priced[0].p_id
    dearer = listings.withColumn("precio", F.when(F.col("p_id") == changed, F.col("precio") * 50).otherwise(F.col("precio")))
    again = comparables.fair_prices(dearer).where(F.col("p_id") == changed).first()
    assert again.estimated_precio == pytest.approx(estimates[changed].estimated_precio, rel=1e-6)


def test_fair_prices_of_few_listings(spark):
    columns = "p_id long, precio int, metros int, poblacion string, estatus string"
    rows = [(1, 100_000, 50, "Argelet", ""), (2, None, 80, "Vilanou", ""), (3, 0, 10, "Argelet", ""), (4, 9, None, "Argelet", ""), (5, 9, 0, "Argelet", "")]
    got = {row.p_id: row.estimated_precio for row in comparables.fair_prices(spark.createDataFrame(rows, columns)).collect()}
    assert got.keys() == {1, 2, 3} and got[1] is None
    assert got[2] == pytest.approx(160_000) and got[3] == pytest.approx(20_000)


def test_alert_reasons(spark):
    # Listings made up for the test.
    def rows(*prices):
        base = {"nombre": "Piso", "fecha_crawl": None, "metros": None, "habitaciones": 2, "planta": 1, "poblacion": "Vilanou", "url": "u", "estatus": ""}
        return spark.createDataFrame([{**dict.fromkeys(LISTING_SNAPSHOT.names), **base, "p_id": p_id, "precio": precio} for p_id, precio in prices], LISTING_SNAPSHOT)

    towns = spark.createDataFrame([("vilanou",)], "town_key string")
    before = rows((1, 90_000), (2, 90_000), (3, 90_000), (4, 130_000), (5, None))
    after = rows((1, 80_000), (2, 90_000), (3, 95_000), (4, 110_000), (5, 70_000), (6, 60_000), (7, 130_000))
    got = {row.p_id: (row.reason, row.old_precio) for row in report_operators.search_alerts(before, after, towns).collect()}
    assert got == {1: ("cheaper", 90_000), 4: ("entered", 130_000), 5: ("entered", None), 6: ("entered", None)}
