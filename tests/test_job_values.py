"""Whole jobs against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

from inmoframe.operators import cleaning, extract
from inmoframe.plans import reports, store, valuation
from inmoframe.sources.tables import read_table


def test_top_yield_listings(spark, sf001):
    found = {row.p_id for row in reports.search_listings(spark, sf001).collect()}
    metrics = {row.p_id: row for row in valuation.investment_metrics(spark, sf001).collect() if row.p_id in found}
    best = sorted((row for row in metrics.values() if row.r_neta is not None), key=lambda row: (-row.r_neta, row.p_id))[:20]
    got = reports.top_yield_listings(spark, sf001).orderBy("rank").collect()
    assert [(row.rank, row.p_id, row.r_neta, row.alquiler) for row in got] == [
        (rank, row.p_id, row.r_neta, row.alquiler) for rank, row in enumerate(best, 1)
    ]


def test_price_quantiles_are_close_in_rank(spark, sf001):
    prices = defaultdict(list)
    for row in read_table(spark, sf001, "listing_snapshot").collect():
        if row.precio is not None and (row.metros or 0) > 0:
            prices[row.poblacion].append(row.precio / row.metros)
    got = {row.poblacion: row for row in reports.approx_price_m2_quantiles_by_town(spark, sf001).collect()}
    assert {town: row.n for town, row in got.items()} == {town: len(values) for town, values in prices.items()}
    for town, values in prices.items():
        for share, value in zip((0.25, 0.5, 0.75), got[town][2:]):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 1 <= share * len(values) <= upto + 1


def test_daily_crawl_ingest_is_a_dictionary_merge(spark, sf001):
    def key(row):
        return row.fecha_crawl, row.page_id, row.card_pos

    expected = {row.p_id: row for row in read_table(spark, sf001, "listing_snapshot").collect()}
    pages = read_table(spark, sf001, "listing_pages")
    for row in cleaning.storable_listings(extract.extract_cards(pages)).collect():
        if row.p_id not in expected or key(row) >= key(expected[row.p_id]):
            expected[row.p_id] = row
    got = store.daily_crawl_ingest(spark, sf001).collect()
    assert len(got) == len(expected) and {tuple(row) for row in got} == {tuple(row) for row in expected.values()}


def test_scenario_export_has_every_input_of_every_listing(spark, sf001):
    scenario = next(row for row in read_table(spark, sf001, "scenarios").collect() if row.scenario_id == 1)
    listings = {row.p_id: row for row in read_table(spark, sf001, "listing_snapshot").collect()}
    cells = defaultdict(dict)
    for row in valuation.scenario_export(spark, sf001).collect():
        cells[row.p_id][row.cell] = row.value
    assert cells.keys() == listings.keys() and all(len(values) == 18 for values in cells.values())
    for p_id, values in cells.items():
        listing = listings[p_id]
        assert (values["D5"], values["D6"], values["E24"]) == (listing.nombre, listing.url, "0")
        assert values["D10"] == (None if listing.precio is None else str(listing.precio))
        assert (values["D12"], values["E20"], values["H11"]) == tuple(str(int(v)) for v in (scenario.reforma, scenario.ibi, scenario.plazo))
        assert float(values["H8"]) == scenario.financiado / 100 and float(values["H12"]) == scenario.intereses_anuales / 100


def test_valuation_by_url_reads_the_latest_page(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    listing = {row.url: row.p_id for row in valuation.valid_listing_urls(spark, data_dir).collect()}
    submitted = {row.submission_id: listing[row.url] for row in read_table(spark, data_dir, "url_submissions").collect() if row.url in listing}
    pages = read_table(spark, data_dir, "listing_pages").where("url like '%/inmueble/%'")
    latest = {}
    for row in sorted(extract.extract_detail(pages).collect(), key=lambda row: (row.fetched_at, row.page_id)):
        latest[row.url] = row
    expected = {}
    for submission_id, p_id in submitted.items():
        page = latest.get(f"https://{valuation.PORTAL_HOST}/inmueble/{p_id}/")
        if page and page.nombre is not None:
            tax = None if page.precio is None else int(page.precio * 0.1)
            expected[submission_id] = (p_id, page.page_id, page.nombre, page.precio, page.metros, page.town_key, tax)
    got = valuation.valuation_by_url(spark, data_dir).collect()
    assert expected and {row.submission_id: tuple(row)[1:8] for row in got} == expected
