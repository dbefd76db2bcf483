"""Physical-plan checks: Python only in extraction, broadcasts only for small sides,
filters and column pruning reaching the scan."""

from __future__ import annotations

import os

import pytest

from inmoframe.plans import cards, history, reports, valuation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [cards.clean_listings, cards.reject_summary, valuation.investment_metrics, valuation.what_if_valuation,
     reports.town_market_summary, reports.price_m2_dashboard, history.listing_sighting_history],
)
def test_no_python_outside_extraction(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in text


def test_extraction_runs_python_only_on_candidate_pages(spark, data_dir):
    from inmoframe.operators import extract
    from inmoframe.sources.tables import read_table

    text = plan(extract.extract_cards(read_table(spark, data_dir, "listing_pages")))
    assert "MapInArrow" in text and "Contains(html" in text.replace(" ", "").replace("contains(", "Contains(")


def test_rates_are_broadcast(spark, data_dir):
    text = plan(valuation.investment_metrics(spark, data_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.price_by_town(spark, data_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<precio:int,poblacion:string>" in text or "struct<poblacion:string,precio:int>" in text
