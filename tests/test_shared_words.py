"""Descriptions compared in pieces and blocks, and how many rows that moves."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from inmoframe.functions import shared_words
from inmoframe.operators import comparables
from inmoframe.sources.schemas import LISTING_SNAPSHOT


def listings(spark, texts):
    """Listings of one town and area, made up for the test."""
    base = dict.fromkeys(LISTING_SNAPSHOT.names) | {"nombre": "Piso", "poblacion": "Vilanou", "metros": 70, "planta": 1, "url": "u", "estatus": ""}
    return spark.createDataFrame([{**base, "p_id": p_id, "precio": 1000 + p_id, "descripcion": text} for p_id, text in enumerate(texts)], LISTING_SNAPSHOT)


def shuffled_rows(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(at)) for at in range(plan.children().size()))


def test_texts_travel_but_not_their_pairs(spark):
    # Most pairs share some words, few of them enough.
    chosen = random.Random(5)
    texts = [" ".join(chosen.sample([f"palabra{at}" for at in range(40)], 10)) for _ in range(300)]
    found = comparables.similar_listings(listings(spark, texts))
    assert len(found.collect()) < len(texts)
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 3 * len(texts)


@pytest.mark.parametrize("group, block", [(20_000, 1000), (7, 3)])
def test_pieces_and_blocks_lose_no_pair(spark, monkeypatch, group, block):
    monkeypatch.setattr(comparables, "GROUP_TEXTS", group)
    monkeypatch.setattr(shared_words, "BLOCK_TEXTS", block)
    monkeypatch.setattr(shared_words, "BLOCK_WORDS", block)
    # A chain of texts, each like the next one, then copies and a text like no other.
    texts = [" ".join(f"w{at}" for at in range(row, row + 6)) for row in range(25)] + ["a b c"] * 4 + ["solo"]
    words = [set(text.split()) for text in texts]
    expected = {(a, b, len(words[a] & words[b]) / len(words[a] | words[b])) for a, b in combinations(range(len(texts)), 2)}
    rows = listings(spark, texts)
    got = comparables.similar_listings(rows).collect()
    assert sorted((row.p_id_a, row.p_id_b, row.similarity) for row in got) == sorted(pair for pair in expected if pair[2] >= 0.5)
    assert all((row.precio_a, row.precio_b) == (1000 + row.p_id_a, 1000 + row.p_id_b) for row in got)
    homes = {row.home_id: (row.listings, row.cheapest_p_id) for row in comparables.distinct_homes(rows).collect()}
    assert homes == {0: (25, 0), 25: (4, 25), 29: (1, 29)}
