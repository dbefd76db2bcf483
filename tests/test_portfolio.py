"""The chosen homes against the exact best choice."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from inmoframe.operators.portfolio import best_portfolio, choose
from inmoframe.plans import valuation
from inmoframe.sources.tables import read_table


def best_gain(offers, budget):
    """The exact optimum: for every sum of money, the most that homes of that cost bring."""
    gains = np.zeros(budget + 1)
    for cost, gain in offers:
        if cost <= budget:
            gains[cost:] = np.maximum(gains[cost:], gains[: budget + 1 - cost] + gain)
    return gains[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("budget", [5_000, 31_000, 150_000, 900_000])
def test_portfolio_of_stored_homes(spark, data_root, folder, budget):
    data_dir = os.path.join(data_root, folder)
    stored = {row.p_id: row for row in read_table(spark, data_dir, "listing_snapshot").collect()}
    metrics = {row.p_id: row for row in valuation.investment_metrics(spark, data_dir).collect()}
    open_offers = {
        p_id: (row.a_aportar, row.c_flow) for p_id, row in metrics.items()
        if stored[p_id].estatus == "" and (stored[p_id].precio or 0) > 0 and (row.c_flow or 0) > 0
    }
    got = valuation.investment_portfolio(spark, data_dir, budget).collect()
    assert len({row.p_id for row in got}) == len(got)
    assert all((row.a_aportar, row.c_flow) == open_offers[row.p_id] and row.precio == stored[row.p_id].precio for row in got)
    assert sum(row.a_aportar for row in got) <= budget
    assert sum(row.c_flow for row in got) >= 0.99 * best_gain(open_offers.values(), budget)


def test_choice_among_random_offers():
    pick = random.Random(3)
    for _ in range(150):
        budget = pick.randrange(50, 2000)
        offers = [(k, pick.randrange(20, budget + 1), pick.choice([pick.random() * 100, 10.0, 1e-6])) for k in range(pick.randrange(1, 60))]
        chosen = choose(offers, budget, budget // min(cost for _, cost, _ in offers))
        assert len(set(chosen)) == len(chosen) and sum(offers[k][1] for k in chosen) <= budget
        assert sum(offers[k][2] for k in chosen) >= 0.99 * best_gain([offer[1:] for offer in offers], budget)


def test_a_sum_equal_to_the_budget_is_allowed(spark):
    columns = "p_id long, a_aportar long, c_flow double"
    offers = spark.createDataFrame([(1, 60, 6.0), (2, 40, 4.0), (3, 70, 7.5), (4, 10, None), (5, 10, -1.0)], columns)
    assert sorted(row.p_id for row in best_portfolio(offers, 100).collect()) == [1, 2]
    assert best_portfolio(offers, 39).count() == 0
    with pytest.raises(ValueError):
        best_portfolio(spark.createDataFrame([(1, 0, 1.0)], columns), 10)
