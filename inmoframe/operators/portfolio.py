"""Which homes to buy with given savings."""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each of three simplifications gives away at most this share of the best cash flow: one per cent in all.
LOSS = 0.003


def best_portfolio(offers: DataFrame, budget: int) -> DataFrame:
    """The offers (``p_id, a_aportar, c_flow``) that together bring at least 99 % of the best monthly cash flow.

    The own money they take (``a_aportar``) sums to at most ``budget``. Homes of
    nearly the same cash flow can stand in for each other, so of each such class
    only the cheapest can matter, as many as the budget could buy. Spark reduces
    the table to these; how many there are depends on the budget, not on the
    table, and the choice among them is made in one place.
    """
    offers = offers.where((F.col("c_flow") > 0) & (F.col("a_aportar") <= budget))
    least, best = offers.agg(F.min("a_aportar"), F.max("c_flow")).first()
    if least is None:
        return offers
    if least <= 0:
        raise ValueError("every home must take some of the buyer's own money")
    most = int(budget // least)
    # Homes below this bring next to nothing, even as many as the budget could buy.
    worth = offers.where(F.col("c_flow") >= LOSS * best / most)
    alike = F.floor(F.ln("c_flow") / math.log1p(LOSS))
    cheapest = Window.partitionBy("alike").orderBy("a_aportar", F.col("c_flow").desc(), "p_id")
    useful = worth.select("p_id", "a_aportar", "c_flow", alike.alias("alike")).withColumn("place", F.row_number().over(cheapest))
    rows = useful.where(F.col("place") <= most).select("p_id", "a_aportar", "c_flow").collect()
    return offers.where(F.col("p_id").isin(choose([tuple(row) for row in rows], budget, most)))


def choose(offers: list[tuple[int, int, float]], budget: int, most: int) -> list[int]:
    """Ids of ``(id, cost, gain)`` offers within the budget, at most ``most``, whose gain is the best but for ``LOSS``."""
    # An offer is out if as many as could be bought are at once no dearer and no worse.
    kept, better = [], []
    for name, cost, gain in sorted(offers, key=lambda offer: (offer[1], -offer[2])):
        if len(better) < most or gain > better[0]:
            kept.append((name, cost, gain))
            (heapq.heappush if len(better) < most else heapq.heapreplace)(better, gain)

    # Taking the best gain per euro first gives a lower bound; filling the budget up with a part of the next, an upper one.
    left, lower, upper = budget, 0.0, None
    for _, cost, gain in sorted(kept, key=lambda offer: -offer[2] / offer[1]):
        if upper is None and cost > left:
            upper = lower + gain * left / cost
        if cost <= left:
            left, lower = left - cost, lower + gain
    upper = lower if upper is None else upper

    # The least cost of every total gain, counted in units so small that rounding each home down loses little.
    unit = LOSS * lower / most
    costs = np.full(int(upper / unit) + 2, np.inf)
    costs[0] = 0
    taken = []
    for _, cost, gain in kept:
        units = int(gain / unit)
        with_it = np.full_like(costs, np.inf)
        with_it[units:] = costs[: len(costs) - units] + cost
        with_it[with_it > budget] = np.inf
        taken.append(np.packbits(with_it < costs))
        costs = np.minimum(costs, with_it)
    total, chosen = int(np.flatnonzero(np.isfinite(costs))[-1]), []
    for (name, _, gain), took in zip(reversed(kept), reversed(taken)):
        if took[total >> 3] >> (7 - (total & 7)) & 1:
            chosen.append(name)
            total -= int(gain / unit)
    return chosen
