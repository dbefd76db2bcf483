"""Near copies against an exact comparison of all texts. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from inmoframe.llm import near_copies
from inmoframe.operators.components import components

SCHEMA = "doc_id long, text string, name string, component int, text_hash string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and component[b] < component[a] and 100 * len(one & two) >= 80 * len(one | two):
                    component[a], changed = component[b], True
    return {doc_id: (len(sets[doc_id]), component[doc_id], component[doc_id] == doc_id) for doc_id in sets}


def found(spark, texts: dict[int, str | None]) -> dict[int, tuple]:
    rows = [(doc_id, text, "x", 1, "y") for doc_id, text in texts.items()]
    result = near_copies.find_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return {row.doc_id: tuple(row)[1:] for row in result.collect()}


def edits(seed: int, count: int, words: int, changed: int) -> list[str]:
    """A chain of texts, each with a few words changed against the one before."""
    pick = random.Random(seed)
    text, chain = [f"w{pick.randrange(500)}" for _ in range(words)], []
    for _ in range(count):
        chain.append(" ".join(text))
        for _ in range(changed):
            text[pick.randrange(words)] = f"w{pick.randrange(500)}"
    return chain


@pytest.mark.parametrize("first, later", [(100_000, 1_000_000), (400, 700)])
def test_components_equal_an_exact_comparison(spark, monkeypatch, first, later):
    # In pieces of some hundred shingles, each chain is spread over many tasks.
    monkeypatch.setattr(near_copies, "FIRST_SHINGLES", first)
    monkeypatch.setattr(near_copies, "LATER_SHINGLES", later)
    odd = [None, "", " \t\n", "one", "ONE", "two words", "two  Words", "É é", "é É", "a b " * 5000, "x" * 50_000]
    texts = odd + edits(1, 40, 120, 2) + edits(2, 30, 60, 3) + edits(3, 5, 60, 0) + edits(4, 12, 80, 5)
    random.Random(5).shuffle(texts)
    numbered = {100 - 3 * k if k % 2 else 1000 + k: text for k, text in enumerate(texts)}
    assert found(spark, numbered) == expected(numbered)


def test_rows_without_id_and_repeated_rows(spark):
    text = edits(6, 1, 50, 0)[0]
    rows = [(None, text), (7, text), (7, text), (9, text + " end"), (None, None), (None, "alone here")]
    result = near_copies.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        [(None, 47, 7, False), (7, 47, 7, True), (7, 47, 7, True), (9, 48, 7, False), (None, 0, None, True), (None, 1, None, True)], key=str
    )
    assert near_copies.find_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_fill_every_place_and_agree_as_often_as_sets_are_similar():
    pick = np.random.default_rng(7)
    for size in (1, 2, 30, 700, 20_000):
        grams = pick.integers(0, 2**64, size, np.uint64)
        assert near_copies.sketch(grams).max() < 2**64 - 1
    for similarity in (0.2, 0.5, 0.9):
        common, each = round(1000 * similarity), round(1000 * (1 - similarity) / 2)
        grams = pick.integers(0, 2**64, common + 2 * each, np.uint64)
        agree = near_copies.sketch(grams[: common + each]) == near_copies.sketch(np.r_[grams[:common], grams[common + each :]])
        assert abs(agree.mean() - similarity) < 0.1


def test_components_of_random_links(spark):
    pick = random.Random(8)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(250)] + [(1000, k) for k in range(1001, 1300)]
    smallest = {node: node for link in links for node in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    result = components(spark.createDataFrame(links, "a long, b long"))
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert {row.node: row.component for row in result.collect()} == {node: smallest[node] for node in linked}
