"""Hard negatives against a plain search through all scores."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from inmoframe.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tile string, vector string, rank int"


def expected(vectors: dict[int, tuple[int, list[int]]]) -> set[tuple]:
    rows = set()
    for anchor, (label, own) in vectors.items():
        if anchor % 10:
            continue
        score = {other: sum(x * y for x, y in zip(own, vector)) for other, (_, vector) in vectors.items()}
        order = sorted(vectors, key=lambda other: (-score[other], other))
        for positive in [other for other in order if other != anchor and vectors[other][0] == label][:5]:
            window = [o for o in order if vectors[o][0] != label and 30 * score[positive] <= 100 * score[o] <= 90 * score[positive]]
            rows |= {(anchor, positive, rank, o, score[positive], score[o]) for rank, o in enumerate(window[:10], 1)}
    return rows


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    pick = random.Random(1)
    # Few different components give many ties; some vectors are shorter.
    vectors = {k: (pick.randrange(3), [pick.choice((-0.5, 0.1, 0.25, 0.7)) for _ in range(pick.choice((40, 70)))]) for k in range(300)}
    rows = [(k, vector, label, "x", "y", 1) for k, (label, vector) in vectors.items()]
    rows += rows[:20]
    # Rows that take no part: a missing id, label, vector or component, and components that are no numbers.
    bad = [[None] * 64, [math.nan] * 64, [math.inf] * 64, [1e30] * 64]
    rows += [(None, [9.0] * 64, 1, "x", "y", 1), (1000, [9.0] * 64, None, "x", "y", 1), (1010, None, 1, "x", "y", 1)]
    rows += [(2000 + 10 * k, vector, 1, "x", "y", 1) for k, vector in enumerate(bad)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, is_anchor=F.col("vec_id") % 10 == 0).collect()
    whole = {k: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for k, (label, vector) in vectors.items()}
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(whole)
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_strassen_gives_exact_products():
    pick = np.random.default_rng(2)
    for height, inner, width in [(1, 1, 1), (33, 64, 130), (70, 65, 67), (257, 129, 99), (5, 300, 2)]:
        a, b = pick.integers(-(2**26), 2**26, (height, inner)), pick.integers(-(2**26), 2**26, (inner, width))
        assert (hard_negatives.strassen(a, b) == a @ b).all()
