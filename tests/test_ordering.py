"""Skew-safe ordered operators against brute-force results on skewed data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from inmoframe.operators.ordering import (
    global_positions,
    lower_median_per_group,
    with_previous,
    with_running_max_before,
)


def skewed_rows(n=2000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 40)  # one hot key holds ~40% of rows
        rows.append((key, rnd.randint(0, 500), i, rnd.choice([None, 1.0, 2.5, 3.0, rnd.random()])))
    return rows


def test_global_positions_are_a_permutation_in_order(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k long, t long, id long, v double")
    got = global_positions(df, [F.col("k"), F.col("t"), F.col("id")], "pos", num_partitions=7).collect()
    expected = {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2])))}
    assert {r.id: r.pos for r in got} == expected


def test_previous_row_per_key_across_partitions(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k long, t long, id long, v double")
    got = {r.id: (None if r._prev is None else (r._prev.k, r._prev.v, r._prev.id)) for r in with_previous(df, "k", ["t", "id"], ["v", "id"], num_partitions=9).collect()}
    expected = {}
    last = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[r[2]] = last.get(r[0])
        last[r[0]] = (r[0], r[3], r[2])
    assert got == expected


def test_running_max_before(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), rnd.randint(0, 1000), i) for i in range(800)]
    df = spark.createDataFrame(rows, "landed long, fetched long, id long")
    got = {r.id: r.m for r in with_running_max_before(df, "landed", "fetched", "m", num_partitions=6).collect()}
    for landed, _, i in rows:
        before = [f for (l2, f, _) in rows if l2 < landed]
        assert got[i] == (max(before) if before else None)


def test_lower_median(spark):
    rows = [(k, v) for k, v in [(r[0], r[3]) for r in skewed_rows()] if v is not None]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.median for r in lower_median_per_group(df, "k", "v", num_partitions=5).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    expected = {k: sorted(vs)[math.ceil(len(vs) / 2) - 1] for k, vs in groups.items()}
    assert got == expected


def test_partition_count_follows_the_rows_at_hand(spark):
    # Joined, the two tables look like the product of their sizes to the optimizer.
    wide = spark.range(3000).withColumn("text", F.repeat(F.lit("x"), 1000))
    joined = wide.join(wide.withColumnRenamed("text", "other").hint("merge"), "id").select("id")
    placed = global_positions(joined, [F.col("id")])
    assert len(placed.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert placed.where("id != _pos").count() == 0 and placed.count() == 3000
