"""Bucketed tables: versions equal a plain merge, and a small batch leaves the files of other rows alone."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inmoframe.sources import keyed

SCHEMA = StructType().add("id", "long").add("seen", "long").add("note", "string")


def newest(base, changes):
    rows = base.unionByName(changes).groupBy("id").agg(F.max(F.struct("seen", "note")).alias("row"))
    return rows.select("id", "row.*")


def test_versions_equal_a_plain_merge_and_most_buckets_stay(spark, tmp_path):
    table = keyed.KeyedTable(str(tmp_path / "table"), "id", SCHEMA, newest)
    pick, expected = random.Random(1), {}

    def batch(ids):
        rows = [(k, pick.randrange(1000), f"n{pick.randrange(5)}") for k in ids]
        for row in rows:
            expected[row[0]] = max(expected.get(row[0], row), row, key=lambda r: r[1:])
        return spark.createDataFrame(rows, SCHEMA)

    def rows_of():
        return {tuple(row) for row in table.read(spark).collect()}

    table.update(batch(range(1000, 1100)), "batch-0", initial=batch(range(1000)))
    assert rows_of() == set(expected.values())
    before = table.manifest(spark)
    for number in range(1, 4):
        table.update(batch(pick.sample(range(1200), 12)), f"batch-{number}")
        assert rows_of() == set(expected.values())
    # About one row in a hundred changed each time: the first base files still serve most buckets.
    after = table.manifest(spark)
    assert len(after.base["batch-0/base"]) > 0.8 * len(before.base["batch-0/base"])
    assert sum(rows for counts in after.changes.values() for rows in counts.values()) <= 36

    # A look-up of a few keys reads the files of their buckets only.
    found = table.find(spark.createDataFrame([(5,), (5,), (1005,), (9999,)], "id long"))
    assert {tuple(row) for row in found.collect()} == {expected[5], expected[1005]}
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", found._jdf.queryExecution().executedPlan().toString())

    # Changing many rows folds their buckets, so no changes are left behind.
    table.update(batch(range(0, 1200, 2)), "batch-4")
    assert rows_of() == set(expected.values())
    assert not table.manifest(spark).changes
    # A replay changes nothing, whatever it brings, and neither does an empty batch.
    table.update(spark.createDataFrame([(1, 10**6, "late")], SCHEMA), "batch-2")
    table.update(spark.createDataFrame([], SCHEMA), "batch-5")
    assert rows_of() == set(expected.values())


def test_changes_in_many_folders_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_FOLDERS", 2)
    table = keyed.KeyedTable(str(tmp_path / "table"), "id", SCHEMA, newest)
    table.update(spark.range(500).select("id", F.lit(0).cast("long").alias("seen"), F.lit("first").alias("note")), "batch-0")
    for number in range(1, 5):
        table.update(spark.createDataFrame([(7, number, f"update {number}")], SCHEMA), f"batch-{number}")
    assert len(table.manifest(spark).changes) <= 2
    assert table.read(spark).where("id = 7").collect()[0].note == "update 4"
    assert table.read(spark).count() == 500
