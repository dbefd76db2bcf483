"""Readers and publishing writers."""

from __future__ import annotations

import os

from inmoframe.sources import schemas, tables


def test_snapshot_csv_export_reads_back_with_declared_types(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    snap = tables.scan_listings(spark, tables.table_path(data_dir, "listing_snapshot"))
    out = str(tmp_path / "snapshot_csv")
    tables.write_snapshot_csv(snap, out)
    back = tables.scan_listings(spark, out, fmt="csv")
    assert back.schema == schemas.LISTING_SNAPSHOT
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, snap.collect()), key=repr)


def test_versions_publish_and_replay(spark, tmp_path):
    table_dir = str(tmp_path / "t")
    df1 = spark.createDataFrame([(1,)], "x int")
    df2 = spark.createDataFrame([(2,)], "x int")
    tables.write_version(df1, table_dir, "batch-000000000000")
    tables.write_version(df2, table_dir, "batch-000000000001")
    assert [r.x for r in tables.read_current(spark, table_dir).collect()] == [2]
    # A replay of a published version changes neither its data nor what is current.
    tables.write_version(df1, table_dir, "batch-000000000001")
    assert [r.x for r in tables.read_current(spark, table_dir).collect()] == [2]
    tables.write_version(df1, table_dir, "batch-000000000000")
    assert [r.x for r in tables.read_current(spark, table_dir).collect()] == [2]
    assert tables.latest_version_before(spark, table_dir, "batch-000000000001") == "batch-000000000000"
    assert tables.latest_version_before(spark, table_dir, "batch-000000000000") is None
