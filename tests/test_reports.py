"""Report operators: histogram edges, paging, dashboard ordinals."""

from __future__ import annotations

import datetime as dt


from inmoframe.operators import reports


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 3, 10, None]], "habitaciones int")
    rows = reports.histogram(df, "habitaciones", 3).orderBy("bin").collect()
    assert [(r.bin, r.n) for r in rows] == [(1, 4), (2, 0), (3, 1)]  # the maximum falls in the last bin
    assert rows[0].bin_lo == 1.0 and rows[2].bin_hi == 10.0
    const = spark.createDataFrame([(4,), (4,)], "habitaciones int")
    assert [tuple(r) for r in reports.histogram(const, "habitaciones", 30).collect()] == [(1, 4.0, 4.0, 2)]
    empty = spark.createDataFrame([(None,)], "habitaciones int")
    assert reports.histogram(empty, "habitaciones", 5).count() == 0


def test_recent_listings_null_dates_first(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(i, "n", None if i == 7 else t + dt.timedelta(days=i % 5), 1, 1, "X", "u", "") for i in range(1, 131)]
    df = spark.createDataFrame(rows, "p_id long, nombre string, fecha_crawl timestamp_ntz, precio int, metros int, poblacion string, url string, estatus string")
    top = reports.recent_listings(df, 100).orderBy("rank").collect()
    assert len(top) == 100 and top[0].p_id == 7
    assert [r.p_id for r in top[1:4]] == [4, 9, 14]  # newest date, ties by id


def test_month_ordinals_taken_over_whole_table(spark):
    t = dt.datetime(2025, 3, 5)
    rows = [(i, t + dt.timedelta(days=31 * (i % 3)) if i != 5 else None) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "p_id long, fecha_crawl timestamp_ntz")
    got = {r.p_id: r.ordinal for r in reports.month_ordinals(df).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1].strftime("%Y-%m") if r[1] else "", r[0]))
    assert got == {p: i for i, (p, _) in enumerate(expected)}
