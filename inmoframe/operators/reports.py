"""Report operators over the listing snapshot.

Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by one small merge, never a full sort. Per-town figures are
hash aggregations with map-side combining. Exact medians and the dashboard's
global ordinal go through ``operators.ordering`` so that no town or month is
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.operators.ordering import global_positions, lower_median_per_group

RECENT_COLUMNS = ["p_id", "nombre", "fecha_crawl", "precio", "metros", "poblacion", "url", "estatus"]


def rank_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The limit bounds the numbered rows to ``k``, so numbering them in a
    single task is safe.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_listings(snapshot: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently crawled listings: newest first, NULL dates first, then by id."""
    order = [F.col("fecha_crawl").desc_nulls_first(), F.col("p_id").asc()]
    return rank_top(snapshot.select(*RECENT_COLUMNS), order, n)


def search_listings(
    snapshot: DataFrame,
    towns: DataFrame,
    max_price: int = 120000,
    min_rooms: int = 2,
    min_floor: int = 1,
) -> DataFrame:
    """Listings in the given towns (a one-column ``town_key`` table) within the limits."""
    keyed = snapshot.withColumn("town_key", text.town_key(F.col("poblacion")))
    kept = keyed.filter(
        (F.col("precio") <= max_price)
        & (F.col("habitaciones") >= min_rooms)
        & (F.col("planta") >= min_floor)
    )
    return kept.join(bounded_broadcast(towns.select("town_key").distinct()), "town_key", "left_semi")


def search_alerts(before: DataFrame, after: DataFrame, towns: DataFrame) -> DataFrame:
    """Listings of ``after`` that match the search and did not in ``before`` ("entered"), or cost more then ("cheaper")."""
    matched = search_listings(before, towns).select("p_id", F.lit(True).alias("_matched"))
    stored = before.select("p_id", F.col("precio").alias("old_precio"))
    found = search_listings(after, towns).select("p_id", "precio", "metros", "poblacion", "url", "estatus")
    reason = F.when(F.col("_matched").isNull(), "entered").when(F.col("old_precio") > F.col("precio"), "cheaper")
    compared = found.join(stored, "p_id", "left").join(matched, "p_id", "left").withColumn("reason", reason)
    return compared.where(F.col("reason").isNotNull()).drop("_matched")


def price_per_m2(precio="precio", metros="metros"):
    return F.try_divide(F.col(precio).cast("double"), F.col(metros).cast("double"))


def histogram(snapshot: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of a numeric column, empty bins included.

    ``lo``/``hi`` are the global minimum and maximum (scalar subqueries);
    the maximum falls in the last bin. A constant column gives one bin.
    """
    spark = snapshot.sparkSession
    vals = snapshot.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    # One scalar subquery (one scan) for the minimum, maximum and count.
    stats = vals.agg(
        F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("cnt")).alias("s")
    ).scalar()
    lo, hi, cnt = stats["lo"], stats["hi"], stats["cnt"]
    width = (hi - lo) / F.lit(float(bins))
    binned = vals.select(
        F.when(lo == hi, F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    # Bins 1..bins; a constant column (lo == hi) has only bin 1.
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).filter(
        (cnt > 0) & ((lo < hi) | (F.col("bin") == 1))
    )
    step = (hi - lo) / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        "bin",
        F.when(lo == hi, lo).otherwise(lo + (F.col("bin") - 1) * step).alias("bin_lo"),
        F.when(lo == hi, hi).otherwise(lo + F.col("bin") * step).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def month_ordinals(snapshot: DataFrame) -> DataFrame:
    """Add ``month`` (yyyy-MM) and ``ordinal``: the zero-based position in the
    whole table sorted by month (NULL last), then ``p_id``."""
    with_month = snapshot.withColumn("month", F.date_format(F.col("fecha_crawl"), "yyyy-MM"))
    return global_positions(
        with_month, [F.col("month").asc_nulls_last(), F.col("p_id").asc()], "ordinal"
    )


def town_medians(snapshot: DataFrame, value: str = "precio_m2", out_col: str = "median") -> DataFrame:
    """Lower median of ``value`` per ``poblacion``."""
    return lower_median_per_group(snapshot, "poblacion", value, out_col)


def priced_area_rows(snapshot: DataFrame) -> DataFrame:
    """Rows with a price and a positive area, with ``precio_m2``."""
    return snapshot.filter(F.col("precio").isNotNull() & (F.col("metros") > 0)).withColumn(
        "precio_m2", price_per_m2()
    )
