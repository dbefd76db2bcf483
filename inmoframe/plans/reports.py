"""Report jobs over the stored snapshot: the pages and charts of the site and
dashboard, plus market summaries per town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.operators import comparables, reports, valuation
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.plans import store
from inmoframe.sources.tables import read_table

DEFAULT_TOWN = "Vilaserena de Mar"
APPROX_ACCURACY = 10000  # quantile sketch accuracy: rank error below n / 10000


def _snapshot(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshot")


def _rates(spark, data_dir):
    return read_table(spark, data_dir, "rent_rates")


def recent_listings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    ranked = reports.recent_listings(_snapshot(spark, data_dir), n)
    return ranked.select("rank", *reports.RECENT_COLUMNS)


def search_listings(
    spark: SparkSession,
    data_dir: str,
    towns: list[str] | None = None,
    max_price: int = 120000,
    min_rooms: int = 2,
    min_floor: int = 1,
) -> DataFrame:
    """The advertised search; ``towns`` are town keys (default: every key with a rent rate)."""
    if towns is None:
        town_table = _rates(spark, data_dir).select("town_key")
    else:
        town_table = spark.createDataFrame([(t,) for t in towns], "town_key string")
    found = reports.search_listings(_snapshot(spark, data_dir), town_table, max_price, min_rooms, min_floor)
    return found.select(
        "p_id",
        "nombre",
        "fecha_crawl",
        "precio",
        "metros",
        "habitaciones",
        "planta",
        "ascensor",
        "poblacion",
        "town_key",
        "url",
        "estatus",
    )


def top_yield_listings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    found = search_listings(spark, data_dir).drop("town_key")
    valued = valuation.investment_metrics(found, _rates(spark, data_dir)).filter(
        F.col("r_neta").isNotNull()
    )
    ranked = reports.rank_top(valued, [F.col("r_neta").desc(), F.col("p_id").asc()], k)
    return ranked.select(
        "rank", "p_id", "poblacion", "precio", "metros", "alquiler", "r_bruta", "r_neta", "c_flow", "roce"
    )


def price_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _snapshot(spark, data_dir)
        .groupBy("poblacion")
        .agg(F.sum("precio").cast("long").alias("total_precio"), F.count(F.lit(1)).alias("n"))
    )


def histogram(spark: SparkSession, data_dir: str, column: str = "habitaciones", bins: int = 30) -> DataFrame:
    if column not in ("habitaciones", "precio"):
        raise ValueError("histogram column must be 'habitaciones' or 'precio'")
    return reports.histogram(_snapshot(spark, data_dir), column, bins)


def price_m2_dashboard(spark: SparkSession, data_dir: str, town: str = DEFAULT_TOWN) -> DataFrame:
    """One point per listing of ``town``: price per m2 in whole-table month order."""
    narrow = _snapshot(spark, data_dir).select("p_id", "fecha_crawl", "poblacion", "precio", "metros")
    ordered = reports.month_ordinals(narrow)
    kept = ordered.filter((F.col("poblacion") == F.lit(town)) & (F.col("metros") > 0))
    return kept.select(
        F.col("ordinal").cast("long").alias("ordinal"),
        "month",
        "p_id",
        reports.price_per_m2().alias("precio_m2"),
    ).orderBy("ordinal")


def towns_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _snapshot(spark, data_dir).groupBy("poblacion").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("town_key", text.town_key(F.col("poblacion")))
    rates = bounded_broadcast(_rates(spark, data_dir).select("town_key"))
    return keyed.join(rates, "town_key", "left_anti").select("poblacion", "town_key", "n")


def status_share_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    st = F.col("estatus")
    return (
        _snapshot(spark, data_dir)
        .groupBy("poblacion")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_if(st == "Ocupado").alias("n_ocupado"),
            count_if(st == "Subasta").alias("n_subasta"),
            count_if(st == "Arrendado").alias("n_arrendado"),
            count_if(st == "").alias("n_clear"),
        )
    )


def stale_listings(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Listings last crawled more than ``days`` days before the newest crawl."""
    snap = _snapshot(spark, data_dir)
    ref = snap.select(F.max("fecha_crawl")).scalar()
    cutoff = ref - F.make_dt_interval(F.lit(days))
    stale = snap.filter(F.col("fecha_crawl") < cutoff)
    micros = F.timestamp_diff("MICROSECOND", F.col("fecha_crawl"), ref)
    return stale.select(
        "p_id",
        "fecha_crawl",
        "poblacion",
        "precio",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_unseen"),
    )


def underpriced_listings(spark: SparkSession, data_dir: str, factor: float = 0.8) -> DataFrame:
    priced = reports.priced_area_rows(_snapshot(spark, data_dir))
    medians = reports.town_medians(priced, "precio_m2", "town_median")
    joined = priced.join(bounded_broadcast(medians), "poblacion", "inner")
    cheap = joined.filter(F.col("precio_m2") < F.lit(factor) * F.col("town_median"))
    return cheap.select(
        "p_id", "poblacion", "precio_m2", "town_median", (F.col("precio_m2") / F.col("town_median")).alias("ratio")
    )


def fair_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored home should cost, judged by comparable ones."""
    return comparables.fair_prices(_snapshot(spark, data_dir))


def possible_duplicate_listings(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Homes that seem to be advertised under several listing ids."""
    return comparables.similar_listings(_snapshot(spark, data_dir), min_similarity)


def distinct_homes(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Stored homes, each counted once however many listings advertise it, with its cheapest offer."""
    return comparables.distinct_homes(_snapshot(spark, data_dir), min_similarity)


def rent_rate_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rent for each town without a known rate, and how many of its homes would then pay for themselves."""
    return valuation.suggest_rates(_snapshot(spark, data_dir), _rates(spark, data_dir))


def investment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes that newly match the advertised search after the card feed is merged, or became cheaper."""
    rates = _rates(spark, data_dir)
    alerts = reports.search_alerts(_snapshot(spark, data_dir), store.upsert_listings(spark, data_dir), rates.select("town_key"))
    return valuation.investment_metrics(alerts, rates).select(
        "p_id", "reason", "old_precio", "precio", "metros", "poblacion", "url", "estatus",
        "total_compra", "alquiler", "r_bruta", "r_neta", "c_flow", "roce",
    )


def town_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snapshot(spark, data_dir)
    valued = valuation.investment_metrics(snap, _rates(spark, data_dir))
    m2 = F.when(F.col("precio").isNotNull() & (F.col("metros") > 0), reports.price_per_m2())
    summary = valued.groupBy("poblacion").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("precio").alias("n_priced"),
        F.avg(F.col("precio").cast("double")).alias("avg_precio"),
        F.avg(m2).alias("avg_precio_m2"),
        F.avg("r_bruta").alias("avg_r_bruta"),
        (F.count(F.when(F.col("estatus") != "", F.lit(1))) / F.count(F.lit(1))).alias("encumbered_share"),
    )
    medians = reports.town_medians(reports.priced_area_rows(snap), "precio_m2", "median_precio_m2")
    medians = bounded_broadcast(medians)
    out = summary.join(medians, summary["poblacion"].eqNullSafe(medians["poblacion"]), "left").drop(
        medians["poblacion"]
    )
    return out.select(
        "poblacion",
        "n",
        "n_priced",
        "avg_precio",
        "avg_precio_m2",
        "median_precio_m2",
        "avg_r_bruta",
        "encumbered_share",
    )


def approx_price_m2_quantiles_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of price per m2 per town from a mergeable quantile sketch."""
    priced = reports.priced_area_rows(_snapshot(spark, data_dir))
    q = priced.groupBy("poblacion").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("precio_m2", [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q"),
    )
    return q.select("poblacion", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def town_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent-rate key of every distinct stored town text."""
    towns = _snapshot(spark, data_dir).select("poblacion").distinct()
    return towns.select("poblacion", text.town_key(F.col("poblacion")).alias("town_key"))
