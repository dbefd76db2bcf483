"""Valuation jobs: metrics for every listing, the home page, lookups by id or
URL, what-if scenarios and the calculator export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.operators import extract, portfolio, valuation
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.operators.reports import recent_listings as recent
from inmoframe.session import run_folder
from inmoframe.sources.tables import read_table

PORTAL_HOST = "www.portal-pisos.example"


def _snapshot(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshot")


def _rates(spark, data_dir):
    return read_table(spark, data_dir, "rent_rates")


def investment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 14 metrics for every stored listing under the default assumptions."""
    valued = valuation.investment_metrics(_snapshot(spark, data_dir), _rates(spark, data_dir))
    return valued.select("p_id", "town_key", "rate", *valuation.METRIC_COLUMNS)


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    valued = valuation.investment_metrics(_snapshot(spark, data_dir), _rates(spark, data_dir))
    return valuation.format_metrics(valued)


def valuation_by_id(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Stored facts and metrics for the requested listing ids; unknown ids give no row.

    Without ``ids`` every stored listing is requested.
    """
    snap = _snapshot(spark, data_dir)
    if ids is not None:
        wanted = spark.createDataFrame([(int(i),) for i in set(ids)], "p_id long")
        snap = snap.join(bounded_broadcast(wanted), "p_id", "left_semi")
    valued = valuation.investment_metrics(snap, _rates(spark, data_dir))
    return valued.select(
        "p_id", "nombre", "precio", "metros", "poblacion", "url", *valuation.METRIC_COLUMNS
    )


def home_page(spark: SparkSession, data_dir: str, page: int = 1, per_page: int = 20, top: int = 100) -> DataFrame:
    """One page of the newest ``top`` listings with gross yield and the page count."""
    if page < 1:
        raise ValueError("page must be 1 or more")
    snap = _snapshot(spark, data_dir)
    ranked = recent(snap, top)
    first, last = (page - 1) * per_page + 1, page * per_page
    shown = ranked.filter(F.col("rank").between(first, last))
    valued = valuation.investment_metrics(shown, _rates(spark, data_dir))
    total_pages = F.ceil(snap.select(F.count(F.lit(1))).scalar() / F.lit(per_page))
    return valued.select(
        F.col("rank").cast("int").alias("position"),
        "p_id",
        "nombre",
        "fecha_crawl",
        "precio",
        "metros",
        "poblacion",
        "url",
        "estatus",
        valuation.gross_yield_pct(F.col("r_bruta")).alias("r_bruta_pct"),
        total_pages.cast("long").alias("total_pages"),
    )


def what_if_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    valued = valuation.what_if(
        _snapshot(spark, data_dir), _rates(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )
    return valued.select(*valuation.WHAT_IF_COLUMNS)


def town_scenario_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per town and scenario: how many homes pay for themselves, and the median net yield."""
    valued = valuation.what_if(
        _snapshot(spark, data_dir), _rates(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )
    # Yields have one decimal, so the exact median needs to keep few distinct values.
    outlook = valued.groupBy("poblacion", "scenario_id").agg(
        F.count("c_flow").alias("n"),
        F.count(F.when(F.col("c_flow") > 0, 1)).alias("n_positive"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY r_neta)").alias("median_r_neta"),
    )
    share = F.try_divide("n_positive", "n")
    return outlook.select("poblacion", "scenario_id", "n", "n_positive", share.alias("positive_share"), "median_r_neta")


def break_even_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest price to offer for each home so that its rent covers mortgage and running costs."""
    return valuation.break_even_prices(_snapshot(spark, data_dir), _rates(spark, data_dir))


def investment_portfolio(spark: SparkSession, data_dir: str, budget: int = 150_000) -> DataFrame:
    """Which freely lettable homes to buy with ``budget`` euros of own money for the most monthly cash flow."""
    valued = valuation.investment_metrics(_snapshot(spark, data_dir), _rates(spark, data_dir))
    offers = valued.where((F.col("estatus") == "") & (F.col("precio") > 0))
    return portfolio.best_portfolio(offers.select("p_id", "precio", "a_aportar", "c_flow"), budget)


def scenario_export(spark: SparkSession, data_dir: str, scenario_id: int = 1, fmt: str = "parquet") -> DataFrame:
    """Calculator inputs of one scenario as spreadsheet cells, written as Parquet or CSV.

    Returns the written cells read back.
    """
    scen = read_table(spark, data_dir, "scenarios").filter(F.col("scenario_id") == scenario_id)
    valued = valuation.what_if(_snapshot(spark, data_dir), _rates(spark, data_dir), scen)
    cells = valuation.scenario_cells(valued)
    path = f"{run_folder(spark, 'scenario_export')}/cells"
    if fmt == "csv":
        cells.write.mode("errorifexists").option("header", "true").csv(path)
        return spark.read.schema(cells.schema).option("header", "true").csv(path)
    cells.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def valid_submission_ids(submissions: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """Submissions whose URL has the portal's listing form, with the id digits and number."""
    digits = text.valid_listing_url_digits(F.col("url"), host)
    return (
        submissions.withColumn("id_digits", digits)
        .filter(F.col("id_digits").isNotNull())
        .withColumn("p_id", F.col("id_digits").cast("long"))
    )


def valuation_by_url(spark: SparkSession, data_dir: str, host: str = PORTAL_HOST) -> DataFrame:
    """Value each submitted listing URL from its latest stored detail page.

    Only pages whose URL some submission points at are parsed.
    """
    subs = valid_submission_ids(read_table(spark, data_dir, "url_submissions"), host)
    subs = subs.withColumn(
        "page_url", F.concat(F.lit(f"https://{host}/inmueble/"), F.col("id_digits"), F.lit("/"))
    )
    wanted = subs.select(F.col("page_url").alias("url")).distinct()
    pages = read_table(spark, data_dir, "listing_pages").join(bounded_broadcast(wanted), "url", "left_semi")
    latest = (
        pages.select("url", "page_id", "fetched_at", "html")
        .groupBy("url")
        .agg(F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("url", "_p.page_id", "_p.fetched_at", "_p.html")
    )
    detail = extract.extract_detail(latest).filter(F.col("nombre").isNotNull())
    joined = subs.join(detail.withColumnRenamed("url", "page_url"), "page_url", "inner")
    rates = _rates(spark, data_dir).select("town_key", F.col("rate").cast("double").alias("rate"))
    joined = joined.join(bounded_broadcast(rates), "town_key", "left")
    valued = valuation.add_metrics(joined)
    return valued.select(
        "submission_id",
        "p_id",
        "page_id",
        "nombre",
        "precio",
        "metros",
        "town_key",
        "itp",
        "total_compra",
        "alquiler",
        "hipoteca",
        "a_aportar",
        "cuota",
        "r_bruta",
        "r_neta",
        "c_flow",
        "c_oncash",
        "roce",
    )


def valid_listing_urls(spark: SparkSession, data_dir: str, host: str = PORTAL_HOST) -> DataFrame:
    """Distinct submitted URLs that have the portal's listing-page form, with their id."""
    urls = read_table(spark, data_dir, "url_submissions").select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", text.valid_listing_url_id(F.col("url"), host).alias("p_id")).filter(
        F.col("p_id").isNotNull()
    )


def listing_id_penultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing id of every distinct submitted URL, read from its second-to-last segment."""
    urls = read_table(spark, data_dir, "url_submissions").select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", text.listing_id_penultimate(F.col("url")).alias("p_id"))
