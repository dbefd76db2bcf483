"""Jobs over the card sightings feed: the text rules one column at a time,
cleaning, exclusion, validation and the outcome summary.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns
a DataFrame; ``data_dir`` holds one Parquet file per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.operators import cleaning, extract
from inmoframe.session import run_folder
from inmoframe.sources.tables import materialize, read_table


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_sightings", spread=True)


def _distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.dedupe_cards(_cards(spark, data_dir))


# -- one text rule per job ------------------------------------------------------


def listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing id of every distinct card link."""
    urls = _cards(spark, data_dir).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", text.listing_id(F.col("url")).alias("p_id"))


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = _cards(spark, data_dir).select("title").distinct()
    parts = titles.select("title", text.split_title(F.col("title")).alias("_t"))
    return parts.select("title", "_t.nombre", "_t.poblacion")


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = _cards(spark, data_dir).select("title").distinct()
    parts = titles.select("title", text.split_title(F.col("title")).alias("_t"))
    return parts.select("title", text.clean_name(F.col("_t.nombre")).alias("nombre"))


def default_town(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = _cards(spark, data_dir).select("title").distinct()
    parts = titles.select("title", text.split_title(F.col("title")).alias("_t"))
    return parts.select("title", text.default_town(F.col("_t.poblacion")).alias("poblacion"))


def classify_details(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = _distinct_cards(spark, data_dir)
    d = cards.select("page_id", "card_pos", text.classify_details(F.col("details")).alias("_d"))
    return d.select(
        "page_id", "card_pos", "_d.metros_text", "_d.habitaciones_text", "_d.planta_text", "_d.ascensor"
    )


def _detail_texts(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    cards = _cards(spark, data_dir).select(text.classify_details(F.col("details")).alias("_d"))
    return cards.select(F.col(f"_d.{field}").alias(field)).distinct()


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _cards(spark, data_dir).select("price_text").distinct()
    return prices.select("price_text", text.parse_price(F.col("price_text")).alias("precio"))


def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _detail_texts(spark, data_dir, "metros_text")
    return t.select("metros_text", text.parse_area(F.col("metros_text")).alias("metros"))


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _detail_texts(spark, data_dir, "habitaciones_text")
    return t.select(
        "habitaciones_text", text.parse_rooms(F.col("habitaciones_text")).alias("habitaciones")
    )


def parse_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _detail_texts(spark, data_dir, "planta_text")
    return t.select("planta_text", text.parse_floor(F.col("planta_text")).alias("planta"))


def parse_updated_date(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Update date of every distinct card whose description carries one."""
    cards = _distinct_cards(spark, data_dir).filter(text.has_updated_date(F.col("description")))
    return cards.select(
        "page_id", "card_pos", text.parse_updated_date(F.col("description"), year).alias("updated_on")
    )


def lift_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = _distinct_cards(spark, data_dir)
    return cards.select(
        "page_id", "card_pos", text.lift_state(F.col("details"), F.col("description")).alias("lift")
    )


def smooth_text(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _cards(spark, data_dir).select("description").distinct()
    return d.select("description", text.smooth_text(F.col("description")).alias("descripcion"))


def legal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _cards(spark, data_dir).select("description").distinct()
    return d.select(
        "description", text.legal_status(text.smooth_text(F.col("description"))).alias("estatus")
    )


# -- cleaning, exclusion, validation -------------------------------------------


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows of all cards, kept in a run folder for the steps that follow."""
    return materialize(cleaning.clean_listings(_cards(spark, data_dir)), "clean_listings")


def exclude_walkups(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    return cleaning.exclude_walkups(cleaning.clean_listings(_cards(spark, data_dir)), max_floor)


def validate_listings(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    return validated_outputs(clean_listings(spark, data_dir), run_folder(spark, "validate_listings"), max_floor)


def validated_outputs(cleaned: DataFrame, folder: str, max_floor: int = 3) -> DataFrame:
    """Write cleaned rows to ``folder/valid`` and ``folder/rejects`` and return both together."""
    spark = cleaned.sparkSession
    rows = cleaning.validate_listings(cleaning.exclude_walkups(cleaned, max_floor))
    reads = spark.read.schema(rows.schema)
    rows.where(F.col("reject_reason").isNull()).write.mode("errorifexists").parquet(f"{folder}/valid")
    rows.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/rejects")
    return reads.parquet(f"{folder}/valid").unionByName(reads.parquet(f"{folder}/rejects"))


def reject_summary(spark: SparkSession, data_dir: str, max_floor: int = 3) -> DataFrame:
    """Card rows (repeats counted) by what the store does with them, with shares."""
    outcomes = cleaning.clean_listings(_cards(spark, data_dir)).select(
        cleaning.outcome(max_floor).alias("outcome")
    )
    return summarize_outcomes(outcomes)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("outcome", "n", (F.col("n") / total).alias("share"))
