"""What the stored cards and pages tell about the crawl itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inmoframe.functions.text import TOWN_SENTINEL, listing_id
from inmoframe.operators.cleaning import clean_listings
from inmoframe.operators.extract import dedupe_by_page, dedupe_cards, extract_cards
from inmoframe.sources.tables import materialize

WATCHED_FIELDS = ["p_id", "nombre", "precio", "metros", "habitaciones", "poblacion", "descripcion"]
USUAL_DAYS = 7


def extraction_alarms(cards: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Per day and field, the share of cards that could be read, against the week before.

    ``alarm`` is set when the share falls below ``min_ratio`` times that of the
    seven calendar days before, taken together. Days without cards have no rows.
    """
    # Cleaned numbers compare as texts here; a field that says nothing reads as NULL, '' or the town placeholder.
    readable = {name: F.coalesce(~F.col(name).cast("string").isin("", TOWN_SENTINEL), F.lit(False)) for name in WATCHED_FIELDS}
    read = clean_listings(cards).select(
        "page_id", "card_pos", F.to_date("fecha_crawl").alias("day"), *[told.cast("int").alias(name) for name, told in readable.items()]
    )
    days = dedupe_cards(read).groupBy("day").agg(
        F.count(F.lit(1)).alias("cards"), *[F.sum(name).alias(name) for name in WATCHED_FIELDS]
    )
    fields = days.unpivot(["day", "cards"], WATCHED_FIELDS, "field", "readable")
    # One row per day and field is left, so a window per field is small.
    before = Window.partitionBy("field").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    shares = fields.withColumns({
        "share": F.col("readable") / F.col("cards"),
        "usual_share": F.sum("readable").over(before) / F.sum("cards").over(before),
    })
    alarm = F.coalesce(F.col("share") < min_ratio * F.col("usual_share"), F.lit(False))
    return shares.select("day", "field", "cards", "readable", "share", "usual_share", alarm.alias("alarm"))


def crawl_yield(pages: DataFrame) -> DataFrame:
    """Per page url, how many listings its fetches were the first of all to show.

    Urls none of whose pages shows a listing are left out. HTML is read once,
    where it lies; only ids and times are shuffled.
    """
    shown = extract_cards(pages).select("page_id", "fetched_at", listing_id(F.col("url")).alias("p_id"))
    shown = materialize(shown.where(F.col("p_id").isNotNull()), "shown_listings")
    first = shown.groupBy("p_id").agg(F.min(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    found = first.groupBy("page_id").agg(F.count(F.lit(1)).alias("found"))
    with_cards = shown.select("page_id", F.lit(True).alias("shows")).distinct()
    fetched = dedupe_by_page(pages.select("page_id", "url", "fetched_at"))
    urls = fetched.join(with_cards, "page_id", "left").join(found, "page_id", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.coalesce(F.sum("found"), F.lit(0)).alias("found"),
        F.max(F.when(F.col("found").isNotNull(), F.col("fetched_at"))).alias("last_found_at"),
        F.max("shows").alias("_shows"),
    )
    return urls.where("_shows").select(
        "url", "fetches", "found", (F.col("found") / F.col("fetches")).alias("found_per_fetch"), "last_found_at"
    )
