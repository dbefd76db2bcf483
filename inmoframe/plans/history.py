"""Jobs over the full sightings history: first and last sightings, price
changes, monthly price per m2, new listings per day and card exposure.

"Valid sightings" are cleaned cards the store could hold (walk-up exclusion
not applied); exact repeats of a card count once. Every per-listing figure is
an aggregation with map-side combining (``min_by``/``max_by`` on the
``(fecha_crawl, page_id, card_pos)`` order), so a listing shown on a large
share of all cards does not end up in one task. Consecutive-pair logic goes
through ``operators.ordering.with_previous``, which splits such a listing
across range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.functions.timestamps import micros_since_epoch
from inmoframe.operators import cleaning, extract, forecast, monitoring, store
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.operators.ordering import equal_runs, lower_median_per_group, with_previous
from inmoframe.operators.reports import price_per_m2, rank_top
from inmoframe.sources.schemas import LISTING_SNAPSHOT
from inmoframe.sources.tables import materialize, read_table

SIGHTING_ORDER = ["fecha_crawl", "page_id", "card_pos"]
FIRST_SIGHTING_COLUMNS = ["p_id", *SIGHTING_ORDER, "poblacion"]
CONTENT_COLUMNS = [
    "nombre", "precio", "metros", "habitaciones", "planta", "ascensor", "poblacion", "url", "descripcion", "estatus"
]
DAY_MICROS = 86_400_000_000
APPROX_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def _order_struct():
    return F.struct(*SIGHTING_ORDER)


def valid_sightings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid sightings of the card feed (only ``columns`` when given).

    Cards are cleaned where they are read; only the columns asked for are
    shuffled to take a repeated card once.
    """
    cards = read_table(spark, data_dir, "card_sightings", spread=True)
    needed = None if columns is None else list(dict.fromkeys([*columns, "page_id", "card_pos"]))
    once = cleaning.valid_sightings(cards, needed).dropDuplicates(["page_id", "card_pos"])
    return once if columns is None else once.select(*columns)


def listing_sighting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "precio"])
    return s.groupBy("p_id").agg(
        F.min("fecha_crawl").alias("first_seen"),
        F.max("fecha_crawl").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.min_by(F.struct("precio"), _order_struct())["precio"].alias("first_precio"),
        F.max_by(F.struct("precio"), _order_struct())["precio"].alias("last_precio"),
        F.count_distinct("precio").alias("distinct_prices"),
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of asking price between consecutive priced sightings of a listing."""
    s = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "precio"])
    s = s.filter(F.col("precio").isNotNull())
    paired = with_previous(s, "p_id", SIGHTING_ORDER, ["precio"], "_prev")
    changed = paired.filter(
        F.col("_prev").isNotNull() & (F.col("_prev.precio") != F.col("precio"))
    )
    return changed.select(
        "p_id",
        F.col("fecha_crawl").alias("changed_at"),
        "page_id",
        "card_pos",
        F.col("_prev.precio").alias("old_precio"),
        F.col("precio").alias("new_precio"),
        (F.col("precio") - F.col("_prev.precio")).alias("change"),
        (F.col("precio") < F.col("_prev.precio")).alias("is_drop"),
    )


def price_drop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priced sighting, how likely the listing is cheaper the next time it is seen."""
    s = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "precio"])
    return forecast.price_drop_forecast(s.filter(F.col("precio").isNotNull()))


def gap_filled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored homes whose missing price, area, rooms or town is taken from their sightings."""
    columns = ["p_id", *SIGHTING_ORDER, "precio", "metros", "habitaciones", "poblacion"]
    # Repeated cards cannot change a maximum, so they need not be removed first.
    seen = cleaning.valid_sightings(read_table(spark, data_dir, "card_sightings", spread=True), columns)
    return store.fill_gaps(read_table(spark, data_dir, "listing_snapshot"), seen)


def extraction_alarms(spark: SparkSession, data_dir: str, min_ratio: float = 0.5) -> DataFrame:
    """Days on which far fewer cards than usual could be read, per field."""
    return monitoring.extraction_alarms(read_table(spark, data_dir, "card_sightings", spread=True), min_ratio)


def price_drift_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per town and month: asking-price changes, drops, and the median relative change.

    A change is a pair of consecutive priced sightings of a listing whose
    price differs (as in ``price_changes``); it belongs to the town and month
    of the later sighting. ``median_change`` is the lower median of
    ``(new - old) / old`` over the month's changes in that town.
    """
    s = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "precio", "poblacion"])
    s = s.filter(F.col("precio").isNotNull())
    paired = with_previous(s, "p_id", SIGHTING_ORDER, ["precio"], "_prev")
    changes = paired.filter(F.col("_prev").isNotNull() & (F.col("_prev.precio") != F.col("precio"))).select(
        F.concat_ws("|", F.col("poblacion"), F.date_format("fecha_crawl", "yyyy-MM")).alias("_group"),
        "poblacion",
        F.date_format("fecha_crawl", "yyyy-MM").alias("month"),
        F.try_divide(
            (F.col("precio") - F.col("_prev.precio")).cast("double"), F.col("_prev.precio").cast("double")
        ).alias("rel_change"),
        (F.col("precio") < F.col("_prev.precio")).alias("is_drop"),
    )
    changes = materialize(changes, "price_drift_by_town")
    counts = changes.groupBy("_group", "poblacion", "month").agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(F.col("is_drop"), F.lit(1))).alias("drops")
    )
    medians = lower_median_per_group(changes, "_group", "rel_change", "median_change")
    return counts.join(bounded_broadcast(medians), "_group", "left").select(
        "poblacion", "month", "changes", "drops", "median_change"
    )


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each listing was advertised in, with the period it held.

    States are compared by a digest, so texts stay out of the sorting; each
    version then takes its texts from the card it began with.
    """
    cards = cleaning.valid_sightings(read_table(spark, data_dir, "card_sightings", spread=True))
    digest = F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)
    sighted = cards.select("p_id", *SIGHTING_ORDER, digest.alias("content")).dropDuplicates(["page_id", "card_pos"])
    runs = equal_runs(sighted, "p_id", SIGHTING_ORDER, "content").drop("p_id", "content")
    texts = cards.drop("fecha_crawl")
    began = runs.join(texts, ["page_id", "card_pos"]).dropDuplicates(["page_id", "card_pos"])
    return began.select(
        "p_id",
        F.col("run").alias("version"),
        F.col("fecha_crawl").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("sightings"),
        *[F.col(name).cast(LISTING_SNAPSHOT[name].dataType) for name in CONTENT_COLUMNS],
    )


def time_on_market_by_town(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per town, how many listings are gone (unseen for ``days`` days) and how long those were advertised."""
    sightings = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "poblacion"])
    seen = sightings.groupBy("p_id").agg(
        F.min("fecha_crawl").alias("first_seen"),
        F.max("fecha_crawl").alias("last_seen"),
        F.max_by("poblacion", _order_struct()).alias("poblacion"),
    )
    seen = materialize(seen, "time_on_market")
    newest = seen.select(F.max("last_seen")).scalar()
    gone = F.col("last_seen") < newest - F.make_dt_interval(F.lit(days))
    lasted = F.floor((micros_since_epoch(F.col("last_seen")) - micros_since_epoch(F.col("first_seen"))) / DAY_MICROS)
    # Whole days are few distinct values, so the exact median stays small in memory.
    return seen.withColumns({"gone": gone, "lasted": F.when(gone, lasted)}).groupBy("poblacion").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("gone"), 1)).alias("n_gone"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lasted)").cast("long").alias("median_days"),
    )


def monthly_price_m2_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    s = valid_sightings(spark, data_dir, ["p_id", *SIGHTING_ORDER, "precio", "metros", "poblacion"])
    s = s.withColumn("month", F.date_format("fecha_crawl", "yyyy-MM"))
    latest = s.groupBy("p_id", "month").agg(
        F.max_by(F.struct("poblacion", "precio", "metros"), _order_struct()).alias("_l")
    )
    kept = latest.select("month", "_l.poblacion", "_l.precio", "_l.metros").filter(
        F.col("precio").isNotNull() & (F.col("metros") > 0)
    )
    return kept.groupBy("poblacion", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(price_per_m2()).alias("avg_precio_m2")
    )


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Per listing, its first sighting's day and town."""
    first = sightings.groupBy("p_id").agg(
        F.min_by(F.struct(F.to_date("fecha_crawl").alias("day"), "poblacion"), _order_struct()).alias("_f"),
        F.min(_order_struct()).alias("first_key"),
    )
    return first.select("p_id", "first_key", "_f.day", "_f.poblacion")


def new_listings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_sightings(valid_sightings(spark, data_dir, FIRST_SIGHTING_COLUMNS))
    return first.groupBy("day", "poblacion").agg(F.count(F.lit(1)).alias("n"))


def top_exposed_listings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    cards = extract.dedupe_cards(read_table(spark, data_dir, "card_sightings", spread=True))
    ids = cards.select(text.listing_id(F.col("url")).alias("p_id")).filter(F.col("p_id").isNotNull())
    counts = ids.groupBy("p_id").agg(F.count(F.lit(1)).alias("cards"))
    total = counts.select(F.sum("cards")).scalar()
    ranked = rank_top(counts, [F.col("cards").desc(), F.col("p_id").asc()], k)
    return ranked.select("rank", "p_id", "cards", (F.col("cards") / total).alias("share"))


def sponsored_exposure_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per result page, how many of its card slots show the listing with most slots of all."""
    cards = read_table(spark, data_dir, "card_sightings", spread=True)
    slots = extract.dedupe_cards(cards.select("page_id", "card_pos", "fetched_at", "url")).select(
        "page_id", "fetched_at", text.listing_id(F.col("url")).alias("p_id")
    )
    shown = slots.where(F.col("p_id").isNotNull()).groupBy("p_id").agg(F.count(F.lit(1)).alias("cards"))
    leader = shown.orderBy(F.col("cards").desc(), "p_id").first()
    p_id = F.lit(leader.p_id if leader else None).cast("long")
    pages = slots.groupBy("page_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("p_id") == p_id, 1)).alias("sponsored_cards"),
    )
    return pages.select(
        "page_id", "fetched_at", p_id.alias("p_id"), "cards", "sponsored_cards",
        (F.col("sponsored_cards") / F.col("cards")).alias("share"),
    )


def approx_distinct_listings_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per town from a HyperLogLog++ sketch (mergeable, bounded memory)."""
    s = valid_sightings(spark, data_dir, ["p_id", "poblacion"])
    return s.groupBy("poblacion").agg(
        F.approx_count_distinct("p_id", APPROX_RSD).alias("approx_listings")
    )
