"""Raw cards to typed listing rows, walk-up exclusion and validation.

All three steps are narrow column work: no shuffle, no Python. The text rules
live in ``functions.text``; this module only wires them together with named
intermediate columns so that no expression is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmoframe.functions import text
from inmoframe.functions.timestamps import truncate_to_second
from inmoframe.sources.schemas import CLEANED_COLUMNS, LISTING_SNAPSHOT, SNAPSHOT_COLUMNS
from inmoframe.sources.tables import materialize

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
MAX_TEXT = 255
MAX_DESCRIPTION = 4000

REJECT_BAD_ID = "bad_id"
REJECT_INT_RANGE = "int_range"
REJECT_TOO_LONG = "too_long"
EXCLUDED_WALKUP = "excluded_walkup"
VALID = "valid"


def clean_listings(cards: DataFrame) -> DataFrame:
    """One typed listing row per card row (no row is dropped here).

    ``p_id`` comes from the link, ``fecha_crawl`` is the fetch time to the
    second; title, details, price and description go through the text rules,
    and the legal status is read from the smoothed description.

    The rules run in three flat projections. Every intermediate text that a
    later rule reads more than once is its own column, so the optimizer keeps
    it computed once per row instead of copying its expression into each use.
    """
    df = cards.select(
        "page_id",
        "card_pos",
        "url",
        "fetched_at",
        "details",
        "price_text",
        "description",
        text.strip(F.col("title")).alias("_title"),
    )
    df = df.select(
        "page_id",
        "card_pos",
        "url",
        text.listing_id(F.col("url")).alias("p_id"),
        truncate_to_second(F.col("fetched_at")).alias("fecha_crawl"),
        text.title_name_part(F.col("_title")).alias("_name"),
        text.title_town_part(F.col("_title")).alias("_town"),
        text.area_text(F.col("details")).alias("_area"),
        text.rooms_text(F.col("details")).alias("_rooms"),
        text.floor_text(F.col("details")).alias("_floor"),
        text.has_lift_text(F.col("details")).alias("ascensor"),
        text.parse_price(F.col("price_text")).alias("precio"),
        text.smooth_text(F.col("description")).alias("descripcion"),
    )
    df = df.select(
        "page_id",
        "card_pos",
        "p_id",
        text.clean_name(F.col("_name")).alias("nombre"),
        "fecha_crawl",
        "precio",
        text.parse_area(F.col("_area")).alias("metros"),
        text.parse_rooms(F.col("_rooms")).alias("habitaciones"),
        text.parse_floor(F.col("_floor")).alias("planta"),
        "ascensor",
        text.default_town(F.col("_town")).alias("poblacion"),
        "url",
        "descripcion",
        text.legal_status(F.col("descripcion")).alias("estatus"),
    )
    return df.select(*CLEANED_COLUMNS)


def is_walkup(max_floor: int = 3):
    """Above ``max_floor`` without a lift; NULL counts as 0 for both."""
    return (F.coalesce(F.col("planta"), F.lit(0)) > max_floor) & (
        F.coalesce(F.col("ascensor"), F.lit(0)) == 0
    )


def exclude_walkups(listings: DataFrame, max_floor: int = 3) -> DataFrame:
    return listings.filter(~is_walkup(max_floor))


def _out_of_int32(c: str):
    col = F.col(c)
    return F.coalesce((col < INT32_MIN) | (col > INT32_MAX), F.lit(False))


def _too_long(c: str, limit: int):
    return F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))


def reject_reason():
    """Why the store would refuse a row, or NULL when it can be stored."""
    int_range = (
        _out_of_int32("p_id")
        | _out_of_int32("precio")
        | _out_of_int32("metros")
        | _out_of_int32("habitaciones")
        | _out_of_int32("planta")
    )
    too_long = (
        _too_long("nombre", MAX_TEXT)
        | _too_long("poblacion", MAX_TEXT)
        | _too_long("url", MAX_TEXT)
        | _too_long("estatus", MAX_TEXT)
        | _too_long("descripcion", MAX_DESCRIPTION)
    )
    return (
        F.when(F.col("p_id").isNull(), F.lit(REJECT_BAD_ID))
        .when(int_range, F.lit(REJECT_INT_RANGE))
        .when(too_long, F.lit(REJECT_TOO_LONG))
        .otherwise(F.lit(None).cast("string"))
    )


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for storable rows); valid rows + rejects = input."""
    return listings.withColumn("reject_reason", reject_reason())


def outcome(max_floor: int = 3):
    """What the store does with a cleaned card: bad id first, then walk-up, then validation."""
    return (
        F.when(F.col("p_id").isNull(), F.lit(REJECT_BAD_ID))
        .when(is_walkup(max_floor), F.lit(EXCLUDED_WALKUP))
        .otherwise(F.coalesce(reject_reason(), F.lit(VALID)))
    )


def to_snapshot_rows(valid: DataFrame) -> DataFrame:
    """Cast valid cleaned rows to the stored snapshot types and column order."""
    types = {f.name: f.dataType for f in LISTING_SNAPSHOT.fields}
    return valid.select(*[F.col(c).cast(types[c]).alias(c) for c in SNAPSHOT_COLUMNS])


def storable_listings(cards: DataFrame, max_floor: int = 3) -> DataFrame:
    """Cards cleaned, walk-ups excluded and rejects removed, in snapshot types."""
    validated = validate_listings(exclude_walkups(clean_listings(cards), max_floor))
    return to_snapshot_rows(validated.filter(F.col("reject_reason").isNull()))


def valid_sightings(cards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cleaned cards the store could hold (walk-up exclusion not applied).

    The validated rows are written once before the filter: a filter on a
    cleaned column would otherwise be pushed below the cleaning and make
    every text rule run twice. ``columns`` limits what is written (and
    returned) to the cleaned columns a caller needs.
    """
    validated = validate_listings(clean_listings(cards))
    if columns is not None:
        validated = validated.select(*columns, "reject_reason")
    validated = materialize(validated, "valid_sightings")
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")
