"""Extraction of cards, next links and detail fields from stored pages.

Pages are filtered on the JVM first (a page without the card class cannot
hold a card), only the needed columns cross into Python, and the parsing runs
per Arrow batch in ``mapInArrow``. Everything after extraction (id parsing,
number reading, town keys) is built-in column work.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.functions import html_pages, text

# The page reader and its batch functions travel to the executors by value,
# so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(html_pages)

_CARD_ROW = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("details", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

_LINK_ROW = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("next_url", T.StringType()),
    ]
)

_DETAIL_ROW = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("nombre_text", T.StringType()),
        T.StructField("precio_text", T.StringType()),
        T.StructField("metros_text", T.StringType()),
        T.StructField("town_text", T.StringType()),
    ]
)


def extract_cards(pages: DataFrame) -> DataFrame:
    """Raw listing cards of every result page, ``card_pos`` numbering them per page.

    Only pages whose HTML mentions the card class reach Python. Repeated
    page rows give repeated cards; ``dedupe_cards`` collapses them.
    """
    candidates = pages.select("page_id", "url", "html", "fetched_at").filter(
        F.col("html").contains(html_pages.CARD_CLASS)
    )
    return candidates.mapInArrow(html_pages.cards_from_batches, _CARD_ROW)


def dedupe_by_page(rows: DataFrame) -> DataFrame:
    """One row per ``page_id`` of a per-page result (copies of a page give equal rows)."""
    return rows.dropDuplicates(["page_id"])


def dedupe_cards(cards: DataFrame) -> DataFrame:
    """One row per ``(page_id, card_pos)``; copies of a card are identical."""
    return cards.dropDuplicates(["page_id", "card_pos"])


def extract_next_links(pages: DataFrame) -> DataFrame:
    """``(page_id, url, next_url)`` for each page row with a next-page link.

    Repeated deliveries of a page give repeated rows; ``dedupe_by_page``
    collapses them.
    """
    candidates = pages.select("page_id", "url", "html").filter(
        F.col("html").contains(html_pages.NEXT_LINK_CLASS)
    )
    return candidates.mapInArrow(html_pages.links_from_batches, _LINK_ROW)


DETAIL_PATH_RE = r"^/inmueble/[0-9]+/\z"


def is_detail_page(url_col, html_col):
    path = F.try_parse_url(url_col, F.lit("PATH"))
    return F.coalesce(path.rlike(DETAIL_PATH_RE), F.lit(False)) & html_col.isNotNull()


def extract_detail(pages: DataFrame) -> DataFrame:
    """Name, price, area and town key of every single-listing page.

    ``precio``: all text of the price element less every '.', with spaces and
    '€' stripped from both ends. ``metros``: all text of the first span of
    the features block, line feeds stripped from both ends and ' m²'
    removed. Both read as integers; a missing element gives NULL.
    """
    candidates = pages.select("page_id", "url", "html", "fetched_at").filter(
        is_detail_page(F.col("url"), F.col("html"))
    )
    raw = candidates.mapInArrow(html_pages.details_from_batches, _DETAIL_ROW)
    price = F.regexp_replace(F.replace(F.col("precio_text"), F.lit("."), F.lit("")), r"^[ €]+|[ €]+\z", "")
    area = F.replace(F.regexp_replace(F.col("metros_text"), r"^\n+|\n+\z", ""), F.lit(" m²"), F.lit(""))
    return raw.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("nombre_text").alias("nombre"),
        text.parse_int(price).alias("precio"),
        text.parse_int(area).alias("metros"),
        text.town_key(F.col("town_text")).alias("town_key"),
    )

