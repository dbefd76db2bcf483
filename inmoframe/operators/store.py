"""The listing store: latest state per listing, merged set-wise.

A merge first reduces the incoming valid rows to one per ``p_id``: the row with
the greatest ``(fecha_crawl, page_id, card_pos)``, every column of it, NULLs
included. That row then replaces the stored one unless the stored one is newer.
Because the winner is an order-independent maximum, arrival order, late pages,
batch boundaries and exact repeats cannot change the result, and merging the
same feed twice is a no-op.

Stored ids are unique, so stored rows are only joined, never aggregated; against
a day's small feed the join broadcasts the feed and leaves the snapshot where it
is. ``max_by`` aggregates partially on the map side, so a listing that appears
on a large share of all cards (a sponsored one) is reduced to one candidate per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmoframe.functions.text import TOWN_SENTINEL
from inmoframe.sources.schemas import LISTING_SNAPSHOT, SNAPSHOT_VALUE_COLUMNS


def _order_key(row: str | None = None) -> Column:
    prefix = f"{row}." if row else ""
    return F.struct(*[F.col(prefix + name) for name in ("fecha_crawl", "page_id", "card_pos")])


def _values() -> Column:
    return F.struct(*SNAPSHOT_VALUE_COLUMNS)


def _merged(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each listing's stored row, winning row and number of incoming rows."""
    latest = incoming.groupBy("p_id").agg(
        F.max_by(_values(), _order_key()).alias("_new"), F.count(F.lit(1)).alias("sightings")
    )
    stored = current.select("p_id", _values().alias("_stored"))
    # On equal keys both rows are copies of one card; the incoming copy is taken.
    newer = F.col("_new").isNotNull() & (_order_key("_new") >= _order_key("_stored"))
    known = stored.join(latest, "p_id", "left").select(
        "p_id",
        "_stored",
        F.when(newer, F.col("_new")).otherwise(F.col("_stored")).alias("_w"),
        F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
    )
    added = latest.join(current.select("p_id"), "p_id", "left_anti").select(
        "p_id", F.lit(None).cast(stored.schema["_stored"].dataType).alias("_stored"), F.col("_new").alias("_w"), "sightings"
    )
    return known.unionByName(added)


def latest_rows(incoming: DataFrame) -> DataFrame:
    """The winning row of each listing among incoming ones."""
    latest = incoming.groupBy("p_id").agg(F.max_by(_values(), _order_key()).alias("_new"))
    return latest.select("p_id", *[F.col(f"_new.{name}").alias(name) for name in SNAPSHOT_VALUE_COLUMNS])


def upsert_listings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """New snapshot: insert unseen ids, overwrite known ones by the latest row."""
    return _merged(current, incoming).select("p_id", *[F.col(f"_w.{c}").alias(c) for c in SNAPSHOT_VALUE_COLUMNS])


def merge_change_log(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per merged listing: inserted, updated or unchanged, and its incoming row count."""
    change = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(~F.col("_w").eqNullSafe(F.col("_stored")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return _merged(current, incoming).select("p_id", change.alias("change"), "sightings")


def _known_facts() -> dict[str, Column]:
    """The facts that search and valuation need, NULL where a row does not tell them."""
    return {
        "precio": F.col("precio"),
        "metros": F.nullif(F.col("metros"), F.lit(0)),
        "habitaciones": F.col("habitaciones"),
        "poblacion": F.nullif(F.col("poblacion"), F.lit(TOWN_SENTINEL)),
    }


def fill_gaps(current: DataFrame, sightings: DataFrame) -> DataFrame:
    """Stored listings with each missing fact taken from the latest sighting that tells it.

    Every fact is looked up on its own, so two may come from different
    sightings, older or newer than the stored row. ``filled`` counts the facts
    replaced. What no sighting tells stays as stored.
    """
    facts = _known_facts()
    known = sightings.select("p_id", _order_key().alias("_at"), *[value.alias(name) for name, value in facts.items()])
    latest = known.groupBy("p_id").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_at"))).alias(f"_{name}") for name in facts]
    )
    replaced = {name: value.isNull() & F.col(f"_{name}").isNotNull() for name, value in facts.items()}
    return current.select("p_id", *facts).join(latest, "p_id", "left").select(
        "p_id",
        *[
            F.when(gap, F.col(f"_{name}")).otherwise(F.col(name)).cast(LISTING_SNAPSHOT[name].dataType).alias(name)
            for name, gap in replaced.items()
        ],
        sum((gap.cast("int") for gap in replaced.values()), F.lit(0)).alias("filled"),
    )
