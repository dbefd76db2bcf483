"""Town registry and crawler activations, maintained set-wise.

New ids continue from the largest existing id in a stated order. The new
rows are numbered by ``global_positions`` (range-partitioned), so however
many new rows a batch of requests brings, no single task numbers them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmoframe.operators.joins import bounded_broadcast
from inmoframe.operators.ordering import global_positions

DEFAULT_SPIDER = "propiedades"


def _number_new_rows(new_rows: DataFrame, order: list[Column], existing: DataFrame) -> DataFrame:
    """Give ``new_rows`` ids ``max(existing.id) + 1, 2, ...`` in ``order``."""
    base = F.coalesce(existing.select(F.max("id")).scalar(), F.lit(0))
    positioned = global_positions(new_rows, order, "_pos")
    return positioned.withColumn("id", base + F.col("_pos") + 1).drop("_pos")


def register_municipalities(municipios: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply add-or-rename requests by exact URL; ids and creation times of known towns stay."""
    latest = requests.groupBy("url").agg(
        F.max_by("nombre", "seq").alias("new_name"), F.min("seq").alias("first_seq")
    )
    requested = latest.select("url", "new_name", F.lit(True).alias("_requested"))
    known = municipios.join(requested, "url", "left").select(
        "id",
        F.when(F.col("_requested"), F.col("new_name")).otherwise(F.col("nombre")).alias("nombre"),
        "url",
        "spider_name",
        "created_at",
    )
    fresh = latest.join(municipios.select("url"), "url", "left_anti")
    numbered = _number_new_rows(fresh, [F.col("first_seq").asc()], municipios)
    added = numbered.select(
        "id",
        F.col("new_name").alias("nombre"),
        "url",
        F.lit(DEFAULT_SPIDER).alias("spider_name"),
        F.localtimestamp().alias("created_at"),
    )
    return known.unionByName(added)


def activation_pairs(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "spider_name", F.coalesce(F.col("spider_name"), F.lit(DEFAULT_SPIDER))
    )


def refused_activations(requests: DataFrame, municipios: DataFrame) -> DataFrame:
    """Requests naming a municipality that does not exist."""
    ids = municipios.select(F.col("id").alias("municipio_id"))
    return activation_pairs(requests).join(bounded_broadcast(ids), "municipio_id", "left_anti")


def activate_municipalities(
    start_urls: DataFrame, municipios: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add each requested (municipality, crawler) pair not yet active; keep existing rows."""
    ids = municipios.select(F.col("id").alias("municipio_id"))
    accepted = activation_pairs(requests).join(bounded_broadcast(ids), "municipio_id", "left_semi")
    pairs = accepted.groupBy("municipio_id", "spider_name").agg(F.min("seq").alias("first_seq"))
    fresh = pairs.join(start_urls.select("municipio_id", "spider_name"), ["municipio_id", "spider_name"], "left_anti")
    numbered = _number_new_rows(fresh, [F.col("first_seq").asc()], start_urls)
    added = numbered.select("id", "municipio_id", "spider_name", F.localtimestamp().alias("created_at"))
    return start_urls.select("id", "municipio_id", "spider_name", "created_at").unionByName(added)


def insert_new_urls(municipios: DataFrame, urls: DataFrame, spider_name: str = DEFAULT_SPIDER) -> DataFrame:
    """Register unseen URLs (one-column ``url`` table) with no name; known rows stay."""
    fresh = urls.select("url").filter(F.col("url").isNotNull()).distinct().join(
        municipios.select("url"), "url", "left_anti"
    )
    numbered = _number_new_rows(fresh, [F.col("url").asc()], municipios)
    added = numbered.select(
        "id",
        F.lit(None).cast("string").alias("nombre"),
        "url",
        F.lit(spider_name).alias("spider_name"),
        F.localtimestamp().alias("created_at"),
    )
    return municipios.select("id", "nombre", "url", "spider_name", "created_at").unionByName(added)


def delete_municipalities(municipios: DataFrame, start_urls: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the municipalities in ``ids`` (column ``id``) and their activations."""
    gone = bounded_broadcast(ids.select("id").distinct())
    towns = municipios.join(gone, "id", "left_anti")
    acts = start_urls.join(gone.withColumnRenamed("id", "municipio_id"), "municipio_id", "left_anti")
    return towns, acts
