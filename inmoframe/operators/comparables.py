"""Listings set against each other: fair prices from comparable homes, and homes listed twice."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmoframe.functions import shared_words
from inmoframe.operators.components import components
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.sources.tables import materialize

# Groups of comparable homes, each a part of the one before it.
COMPARABLE_BY = [[], ["poblacion"], ["poblacion", "estatus"]]
# A group's own prices weigh as much as those of the wider group once it has this many.
WIDER_GROUP_WEIGHT = 10.0
# Texts of one town and area that are compared in one task; of two pieces, twice as many.
GROUP_TEXTS = 20_000

# The comparison travels to the executors by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(shared_words)


def fair_prices(listings: DataFrame) -> DataFrame:
    """Estimate the price of every listing with an area from what others ask.

    The estimate is the area times the typical price per square metre (the mean
    of its logarithm) of homes in the same town with the same legal status. Small
    groups lean on the whole town, and towns on the whole table. A listing's own
    price is taken out of each of these means, so it never supports itself. Only
    positive prices teach; with no other one the estimate is NULL.
    """
    homes = listings.where(F.col("metros") > 0).select("p_id", "precio", "metros", "poblacion", "estatus")
    homes = homes.withColumn("_own", F.when(F.col("precio") > 0, F.ln(F.col("precio") / F.col("metros"))))
    own, own_count = F.coalesce("_own", F.lit(0.0)), F.col("_own").isNotNull().cast("long")
    estimated = homes.withColumn("_level", F.lit(None).cast("double"))
    for keys in COMPARABLE_BY:
        groups = homes.groupBy(*keys).agg(F.sum("_own").alias("_sum"), F.count("_own").alias("_count"))
        groups = groups.select(*[F.col(key).alias(f"_{key}") for key in keys], "_sum", "_count")
        same = F.lit(True)
        for key in keys:
            same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
        others_sum, others = F.coalesce("_sum", F.lit(0.0)) - own, F.col("_count") - own_count
        if keys:
            level = (others_sum + WIDER_GROUP_WEIGHT * F.col("_level")) / (others + WIDER_GROUP_WEIGHT)
        else:
            level = F.when(others > 0, F.try_divide(others_sum, others))
        joined = estimated.join(bounded_broadcast(groups), same, "left")
        estimated = joined.withColumn("_level", level).select(*homes.columns, "_level")
    return estimated.select("p_id", "precio", (F.exp("_level") * F.col("metros")).alias("estimated_precio")).withColumn(
        "ratio", F.try_divide(F.col("precio").cast("double"), F.col("estimated_precio"))
    )


def description_words(description: Column) -> Column:
    """The distinct runs of letters and digits in a lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(description), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))


def _check_similarity(min_similarity: float) -> None:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")


def _dealt(homes: DataFrame) -> DataFrame:
    """Texts that may be compared, each town and area sorted together in one task.

    A group of more than ``GROUP_TEXTS`` texts is cut into pieces, and every two
    pieces meet in a task of their own.
    """
    told = homes.where((F.col("metros") > 0) & F.col("poblacion").isNotNull() & F.col("p_id").isNotNull())
    sizes = told.groupBy("poblacion", "metros").agg(F.count(F.lit(1)).alias("size"))
    crowded = F.broadcast(sizes.where(F.col("size") > GROUP_TEXTS))  # fewer than one in GROUP_TEXTS rows
    pieces = F.coalesce(F.ceil(F.col("size") / GROUP_TEXTS).cast("int"), F.lit(1))
    piece = F.pmod(F.xxhash64("p_id"), pieces).cast("int")
    dealt = told.where(F.col("words") != "").join(crowded, ["poblacion", "metros"], "left").select(
        "poblacion", "metros", "p_id", "precio", "words", piece.alias("piece"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other")
    )
    keys = ["poblacion", "metros", "one", "two"]
    dealt = dealt.withColumns({"one": F.least("piece", "other"), "two": F.greatest("piece", "other")})
    return dealt.select(*keys, "piece", "p_id", "precio", "words").repartition(*keys).sortWithinPartitions(*keys, "piece")


def similar_listings(listings: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of listings of one town and area whose descriptions share most words.

    Similarity is the number of shared words over the number of all words of both.
    Each text travels once to the task of its town and area, which compares it
    with all others there; only pairs that are similar enough become rows.
    """
    _check_similarity(min_similarity)
    words = F.concat_ws(" ", description_words(F.col("descripcion")))
    homes = listings.select("p_id", "poblacion", "metros", "precio", words.alias("words"))
    return _dealt(homes).mapInArrow(
        lambda batches: shared_words.pairs_from_batches(batches, min_similarity),
        "p_id_a long, p_id_b long, poblacion string, metros int, precio_a int, precio_b int, similarity double",
    )


def distinct_homes(listings: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """One row per home: listings linked by ``similar_listings``, directly or through others.

    Listings of one town and area with the very same words are one group from the
    start. Only its smallest id is compared with other texts, so an advert posted
    a thousand times costs one comparison, not a million pairs.
    """
    _check_similarity(min_similarity)
    words = F.when((F.col("metros") > 0) & F.col("poblacion").isNotNull(), F.concat_ws(" ", F.array_sort(description_words(F.col("descripcion")))))
    told = listings.select("p_id", "poblacion", "metros", "precio", words.alias("words"))
    # A listing without words is like no other; its own id keeps it apart.
    told = told.withColumn("_own", F.when(F.coalesce("words", F.lit("")) == "", F.col("p_id")))
    cheapest = F.when(F.col("precio").isNotNull(), F.struct("precio", "p_id"))
    alike = told.groupBy("poblacion", "metros", "words", "_own").agg(
        F.min("p_id").alias("p_id"), F.count(F.lit(1)).alias("listings"),
        F.min(cheapest).alias("_cheapest"), F.max("precio").alias("max_precio"),
    )
    alike = materialize(alike.drop("_own"), "alike_texts")
    ties = _dealt(alike.select("p_id", "poblacion", "metros", F.lit(None).cast("int").alias("precio"), "words")).mapInArrow(
        lambda batches: shared_words.ties_from_batches(batches, min_similarity), "a long, b long"
    )
    homes = components(ties)
    homes = alike.drop("words").join(homes.select(F.col("node").alias("p_id"), "component"), "p_id", "left")
    return homes.groupBy(F.coalesce("component", "p_id").alias("home_id"), "poblacion", "metros").agg(
        F.sum("listings").alias("listings"), F.min("_cheapest").alias("_cheapest"), F.max("max_precio").alias("max_precio")
    ).select(
        "home_id", "poblacion", "metros", "listings", F.col("_cheapest.precio").alias("min_precio"), "max_precio",
        F.col("_cheapest.p_id").alias("cheapest_p_id"),
    )
