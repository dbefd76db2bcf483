"""How likely a home's asking price is lower the next time it is seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmoframe.operators.ordering import with_previous, with_running_totals

# Prices are compared with the listing's earlier mean in steps of half a percent, up to 5 %.
STEP, MOST_STEPS = 0.005, 10
# Each fold of listings is judged by the other folds only.
FOLDS = 20
# A situation's own record weighs as much as the overall one once it has this many cases.
OVERALL_WEIGHT = 20.0


def price_drop_forecast(sightings: DataFrame) -> DataFrame:
    """Add ``drop_probability`` to priced sightings (``p_id, page_id, card_pos, fecha_crawl, precio``).

    Asking prices move around a level of their own, so a price above the mean of
    the listing's earlier ones tends to fall. Each sighting's situation is how far
    it lies from that mean; its probability is how often other listings became
    cheaper after the same situation. Listings are split into folds and never
    learn from their own fold, so a listing's later sightings cannot leak into its
    forecasts. Without other listings the probability is one half.
    """
    order = ["fecha_crawl", "page_id", "card_pos"]
    seen = with_running_totals(
        sightings, "p_id", order, {"_sum": F.col("precio").cast("decimal(38,0)"), "_count": F.lit(1).cast("long")}
    )
    earlier = F.try_divide((F.col("_sum") - F.col("precio")).cast("double"), (F.col("_count") - 1).cast("double"))
    above = F.when(earlier > 0, F.col("precio") / earlier - 1)
    steps = F.greatest(F.lit(-MOST_STEPS), F.least(F.lit(MOST_STEPS), F.ceil(F.abs(above) / STEP) * F.signum(above)))
    # First sightings have no earlier mean and form a situation of their own.
    situation = F.coalesce(steps.cast("int"), F.lit(MOST_STEPS + 1))
    fold = F.pmod(F.xxhash64("p_id"), F.lit(FOLDS)).cast("int")
    seen = seen.withColumns({"situation": situation, "fold": fold}).drop("_sum", "_count")
    seen = with_previous(seen, "p_id", order, ["precio", "situation"], "_prev")

    followed = seen.where(F.col("_prev").isNotNull())
    dropped = (F.col("precio") < F.col("_prev.precio")).cast("long")
    record = followed.groupBy("fold", F.col("_prev.situation").alias("situation")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum(dropped).alias("drops")
    )
    rates = _rates_of_other_folds(record)
    return seen.join(F.broadcast(rates), ["fold", "situation"]).select(
        "p_id", "page_id", "card_pos", "fecha_crawl", "precio", "drop_probability"
    )


def _rates_of_other_folds(record: DataFrame) -> DataFrame:
    """``drop_probability`` for each fold and situation: a table of ``FOLDS`` times the number of situations."""
    spark = record.sparkSession
    folds = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    situations = spark.range(-MOST_STEPS, MOST_STEPS + 2).select(F.col("id").cast("int").alias("situation"))
    others = folds.join(record.withColumnRenamed("fold", "_fold"), F.col("fold") != F.col("_fold"))
    overall = others.groupBy("fold").agg(((F.sum("drops") + 1) / (F.sum("cases") + 2)).alias("overall"))
    alike = others.groupBy("fold", "situation").agg(F.sum("drops").alias("drops"), F.sum("cases").alias("cases"))
    grid = folds.crossJoin(situations).join(overall, "fold", "left").join(alike, ["fold", "situation"], "left")
    overall = F.coalesce("overall", F.lit(0.5))
    rate = (F.coalesce("drops", F.lit(0)) + OVERALL_WEIGHT * overall) / (F.coalesce("cases", F.lit(0)) + OVERALL_WEIGHT)
    return grid.select("fold", "situation", rate.alias("drop_probability"))
