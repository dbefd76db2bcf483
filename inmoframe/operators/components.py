"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from inmoframe.session import run_folder

# A node with more than this share of all link ends is crowded: there are fewer than 1,000 of them. Their
# links are dealt to that many tasks.
CROWDED_SHARE, CROWDED_PARTS = 1 / 1000, 64


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``), named by its smallest node.

    Alternates two steps that keep components whole: every node's larger
    neighbours, then its smaller ones, are tied to the smallest node around
    it. Links shrink to one star for each component in about log2(nodes)
    rounds. Each round is written to the shared folder, and only its row count
    and checksum reach the driver. Links with a node that holds a large share
    of them stay spread over all tasks.
    """
    links, seen = _stored_with_sum(links.where("a <> b").select("a", "b"))
    while seen[0]:
        links, now = _stored_with_sum(_tied_to_smallest(links, seen[0]))
        if now == seen:
            break
        seen = now
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _tied_to_smallest(links: DataFrame, count: int) -> DataFrame:
    """One round: tie each node's larger neighbours, then its smaller ones, to the smallest node around it."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    tied = _with_least(around, 2 * count)
    larger = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    # A node that is not itself the smallest around stays tied to that one.
    larger = larger.unionByName(tied.where("low < a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
    # Here a node meets its smaller neighbours only; the smallest of a large component has none.
    around = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("centre"), "low")
    tied = around.join(least, F.col("a") == F.col("centre"))
    smaller = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(tied.select("a", F.col("low").alias("b")))
    return smaller.where("a <> b").distinct()


def _with_least(around: DataFrame, count: int) -> DataFrame:
    """``around`` with ``low``, the smallest node among ``a`` and its neighbours ``b``."""
    degrees = around.groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
    crowded = [row.a for row in degrees.where(F.col("degree") > max(count * CROWDED_SHARE, CROWDED_PARTS)).select("a").collect()]
    least = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    if not crowded:
        return around.join(least, F.col("a") == F.col("centre"))
    part = F.when(F.col("a").isin(crowded), F.pmod(F.xxhash64("b"), F.lit(CROWDED_PARTS))).otherwise(F.lit(0))
    parts = F.when(F.col("centre").isin(crowded), F.sequence(F.lit(0), F.lit(CROWDED_PARTS - 1))).otherwise(F.array(F.lit(0)))
    least = least.withColumn("in_part", F.explode(parts))
    return around.withColumn("part", part.cast("int")).join(least, (F.col("a") == F.col("centre")) & (F.col("part") == F.col("in_part")))


def _stored_with_sum(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the shared folder, with their number and an order-free checksum."""
    seen = Observation()
    watched = links.observe(
        seen, F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")
    )
    path = f"{run_folder(links.sparkSession, 'components')}/data"
    watched.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    table = links.sparkSession.read.schema(links.schema).parquet(path)
    return table, (seen.get["links"], seen.get["checksum"])
