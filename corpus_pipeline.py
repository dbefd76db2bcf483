"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, data folder)
and gives the documents it keeps, with their columns; the last gives the packed
pieces. Between the steps the documents are written as Parquet, so a lost
executor costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inmoframe.llm import decontamination, packing, quality, secrets, similarity_join
from inmoframe.session import run_folder
from inmoframe.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.drop_similar(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents packed into training sequences, with their token ids."""
    return packing.packing(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("one of similar documents", keep_one_of_similar),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{run_folder(spark, 'corpus-pipeline')}/stage-{number}"
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
