"""Named jobs: each applies one corpus operator to a whole stored table.

``data_dir`` holds one Parquet table each for ``documents``, ``pages``,
``benchmark``, ``labels`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inmoframe.llm import conversations, decontamination, near_copies, quality, secrets, source_divergence
from inmoframe.llm import main_text as articles
from inmoframe.llm import packing as packs
from inmoframe.llm import similarity_join as similarity
from inmoframe.llm import token_counts as counts
from inmoframe.llm import token_files as files
from inmoframe.llm import toxicity as toxic
from inmoframe.sources.tables import spread_input, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, spread over the cores when it has fewer splits than they are."""
    return spread_input(spark.read.parquet(table_path(data_dir, name)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_scan(table(spark, data_dir, "documents"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packs.packing(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token-id files and read back."""
    return files.token_files(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_rules(table(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract_main_text(table(spark, data_dir, "pages"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return counts.token_counts(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or slightly changed."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.find_benchmark_passages(table(spark, data_dir, "documents"), benchmark)


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of similar texts and number of similar documents of every document."""
    return similarity.join_similar(table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text with legal turns."""
    return conversations.format_chats(table(spark, data_dir, "conversations"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxic.score_toxicity(table(spark, data_dir, "documents"), labels)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.audit_sources(table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near copies among all documents, and which document of each stays."""
    return near_copies.find_near_copies(table(spark, data_dir, "documents"))
