"""Intermediate tables of corpus jobs in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from inmoframe.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then repeat nothing after the loss of an executor, and every
    reader sees the same rows. Compressed harder than Spark's default because
    these tables carry token ids and hashes.
    """
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(nullable(df.schema)).parquet(path)


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every column nullable, as files are read."""
    return T.StructType([T.StructField(field.name, field.dataType) for field in schema])
