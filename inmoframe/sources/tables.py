"""Readers for the stored tables and publishing writers.

Every reader passes the declared schema. Writers never overwrite an input:
a new table version goes to a fresh folder and is published by adding a
marker file once the write has committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one stored Parquet table with its declared schema.

    ``spread=True`` is for tables that feed CPU-heavy row work (text rules,
    page parsing): see ``spread_input``.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it arrives in too few splits.

    A Parquet file with one row group is read by one task, and every narrow
    step after it then runs on one core. Large inputs arrive in many splits
    and are returned unchanged (no shuffle); only a scan with fewer splits
    than the default parallelism is redistributed round-robin.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def scan_listings(
    spark: SparkSession, path: str, fmt: str = "parquet", jdbc_options: dict[str, str] | None = None
) -> DataFrame:
    """Read a listing snapshot stored as Parquet, as a CSV export, or in a database table.

    The CSV export has a header row; an empty field is NULL for numbers and
    timestamps. For ``fmt="jdbc"``, ``path`` is the table name and
    ``jdbc_options`` carries the connection options (``url``, ``user``,
    ``driver``...); the database's driver jar must be on the classpath. Every
    format yields the declared snapshot types.
    """
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").options(**(jdbc_options or {})).option("dbtable", path).load()
        return raw.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LISTING_SNAPSHOT.fields]
        )
    reader = spark.read.schema(schemas.LISTING_SNAPSHOT)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        rows = (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
        # CSV writes an empty text like a missing one; these columns are never missing.
        texts = {name: F.when(F.col(name).isNull(), "").otherwise(F.col(name)) for name in schemas.SNAPSHOT_TEXTS}
        return rows.withColumns(texts)
    raise ValueError(f"unknown snapshot format: {fmt}")


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Export a snapshot as CSV with a header row (the reverse of ``scan_listings``)."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


# -- publishing ---------------------------------------------------------------

PUBLISHED_DIR = "_published"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file in any store that Spark reaches."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make ``table_dir/version`` the current version of the table.

    Publishing adds an empty marker file whose name sorts after every earlier
    marker; nothing is renamed or deleted, so a reader sees either the old or
    the new version and a crash never leaves the table without one.
    """
    stamp = f"{time.time_ns():020d}"
    fs, marker = _hadoop_fs(spark, f"{table_dir}/{PUBLISHED_DIR}/{stamp}@{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    fs, folder = _hadoop_fs(spark, f"{table_dir}/{PUBLISHED_DIR}")
    if not fs.exists(folder):
        return None
    names = [str(st.getPath().getName()) for st in fs.listStatus(folder)]
    names = [n for n in names if "@" in n]
    if not names:
        return None
    return max(names).split("@", 1)[1]


def published_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Every version ever published for the table, without repeats."""
    fs, folder = _hadoop_fs(spark, f"{table_dir}/{PUBLISHED_DIR}")
    if not fs.exists(folder):
        return []
    names = [str(st.getPath().getName()) for st in fs.listStatus(folder)]
    return sorted({n.split("@", 1)[1] for n in names if "@" in n})


def latest_version_before(spark: SparkSession, table_dir: str, version: str) -> str | None:
    """The published version whose name sorts last among those before ``version``.

    Streaming jobs name versions by zero-padded batch id, so this is the
    output of the previous committed batch, even when ``version`` itself is
    being replayed after it was published.
    """
    earlier = [v for v in published_versions(spark, table_dir) if v.split("-")[0:2] < version.split("-")[0:2]]
    return earlier[-1] if earlier else None


def write_version(
    df: DataFrame,
    table_dir: str,
    version: str,
    fmt: str = "parquet",
    publish_when_done: bool = True,
) -> str:
    """Write ``df`` as a new version folder and publish it once committed.

    A version folder is never overwritten. A version that was published before
    stays as it is, and so does what is current: replaying an old batch does not
    bring its state back. A folder left half-written by a failed attempt is left
    alone while the data goes to a fresh sibling folder.
    """
    spark = df.sparkSession
    if publish_when_done:
        for done in published_versions(spark, table_dir):
            if done == version or done.startswith(f"{version}-"):
                return f"{table_dir}/{done}"
    name = version
    if path_exists(spark, f"{table_dir}/{name}"):
        if not path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            name = f"{version}-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").format(fmt).save(f"{table_dir}/{name}")
    else:
        df.write.mode("errorifexists").format(fmt).save(f"{table_dir}/{name}")
    if publish_when_done:
        publish(spark, table_dir, name)
    return f"{table_dir}/{name}"


def read_current(
    spark: SparkSession, table_dir: str, schema=None, fmt: str = "parquet"
) -> DataFrame | None:
    version = current_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(f"{table_dir}/{version}")


def materialize_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written.

    The count is observed during the write, so it costs no extra job.
    """
    from pyspark.sql import Observation

    from inmoframe.session import run_folder

    path = f"{run_folder(df.sparkSession, name)}/data"
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the input only
    once (an eager checkpoint runs it twice: once to count, once to save).
    """
    from inmoframe.session import run_folder

    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
