"""Large tables with one row for each key, kept up to date by small batches.

Rows are dealt to buckets by a hash of their key. A version of the table is a
manifest that says, for each bucket, which folder holds its base rows and which
hold changes made since. A batch adds its own rows as changes and leaves all
other files alone, so its cost follows the batch and not the table. A bucket is
folded, that is its changes are merged into new base rows, once they reach a share
of the base or have piled up. Over time each stored row is thus rewritten
about once for every such share of the table that changes.

Changes of one key may lie in several folders. The merge that combines them
with the base must not depend on their order.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inmoframe.sources import tables

BUCKET = "_bucket"
# Rows of a bucket when the table is first written, and the fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 1_000_000, 16
# A bucket is folded when its changes reach this share of its base, or lie in more than so many folders.
FOLD_SHARE, FOLD_FOLDERS = 0.25, 16


@dataclass
class Manifest:
    """Rows by bucket in each folder that a version of the table consists of."""

    buckets: int
    base: dict[str, dict[int, int]] = field(default_factory=dict)
    changes: dict[str, dict[int, int]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self), sort_keys=True)

    @classmethod
    def from_json(cls, written: str) -> Manifest:
        held = json.loads(written)
        folders = {part: {path: {int(bucket): rows for bucket, rows in counts.items()} for path, counts in held[part].items()} for part in ("base", "changes")}
        return cls(held["buckets"], **folders)

    def due(self) -> set[int]:
        """Buckets whose changes are to be folded."""
        due = set()
        for bucket in {bucket for counts in self.changes.values() for bucket in counts}:
            changed = [counts[bucket] for counts in self.changes.values() if bucket in counts]
            if len(changed) > FOLD_FOLDERS or sum(changed) > FOLD_SHARE * sum(counts.get(bucket, 0) for counts in self.base.values()):
                due.add(bucket)
        return due

    def without(self, buckets: set[int]) -> Manifest:
        def left(part: dict[str, dict[int, int]]) -> dict[str, dict[int, int]]:
            kept = {path: {bucket: rows for bucket, rows in counts.items() if bucket not in buckets} for path, counts in part.items()}
            return {path: counts for path, counts in kept.items() if counts}

        return Manifest(self.buckets, left(self.base), left(self.changes))


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table in ``folder``; ``merge(base, changes)`` gives one row for each ``key``."""

    folder: str
    key: str
    schema: StructType
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    def manifest(self, spark: SparkSession, before: str | None = None) -> Manifest | None:
        """That of the current version, or of the last one whose name sorts before ``before``."""
        version = tables.latest_version_before(spark, self.folder, before) if before else tables.current_version(spark, self.folder)
        return Manifest.from_json(tables.read_text(spark, f"{self.folder}/{version}/manifest.json")) if version else None

    def read(self, spark: SparkSession, version: Manifest | None = None) -> DataFrame | None:
        """One row for each key, in the current version unless another one is given."""
        version = version or self.manifest(spark)
        if version is None:
            return None
        base = self._rows(spark, version.base)
        return self.merge(base, self._rows(spark, version.changes)) if version.changes else base

    def find(self, keys: DataFrame) -> DataFrame | None:
        """The rows of the given keys (in a column named like the table's), reading only their buckets."""
        spark = keys.sparkSession
        version = self.manifest(spark)
        if version is None:
            return None
        numbers = {row[0] for row in keys.select(self._bucket(version.buckets)).distinct().collect()}
        chosen = version.without(set(range(version.buckets)) - numbers)
        return self.read(spark, chosen).join(keys.select(self.key).distinct(), self.key, "left_semi")

    def stored_rows(self, spark: SparkSession, version: Manifest | None) -> DataFrame:
        """Base rows and changes as they lie, possibly several for a key."""
        return self._rows(spark, {**version.base, **version.changes} if version else {})

    def update(self, rows: DataFrame, version: str, initial: DataFrame | None = None) -> None:
        """Add a batch of rows and publish the result as ``version``.

        The batch builds on the version before it, or on ``initial`` if there is
        none. A version that was published before stays as it is.
        """
        spark = rows.sparkSession
        if any(done == version or done.startswith(f"{version}-") for done in tables.published_versions(spark, self.folder)):
            return
        # What a failed attempt left behind is not touched.
        name = f"{version}-{uuid.uuid4().hex[:12]}" if tables.path_exists(spark, f"{self.folder}/{version}") else version
        known = self.manifest(spark, before=version)
        if known is None:
            buckets = max(LEAST_BUCKETS, (initial.count() if initial is not None else 0) // BUCKET_ROWS)
            start = initial if initial is not None else spark.createDataFrame([], self.schema)
            known = Manifest(buckets)
            known.base = self._written(self.merge(start, rows), f"{name}/base", buckets)
        else:
            known.changes |= self._written(rows, f"{name}/changes", known.buckets)
            if due := known.due():
                chosen = known.without(set(range(known.buckets)) - due)
                known = known.without(due)
                known.base |= self._written(self.read(spark, chosen), f"{name}/base", known.buckets)
        tables.write_text(spark, f"{self.folder}/{name}/manifest.json", known.to_json())
        tables.publish(spark, self.folder, name)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _rows(self, spark: SparkSession, folders: dict[str, dict[int, int]]) -> DataFrame:
        # Folders are partitioned by bucket, so only those named in the manifest are read.
        reader = spark.read.schema(StructType([*self.schema.fields]).add(BUCKET, "integer"))
        parts = [reader.parquet(f"{self.folder}/{path}").where(F.col(BUCKET).isin(*counts)) for path, counts in folders.items()]
        return reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], self.schema)]).select(self.schema.names)

    def _written(self, rows: DataFrame, path: str, buckets: int) -> dict[str, dict[int, int]]:
        """Write rows by bucket, and count them by bucket from the files."""
        rows = rows.select(self.schema.names).withColumn(BUCKET, self._bucket(buckets))
        rows.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{self.folder}/{path}")
        written = rows.sparkSession.read.schema(StructType().add(BUCKET, "integer")).parquet(f"{self.folder}/{path}")
        counts = {row[BUCKET]: row["count"] for row in written.groupBy(BUCKET).count().collect()}
        return {path: counts} if counts else {}
