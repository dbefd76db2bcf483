"""Order-dependent operators that stay distributed under skew.

A window partitioned by a hot key (one listing on a tenth of all cards, one
landing day holding a third of all pages) sends that whole group to one task.
These operators range-partition on the full ordering instead, so the range
partitioner splits a hot key across many tasks, and then repair what crosses
a partition boundary with a table that has one row per partition.

The per-partition tables have at most ``num_partitions`` rows, a bound fixed
by the caller, so broadcasting them and ordering them in one task is safe.

The range-partitioned rows, tagged with their partition id, are written once
to the shared work folder and both branches (rows and per-partition table)
read that table. Two range shuffles of the same data would each sample their
own bounds, so partition ids would not agree between them; a written table
also keeps them fixed when a lost executor forces a recomputation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmoframe.functions.timestamps import micros_since_epoch
from inmoframe.operators.joins import bounded_broadcast
from inmoframe.sources.tables import materialize

_PART, _LOCAL = "_part", "_local"


# Upper bound on range partitions: keeps the per-partition tables small
# enough to broadcast (one short row per partition).
MAX_RANGE_PARTITIONS = 200_000


def range_partition_count(df: DataFrame) -> int:
    """Partitions for a range shuffle of the written table ``df``, sized from its files.

    An explicitly numbered range shuffle is never split by adaptive
    execution, so the count follows the size of the files divided by the
    advisory partition size, with the cluster's parallelism (its core count)
    as floor so that every core has a part of the work.
    """
    spark = df.sparkSession
    floor = spark.sparkContext.defaultParallelism
    target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    return max(floor, min(MAX_RANGE_PARTITIONS, -(-size // max(target, 1))))


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def _bytes(text: str) -> int:
    """A Spark byte-size setting ('67108864b', '64m', '1g') in bytes."""
    m = re.fullmatch(r"\s*([0-9]+)\s*([bkmgt]?)b?\s*", text.lower())
    return int(m.group(1)) * _UNITS[m.group(2)] if m else 64 << 20


def _sorted_by_range(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    if num_partitions is None:
        # The optimizer's guess for rows that come out of joins or from wide tables is far too
        # high. Written rows have a known size, and the sampling of ranges reads them cheaply.
        df = materialize(df, "unordered")
        num_partitions = range_partition_count(df)
    return (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
    )


def _tagged_by_range(
    df: DataFrame, order: list[Column], num_partitions: int | None, with_local: bool = False
) -> DataFrame:
    """Range-partitioned rows with their partition id (and index within it), written once."""
    s = _sorted_by_range(df, order, num_partitions)
    if with_local:
        s = s.withColumn(
            _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
        )
    return materialize(s, "ordered")


def _partition_table_window() -> Window:
    # Orders the per-partition table (at most num_partitions rows).
    return Window.orderBy(_PART)


def _offsets(tagged: DataFrame) -> DataFrame:
    """Per range partition, the number of rows in all earlier ones."""
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(
                _partition_table_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )


def global_positions(
    df: DataFrame, order: list[Column], pos_col: str = "_pos", num_partitions: int | None = None
) -> DataFrame:
    """Add the zero-based position of every row in the total order ``order``.

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index inside its partition plus the number of rows in all
    earlier partitions. Rows that tie on ``order`` get distinct positions in
    an unspecified order among themselves.
    """
    s = _tagged_by_range(df, order, num_partitions, with_local=True)
    return (
        s.join(F.broadcast(_offsets(s)), _PART, "inner")
        .withColumn(pos_col, F.col("_offset") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_offset")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prev_col: str = "_prev",
    num_partitions: int | None = None,
    pos_col: str | None = None,
) -> DataFrame:
    """Add ``prev_col``: the previous row of the same ``key`` in ``order``, as a struct.

    The struct holds ``key`` and the ``carry`` columns; it is NULL for a key's
    first row. Rows are range-partitioned on ``(key, *order)``, so one key's
    rows may span several partitions; the first row of each partition takes
    the last row of the nearest earlier non-empty partition. ``pos_col``, if
    named, takes each row's position in the whole order, as in ``global_positions``.
    """
    cols = [key, *order]
    s = _tagged_by_range(df, [F.col(c) for c in cols], num_partitions, with_local=pos_col is not None)
    if pos_col is not None:
        s = s.join(F.broadcast(_offsets(s)), _PART).withColumn(pos_col, F.col("_offset") + F.col(_LOCAL)).drop("_offset", _LOCAL)
    row = F.struct(*[F.col(c) for c in [key, *carry]])
    tails = s.groupBy(_PART).agg(F.max_by(row, F.struct(*cols)).alias("_tail"))
    tails = tails.select(
        F.lead(_PART).over(_partition_table_window()).alias(_PART), "_tail"
    ).filter(F.col(_PART).isNotNull())
    within = Window.partitionBy(_PART).orderBy(*cols)
    s = s.withColumn("_lag", F.lag(row).over(within))
    s = s.join(F.broadcast(tails), _PART, "left")
    prev = F.coalesce(F.col("_lag"), F.col("_tail"))
    return s.withColumn(
        prev_col, F.when(prev[key].eqNullSafe(F.col(key)), prev)
    ).drop("_lag", "_tail", _PART)


def with_running_totals(
    df: DataFrame, key: str, order: list[str], totals: dict[str, Column], num_partitions: int | None = None
) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over the key's rows up to this one.

    A key's rows may span several range partitions: the last row of each
    partition holds what its key has summed there, and the next partition's
    first key takes those sums over if it is the same one. ``order`` must tell
    the rows of a key apart.
    """
    cols = [key, *order]
    s = _tagged_by_range(df.withColumns(totals), [F.col(c) for c in cols], num_partitions)
    within = Window.partitionBy(_PART, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumns({name: F.sum(name).over(within) for name in totals})
    tails = s.groupBy(_PART).agg(F.max_by(F.struct(key, *totals), F.struct(*cols)).alias("_tail")).select(_PART, "_tail.*")
    so_far = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    tails = tails.select(_PART, F.struct(key, *[F.sum(name).over(so_far).alias(name) for name in totals]).alias("_before"))
    before = tails.select(F.lead(_PART).over(_partition_table_window()).alias(_PART), "_before").where(F.col(_PART).isNotNull())
    carried = F.col(f"_before.{key}").eqNullSafe(F.col(key))
    s = s.join(F.broadcast(before), _PART, "left")
    return s.withColumns(
        {name: F.col(name) + F.when(carried, F.col(f"_before.{name}")).otherwise(0) for name in totals}
    ).drop("_before", _PART)


def equal_runs(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """The first row of every run of a key's consecutive rows that are equal in ``value``.

    Adds ``run`` (1, 2, ... per key), ``run_rows`` (rows in the run) and ``next_start``
    (the first ``order`` column of the key's next run, NULL for its last).
    """
    rows = with_previous(df, key, order, [value], "_prev", pos_col="_pos")
    starts = rows.where(F.col("_prev").isNull() | ~F.col(f"_prev.{value}").eqNullSafe(F.col(value))).drop("_prev")
    starts = global_positions(starts, [F.col("_pos")], "_run")
    # Runs are numbered over all keys, so a run finds the next one by number, however many its key has.
    following = starts.select(
        (F.col("_run") - 1).alias("_run"), F.col("_pos").alias("_end"),
        F.col(key).alias("_next_key"), F.col(order[0]).alias("_next_start"),
    )
    first = starts.groupBy(key).agg(F.min("_run").alias("_first"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return starts.join(following, "_run", "left").join(first, key).select(
        *df.columns,
        (F.col("_run") - F.col("_first") + 1).alias("run"),
        (F.coalesce("_end", total) - F.col("_pos")).alias("run_rows"),
        F.when(F.col("_next_key") == F.col(key), F.col("_next_start")).alias("next_start"),
    )


def with_running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a timestamp or number. Equal order values always
    land in the same range partition, so "smaller" never crosses a tie.
    """
    key = micros_since_epoch(F.col(order_col)) if _is_timestamp(df, order_col) else F.col(order_col)
    s = _tagged_by_range(df.withColumn("_okey", key), [F.col("_okey")], num_partitions)
    part_max = s.groupBy(_PART).agg(F.max(value_col).alias("_pmax"))
    before = part_max.select(
        _PART,
        F.max("_pmax")
        .over(_partition_table_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_part"),
    )
    within = (
        Window.partitionBy(_PART).orderBy("_okey").rangeBetween(Window.unboundedPreceding, -1)
    )
    s = s.withColumn("_within", F.max(value_col).over(within))
    s = s.join(F.broadcast(before), _PART, "left")
    return s.withColumn(
        out_col,
        F.when(
            F.col("_within").isNull(), F.col("_before_part")
        ).when(F.col("_before_part").isNull(), F.col("_within")).otherwise(
            F.greatest("_within", "_before_part")
        ),
    ).drop("_okey", "_within", "_before_part", _PART)


def _is_timestamp(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("timestamp", "timestamp_ntz")


def lower_median_per_group(
    df: DataFrame, group: str, value: str, out_col: str = "median", num_partitions: int | None = None
) -> DataFrame:
    """Per group, the value at position ``ceil(n / 2)`` in ascending order.

    Exact, and safe for a group holding most of the rows: the values are
    globally sorted by ``(group, value)`` and the target row of each group is
    found by position, so no group is ever gathered into one task.
    """
    vals = df.select(group, value).filter(F.col(value).isNotNull())
    positioned = global_positions(
        vals, [F.col(group).asc_nulls_first(), F.col(value).asc()], "_pos", num_partitions
    )
    stats = positioned.groupBy(group).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    # Positions are unique across the whole table, so the target position
    # alone identifies each group's median row.
    targets = stats.select((F.col("_start") + F.ceil(F.col("_n") / F.lit(2)) - 1).alias("_pos"))
    picked = positioned.join(bounded_broadcast(targets), "_pos", "inner")
    return picked.select(group, F.col(value).alias(out_col))
