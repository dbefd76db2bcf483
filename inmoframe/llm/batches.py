"""Small helpers for row work in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

def arrow_schema(schema: T.StructType) -> pa.Schema:
    """The Arrow form of a Spark schema, for building result batches."""
    return to_arrow_schema(schema)


def text_column(df: DataFrame, name: str = "text") -> Column:
    """The text with null read as the empty string."""
    return F.coalesce(df[name].cast("string"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A result batch from row tuples in schema order."""
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)], schema=schema
    )


def remembered(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, made once in each Python worker.

    A worker serves many tasks, but functions that travel by value get fresh
    globals with each of them, so what should last is kept in a module of its own.
    """
    memory = sys.modules.setdefault("inmoframe_worker_memory", ModuleType("inmoframe_worker_memory"))
    if key not in (held := memory.__dict__.setdefault("held", {})):
        held[key] = make()
    return held[key]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows with equal first ``keys`` columns, as (key, rows).

    The input must arrive sorted by these columns. Only one group is held at a
    time, so callers bound the group size before the shuffle.
    """
    current, rows = None, []
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if row[:keys] != current:
                if rows:
                    yield current, rows
                current, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield current, rows
