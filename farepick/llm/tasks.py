"""Apply Python functions to a text column in size-bounded slices, while the other columns stay in the JVM."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farepick.functions.sql import quoted
from farepick.session import BATCH_SETTING as BATCH_SETTING
from farepick.session import limit_arrow_batch_size

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17
_BYTES_PER_ROW = 32
PACKED_PREFIX = "_own_"

Kernel = Callable[[list[bytes]], Iterable[tuple]]


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(quoted(text_col)).cast("string"), lit("")).cast("binary")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add temporary columns and prefix the original ones to avoid collisions. ``unpack_columns`` restores them."""
    prefixed_cols = (
        col(quoted(name)).alias(PACKED_PREFIX + name) for name in df.columns
    )
    return df.select(
        *prefixed_cols, *(column.alias(name) for name, column in temp_cols.items())
    )


def unpack_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns prefixed by ``packed`` and add ``output_cols``, which replace columns of the same name."""
    original_names = [
        name.removeprefix(PACKED_PREFIX)
        for name in df.columns
        if name.startswith(PACKED_PREFIX)
    ]
    columns = {
        name.lower(): col(quoted(PACKED_PREFIX + name)).alias(name)
        for name in original_names
    }
    return df.select(*(columns | {name: col(name) for name in output_cols}).values())


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about ``n_bytes`` each, without splitting individual texts."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // n_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def apply_text_kernel(
    df: DataFrame, text_col: str, kernel: Kernel, output_ddl: str
) -> DataFrame:
    """Add the columns declared in ``output_ddl``. ``kernel`` maps a batch of UTF-8 texts to one tuple per text."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    result_type = to_arrow_type(schema)

    def evaluate(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(kernel(texts[span].to_pylist())), result_type)
            for span in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    # Expand the struct with a generator so the UDF is evaluated only once, even if its result is filtered downstream.
    results = inline(array(arrow_udf(evaluate, schema)(to_utf8_bytes(text_col))))
    return df.select(*map(quoted, df.drop(*schema.names).columns), results)


class _PickleByValueWrapper:
    """Serializes an object and its class definitions with cloudpickle, and unpickles as the wrapped object."""

    def __init__(self, value: Any):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))
