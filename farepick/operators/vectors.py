"""Feature vectors packed into a single array column.

Every shuffle, sort and join copies rows field by field, and Spark disables whole-stage code generation above 100
fields. Features are therefore kept in one array and expanded into separate columns only when a table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import BinaryType, DataType

from farepick.functions.batches import to_binary_array, to_matrix, to_matrix_parts
from farepick.functions.sql import array_expr, extend, quoted
from farepick.schema import BOOLEAN, DOUBLE, MISSING_NUMBER
from farepick.session import limit_arrow_batch_size
from farepick.sources.workspace import materialize

FEATURES = "features"


def double_array_expr(columns: Iterable[str]) -> str:
    """Build a SQL array expression from numeric or boolean columns cast to double."""
    return array_expr(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)


def get_column_types(df: DataFrame, columns: Iterable[str]) -> dict[str, DataType]:
    """Return the data types of ``columns``, in the order given."""
    types = {field.name: field.dataType for field in df.schema}
    return {name: types[name] for name in columns}


def doubles_to_bytes(array_sql: str) -> Column:
    """Serialize equal-length arrays of doubles to binary. Nulls are not supported."""

    def pack(arrays: pa.Array) -> pa.Array:
        return to_binary_array(to_matrix(arrays))

    return arrow_udf(pack, "binary")(expr(array_sql))


class VectorParts(NamedTuple):
    """Vectors whose ``features`` column is a struct of consecutive slices: arrays, then binary-encoded doubles.

    ``elements`` holds the SQL expressions for the leading features, which are those stored in the arrays.
    """

    rows: DataFrame
    elements: Sequence[str]


class UnencodedVectors(NamedTuple):
    """Keys and vector parts whose categorical features are still strings.

    Tasks call ``finish`` to encode a batch into vectors. For rows that are sent to Python workers anyway, this avoids
    a separate JVM-Python round trip just for categorical encoding.
    """

    rows: DataFrame
    finish: Callable[[pa.RecordBatch], pa.Array]


class VectorLocations(NamedTuple):
    """References to stored vectors. ``features`` holds only their locations, so selecting rows moves no vector data.

    Sort the selected rows with ``in_file_order``; each task can then call ``fetch`` to load its batches' vectors.
    """

    rows: DataFrame
    in_file_order: Callable[[DataFrame], DataFrame]
    fetch: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class FeatureVectors:
    """A DataFrame ``rows`` with a ``features`` array; ``types`` lists its elements' names and storage types in order.

    An element is missing if it is null or ``MISSING_NUMBER``. When ``rows`` is expensive to compute, ``offers`` can
    provide a cheaper DataFrame with the same keys, and ``parts`` the same vectors in a format that transfers to
    Python faster.
    """

    rows: DataFrame
    types: Mapping[str, DataType]
    offers: DataFrame | None = None
    parts: VectorParts | None = None
    addresses: VectorLocations | None = None
    uncoded: UnencodedVectors | None = None

    @classmethod
    def of(cls, df: DataFrame, feature_cols: Sequence[str]) -> FeatureVectors:
        """Assemble ``feature_cols`` into the feature array, preserving the other columns."""
        other_cols = [quoted(name) for name in df.columns if name not in feature_cols]
        return cls(
            df.selectExpr(
                *other_cols, f"{double_array_expr(feature_cols)} AS {FEATURES}"
            ),
            get_column_types(df, feature_cols),
        )

    def appended(self, array_sql: str, types: Mapping[str, DataType]) -> FeatureVectors:
        """Append the elements of a SQL array expression as additional features."""
        return FeatureVectors(
            extend(self.rows, {FEATURES: f"concat({FEATURES}, {array_sql})"}),
            {**self.types, **types},
        )

    @property
    def names(self) -> list[str]:
        """The sorted feature names. All stored and exported formats use this order."""
        return sorted(self.types)

    @property
    def keys(self) -> list[str]:
        """The names of all columns except the feature array."""
        return [name for name in self.rows.columns if name != FEATURES]

    @property
    def for_tasks(self) -> DataFrame:
        """The input DataFrame for Python tasks, which decode its features with ``to_matrix_parts``."""
        return self.parts.rows if self.parts else self.rows

    def places(self, names: Iterable[str]) -> list[int]:
        """Return the array indices of the given features."""
        index_by_name = {name: index for index, name in enumerate(self.types)}
        return [index_by_name[name] for name in names]

    def filled_array(self, names: Sequence[str]) -> str:
        """Build a SQL array of the given features. Numeric nulls become ``MISSING_NUMBER``; boolean nulls stay null."""
        boolean_indices = self.places(
            name for name in names if self.types[name] == BOOLEAN
        )
        fill_expr = f"IF(array_contains({array_expr([-1, *boolean_indices])}, place), NULL, {MISSING_NUMBER}D)"
        return f"transform({array_expr(self.places(names))}, place -> coalesce({FEATURES}[place], {fill_expr}))"

    def with_columns(self, names: Sequence[str]) -> FeatureVectors:
        """Add the given features as columns in their storage types, filling numeric nulls with ``MISSING_NUMBER``."""
        indices, parts = self.places(names), None
        if self.parts and all(index < len(self.parts.elements) for index in indices):
            columns = self._typed(
                names, [self.parts.elements[index] for index in indices]
            )
            parts = self.parts._replace(rows=self.parts.rows.selectExpr("*", *columns))
        columns = self._typed(names, [f"get({FEATURES}, {index})" for index in indices])
        return FeatureVectors(
            self.rows.selectExpr("*", *columns), self.types, parts=parts
        )

    def _typed(self, names: Sequence[str], elements: Sequence[str]) -> list[str]:
        keys, columns = self.keys, []
        for name, element in zip(names, elements):
            data_type = self.types[name]
            value_expr = (
                element
                if data_type == BOOLEAN
                else f"coalesce({element}, {MISSING_NUMBER}D)"
            )
            cast_expr = (
                value_expr
                if data_type == DOUBLE
                else f"CAST({value_expr} AS {data_type.simpleString()})"
            )
            if name not in keys:
                columns.append(f"{cast_expr} AS {quoted(name)}")
        return columns

    def table(self) -> DataFrame:
        """Return a DataFrame with the key columns followed by one column per feature."""
        return self.with_columns(self.names).rows.drop(FEATURES)

    def stashed(self) -> FeatureVectors:
        """Materialize the vectors in a temporary table for reuse during training and scoring.

        Each array is serialized to one binary value, which is much faster to write and read in Parquet than individual
        elements. SQL cannot access the elements afterwards, so call ``with_columns`` first.
        """
        if self.rows.schema[FEATURES].dataType == BinaryType():
            return self
        limit_arrow_batch_size(self.rows.sparkSession)
        keys = self.keys

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.hstack(to_matrix_parts(batch.column(FEATURES)))
                yield batch.select(keys).append_column(
                    FEATURES, to_binary_array(matrix)
                )

        serialized = self.for_tasks.mapInArrow(
            serialize_batches,
            self.rows.drop(FEATURES).schema.add(FEATURES, BinaryType()),
        )
        return FeatureVectors(materialize(serialized), self.types)
