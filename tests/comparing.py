"""Helpers for comparing Spark results with DuckDB results or other Spark results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "train_offers",
    "test_offers",
    "offer_feed",
    "scored_offers",
    "member_scores",
    "tree_nodes",
    "category_codes",
)
TABLES += ("documents", "pages")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_by_exact_columns(table: pa.Table, columns: list[str]) -> pa.Table:
    sort_keys = [
        name
        for name in columns
        if not (pa.types.is_list(table[name].type) or table[name].type == pa.float64())
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring order.

    Rows are aligned by sorting on the non-list, non-float64 columns, so those columns must uniquely identify each row.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    columns = actual.column_names
    assert sorted(columns) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_by_exact_columns(actual, columns), _sort_by_exact_columns(
        expected, columns
    )
    for name in columns:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(
                right.value_lengths()
            ), f"{name} has lists of other lengths"
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        assert left.is_null().equals(
            right.is_null()
        ), f"{name} has nulls in other places"
        if left.type == pa.float64():
            left = left.drop_null().to_numpy()
            right = right.drop_null().to_numpy()
            np.testing.assert_allclose(
                left,
                right,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"{name} differs"
