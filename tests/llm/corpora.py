"""Helpers for building small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farepick.functions.sql import create_literal_df


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_literal_df(
        spark,
        rows,
        {field.name: field.dataType for field in StructType.fromDDL(schema)},
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add map columns, which Spark cannot compare or hash, and a string ``note`` column."""
    return df.selectExpr(
        "*", *(f"map('x', 1) AS `{name}`" for name in column_names), "'kept' AS note"
    )


def by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def random_words(seed: int, n_words: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
