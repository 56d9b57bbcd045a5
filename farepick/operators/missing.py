"""Fill nulls with sentinels, profile missing values, and inject more so that models learn to handle them."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from farepick.functions.sql import aggregate, array_expr, extend, quoted, unpivot
from farepick.operators.draws import (
    DEFAULT_SEED,
    SampleQuota,
    random_key_expr,
    find_sampling_thresholds,
)
from farepick.schema import ID, LABEL, MISSING_NUMBER, MISSING_TEXT, PROFILE, SEARCH_ID

# Minimum fraction of missing values for each numeric feature in training.
MIN_MISSING_SHARE = 0.005
# Computed values within this tolerance of the sentinel are treated as missing.
SENTINEL_TOLERANCE = 1e-9

_UNMASKABLE_COLUMNS = (ID, SEARCH_ID, LABEL, PROFILE.key)


def fill_sentinel_expr(name: str, data_type: DataType) -> str:
    """Return SQL that fills a column's nulls with the sentinel for its type. Booleans and timestamps have none."""
    if isinstance(data_type, NumericType):
        return f"coalesce({quoted(name)}, CAST({MISSING_NUMBER} AS {data_type.simpleString()}))"
    if isinstance(data_type, StringType):
        return f"coalesce({quoted(name)}, '{MISSING_TEXT}')"
    return quoted(name)


def sentinel_to_null_expr(value_expr: str) -> str:
    """Return SQL that converts numbers within ``SENTINEL_TOLERANCE`` of the sentinel to null."""
    return f"IF(abs({value_expr} - ({MISSING_NUMBER})) <= {SENTINEL_TOLERANCE}, NULL, {value_expr})"


def fill_sentinels(df: DataFrame) -> DataFrame:
    """Fill nulls with -1 in numeric columns and "missing" in string columns."""
    return df.selectExpr(
        *(
            f"{fill_sentinel_expr(field.name, field.dataType)} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


def get_maskable_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding keys and the label."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in _UNMASKABLE_COLUMNS
    ]


def profile_missing_values(
    df: DataFrame, fraction: float = MIN_MISSING_SHARE
) -> DataFrame:
    """Return each maskable column's null or sentinel count, ``target`` count (``fraction`` of rows) and shortfall."""
    columns = get_maskable_columns(df)
    present_count_exprs = {
        f"_{i}": f"count_if({quoted(name)} != {MISSING_NUMBER})"
        for i, name in enumerate(columns)
    }
    counts_df = aggregate(df, [], {"n_rows": "count(*)"} | present_count_exprs)
    column_stats = unpivot(
        counts_df,
        dict(zip(columns, present_count_exprs)),
        "column_name",
        "n_present",
        keep=["n_rows"],
    )
    exact_fraction = Fraction(str(fraction))
    target_expr = (
        f"n_rows * {exact_fraction.numerator} div {exact_fraction.denominator}"
    )
    column_stats = extend(
        column_stats, {"n_missing": "n_rows - n_present", "target": target_expr}
    )
    return extend(column_stats, {"shortfall": "greatest(target - n_missing, 0)"}).drop(
        "n_rows"
    )


def inject_missing(
    df: DataFrame, fraction: float = MIN_MISSING_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fill nulls in each maskable column, then mask random values until exactly ``fraction`` of it is missing.

    Columns already at or above the target are not masked further. Each column is sampled independently, and only
    random keys near the sampling threshold are shuffled.
    """
    shortfalls = profile_missing_values(df, fraction).filter("shortfall > 0").collect()
    replacements = {
        name: fill_sentinel_expr(name, df.schema[name].dataType)
        for name in get_maskable_columns(df)
    }
    if shortfalls:
        columns = [row.column_name for row in shortfalls]
        quotas = [SampleQuota(row.shortfall, row.n_present) for row in shortfalls]
        for name, threshold in zip(
            columns,
            find_sampling_thresholds(
                lambda _: _generate_cell_random_keys(df, columns, seed), quotas
            ),
        ):
            sentinel_expr = (
                f"CAST({MISSING_NUMBER} AS {df.schema[name].dataType.simpleString()})"
            )
            is_sampled = (
                f"{random_key_expr(seed, _column_seed(name), ID)} <= {threshold}L"
            )
            replacements[name] = (
                f"IF({is_sampled}, {sentinel_expr}, {replacements[name]})"
            )
    return df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _column_seed(name: str) -> str:
    """Hash a column name into a seed literal, so its random keys do not depend on the table's other columns."""
    return f"{zlib.crc32(name.encode())}L"


def _generate_cell_random_keys(
    df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    present_flags_expr = array_expr(
        f"{quoted(name)} != {MISSING_NUMBER}" for name in columns
    )
    cells_df = df.selectExpr(
        ID, f"posexplode({present_flags_expr}) AS (draw, is_present)"
    ).filter("is_present")
    return cells_df.selectExpr(
        "draw",
        f"{random_key_expr(seed, array_expr(map(_column_seed, columns)) + '[draw]', ID)} AS ticket",
    )
