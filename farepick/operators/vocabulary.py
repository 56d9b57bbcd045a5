"""Categorical encoding with a vocabulary: a lookup table of ``column_name``, ``category`` and ``code``.

Categories are matched as exact strings, with numbers in decimal form. Nulls and missing-value sentinels are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.types import NumericType

from farepick.functions.batches import to_list_array, blocked_transpose
from farepick.functions.sql import (
    aggregate,
    array_expr,
    extend,
    is_in,
    quoted,
    create_literal_df,
    unpivot,
    text_literal,
)
from farepick.operators.ordering import add_row_numbers
from farepick.operators.skew import skew_safe_join
from farepick.schema import CATEGORICAL_COLUMNS, MISSING_NUMBER, MISSING_TEXT, STRING
from farepick.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
PACKED_CATEGORIES_COLUMN = "_line"

Encoder = Callable[[pa.Array], pa.Array]

_ENTRY_KEYS = ["column_name", "category"]
_BYTES_PER_ENTRY = 100
# These bytes never occur in valid UTF-8, so packed values need no escaping.
_BETWEEN, _NULL = b"\xff", b"\xfe"


def _get_sentinel(df: DataFrame, column: str) -> str:
    return (
        str(MISSING_NUMBER)
        if isinstance(df.schema[column].dataType, NumericType)
        else MISSING_TEXT
    )


def build_category_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column that casts it to a string and replaces the missing-value sentinel with null."""
    exprs = {}
    for name in columns:
        cast_expr = f"CAST({quoted(name)} AS STRING)"
        exprs[name] = (
            f"IF({cast_expr} = '{_get_sentinel(df, name)}', NULL, {cast_expr})"
        )
    return exprs


def _unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot(df, build_category_exprs(df, columns), *_ENTRY_KEYS)


def _get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null categories of each column.

    Deduplicates on the column index, because column names are much longer than most category values.
    """
    exprs = build_category_exprs(df, columns)
    exploded_df = df.selectExpr(
        f"posexplode({array_expr(exprs.values())}) AS (_place, category)"
    )
    entries = exploded_df.filter("category IS NOT NULL").distinct()
    return entries.selectExpr(
        f"{array_expr(map(text_literal, exprs))}[_place] AS column_name", "category"
    )


def _assign_codes(entries: DataFrame) -> DataFrame:
    return extend(
        add_row_numbers(materialize(entries), "column_name", ["category"], "code"),
        {"code": "CAST(code AS INT)"},
    )


def fit_vocabulary(
    offers: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Assign zero-based codes to each column's categories in lexicographic order, using a single scan."""
    return _assign_codes(_get_distinct_categories(offers, columns))


def build_new_vocabulary_entries(
    vocabulary: DataFrame,
    offers: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return vocabulary entries for unseen categories, with codes starting after each column's current maximum."""
    unseen_df = _assign_codes(
        _get_distinct_categories(offers, columns).join(
            vocabulary, _ENTRY_KEYS, "left_anti"
        )
    )
    existing_df = vocabulary.filter(is_in("column_name", columns))
    # One row per requested column, so the broadcast size is bounded.
    code_offsets = broadcast(
        aggregate(existing_df, ["column_name"], {"first_free": "max(code) + 1"})
    )
    return unseen_df.join(code_offsets, "column_name", "left").selectExpr(
        *_ENTRY_KEYS, "code + coalesce(first_free, 0) AS code"
    )


class PackedCategories(NamedTuple):
    """Categorical ``columns``, their missing-value sentinels (``markers``) and packing expressions (``selected``)."""

    columns: tuple[str, ...]
    markers: tuple[str, ...]
    selected: tuple[str, str]


def pack_categories(df: DataFrame, columns: Sequence[str]) -> PackedCategories:
    """Build the expressions that pack ``columns`` into the binary ``PACKED_CATEGORIES_COLUMN``.

    Packing avoids copying and transferring each string separately. The categories are also selected as an array,
    which Spark evaluates only if a column's vocabulary is too large to broadcast.
    """
    delimiter_expr, null_expr = (
        f"CAST(X'{token.hex()}' AS STRING)" for token in (_BETWEEN, _NULL)
    )
    values_sql = ", ".join(
        f"coalesce(CAST({quoted(name)} AS STRING), {null_expr})" for name in columns
    )
    packed_expr = f"CAST(concat_ws({delimiter_expr}, {values_sql}) AS BINARY)"
    categories_expr = array_expr(build_category_exprs(df, columns).values())
    sentinels = tuple(_get_sentinel(df, name) for name in columns)
    return PackedCategories(
        tuple(columns),
        sentinels,
        (
            f"{packed_expr} AS {PACKED_CATEGORIES_COLUMN}",
            f"{categories_expr} AS _categories",
        ),
    )


def apply_vocabulary(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace categories with their codes. Missing and unseen values map to the missing-value sentinel."""
    passthrough_columns = [quoted(name) for name in df.columns if name not in columns]
    packed = pack_categories(df, columns)
    code_exprs = {
        name: f"get(_codes, {index}) AS {quoted(name)}"
        for index, name in enumerate(columns)
    }
    encoded_df = encode_array(
        df.selectExpr(*passthrough_columns, *packed.selected),
        "_codes",
        packed,
        vocabulary,
        max_broadcast_bytes,
    )
    return encoded_df.selectExpr(
        *(code_exprs.get(name, quoted(name)) for name in df.columns)
    )


def encode_array(
    df: DataFrame,
    output_column: str,
    packed: PackedCategories,
    vocabulary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Encode the ``packed`` categories and add the resulting array of codes as ``output_column``.

    The smallest vocabularies, up to ``max_broadcast_bytes`` in total, are broadcast and applied in one pass, because
    a join per column would copy every row dozens of times. Each remaining column uses a salted join.
    """
    broadcast_columns, encode = _get_cached_encoder(
        vocabulary, packed.columns, packed.markers, max_broadcast_bytes
    )
    encoded_df = df.withColumn(
        "_found", arrow_udf(encode, "array<int>")(PACKED_CATEGORIES_COLUMN)
    )
    non_broadcast_columns = {
        index: name
        for index, name in enumerate(packed.columns)
        if name not in broadcast_columns
    }
    for index, name in non_broadcast_columns.items():
        entries = vocabulary.filter(f"column_name = {text_literal(name)}")
        entries = entries.selectExpr("category AS _category", "code AS _code")
        join_key = {"_category": f"_categories[{index}]"}
        encoded_df = skew_safe_join(
            extend(encoded_df, join_key),
            entries,
            ["_category"],
            keys_from=extend(df, join_key),
        )
        update_expr = f"transform(_found, (code, place) -> IF(place = {index}, coalesce(_code, code), code))"
        encoded_df = extend(encoded_df, {"_found": update_expr}).drop(
            "_category", "_code"
        )
    return extend(encoded_df, {output_column: "_found"}).drop("_found", "_categories")


def build_task_encoder(
    packed: PackedCategories, vocabulary: DataFrame
) -> Encoder | None:
    """Return the task-side equivalent of ``encode_array``, as a function of ``PACKED_CATEGORIES_COLUMN``.

    Returns None if any column's vocabulary is too large to broadcast and requires a join.
    """
    broadcast_columns, encode = _get_cached_encoder(
        vocabulary, packed.columns, packed.markers, MAX_BROADCAST_BYTES
    )
    return encode if len(broadcast_columns) == len(packed.columns) else None


@lru_cache(maxsize=4)
def _get_cached_encoder(
    vocabulary: DataFrame,
    columns: Sequence[str],
    sentinels: Sequence[str],
    max_bytes: int,
) -> tuple[list[str], Encoder]:
    """Size and broadcast a loaded vocabulary once, reusing the encoder across tables and micro-batches."""
    broadcast_columns = _select_columns_within_budget(vocabulary, columns, max_bytes)
    return broadcast_columns, _build_broadcast_encoder(
        vocabulary, columns, sentinels, broadcast_columns
    )


def _select_columns_within_budget(
    vocabulary: DataFrame, columns: Sequence[str], max_bytes: int
) -> list[str]:
    """Return the columns whose combined vocabulary size fits within ``max_bytes``, smallest first."""
    size_agg = {"n_bytes": f"sum(octet_length(category) + {_BYTES_PER_ENTRY})"}
    entries = vocabulary.filter(is_in("column_name", columns))
    sizes = dict.fromkeys(columns, 0) | dict(
        aggregate(entries, ["column_name"], size_agg).collect()
    )
    sorted_columns = sorted(columns, key=sizes.get)
    return [
        name
        for name, total in zip(
            sorted_columns, np.cumsum([sizes[name] for name in sorted_columns])
        )
        if total <= max_bytes
    ]


def _build_broadcast_encoder(
    vocabulary: DataFrame,
    columns: Sequence[str],
    sentinels: Sequence[str],
    broadcast_columns: Sequence[str],
) -> Encoder:
    """Broadcast the vocabularies of ``broadcast_columns`` and return a function mapping packed rows to code arrays."""
    entries = (
        vocabulary.filter(is_in("column_name", broadcast_columns))
        .select(*_ENTRY_KEYS, "code")
        .toArrow()
    )
    mappings: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, category, code in zip(*entries.to_pydict().values()):
        mappings[name][category] = code
    for mapping, sentinel in zip(mappings.values(), sentinels):
        mapping[sentinel] = mapping.get(None, MISSING_NUMBER)
    broadcast_mappings = vocabulary.sparkSession.sparkContext.broadcast(
        list(mappings.values())
    )

    def encode(packed_rows: pa.Array) -> pa.Array:
        dict_array = (
            pc.split_pattern(packed_rows, _BETWEEN).flatten().dictionary_encode()
        )
        categories = [
            None if value == _NULL else value.decode()
            for value in dict_array.dictionary.to_pylist()
        ]
        dict_indices = blocked_transpose(
            dict_array.indices.to_numpy().reshape(len(packed_rows), len(columns))
        )
        codes = np.empty_like(dict_indices)
        for column_index, mapping in enumerate(broadcast_mappings.value):
            used_indices = np.flatnonzero(np.bincount(dict_indices[column_index]))
            code_lookup = np.empty(len(categories), dtype=np.int32)
            code_lookup[used_indices] = [
                mapping.get(categories[index], MISSING_NUMBER)
                for index in used_indices.tolist()
            ]
            codes[column_index] = code_lookup.take(dict_indices[column_index])
        return to_list_array(codes.T)

    return encode


def build_coverage_report(
    offers: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Report each column's row counts for known, missing and unseen values, and its most frequent unseen value."""
    counts = aggregate(
        _unpivot_categories(offers, columns), _ENTRY_KEYS, {"n": "count(*)"}
    ).join(vocabulary, _ENTRY_KEYS, "left")
    is_unseen = "category IS NOT NULL AND code IS NULL"
    agg_exprs = {
        "n_known": "sum(IF(code IS NOT NULL, n, 0))",
        "n_missing": "coalesce(sum(IF(category IS NULL, n, 0)), 0)",
        "n_unseen": f"sum(IF({is_unseen}, n, 0))",
        "n_unseen_values": f"count_if({is_unseen})",
        "top_unseen": f"min(IF({is_unseen}, struct(-n, category), NULL)).category",
    }
    return aggregate(_add_placeholder_rows(counts, columns), ["column_name"], agg_exprs)


def estimate_category_counts(
    offers: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Estimate each column's cardinality to about 1%, using HyperLogLog sketches that shuffle a few KB per task."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch_expr = "hll_sketch_agg(nvl2(category, xxhash64(category), NULL), 14)"
    agg_exprs = {
        "n_values": "count(category)",
        "approx_distinct": f"hll_sketch_estimate({sketch_expr})",
    }
    values_df = _add_placeholder_rows(
        _unpivot_categories(offers, columns).filter("category IS NOT NULL"), columns
    )
    return extend(
        aggregate(values_df, ["column_name"], agg_exprs),
        {"fits_16_bits": f"approx_distinct <= {2**15}"},
    )


def _add_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row per column with only ``column_name`` set, so that columns without values are still reported."""
    placeholder_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], {"column_name": STRING}
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)
