"""Data quality reports on raw offers and prepared features, used to catch problems before training."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farepick.functions.sql import (
    aggregate,
    array_expr,
    extend,
    quoted,
    text_literal,
    union_all,
)
from farepick.operators.missing import SENTINEL_TOLERANCE, sentinel_to_null_expr
from farepick.operators.skew import SkewDetector
from farepick.operators.vectors import FEATURES, FeatureVectors
from farepick.schema import ID, LABEL, MISSING_NUMBER, SEARCH_ID

_CONTEXT_COLUMNS = ("profileId", "companyID", "requestDate")
_AUDIT_FAILURE_CONDITIONS = {
    "no_booking": "n_booked = 0",
    "several_bookings": "n_booked > 1",
    "missing_context": "missing_context",
    "mixed_context": "mixed_context",
}
_CONSTANT_CHECK_ROWS = 1_000
_COLUMNS_PER_SCAN = 32
_FEATURE_TOTALS_SCHEMA = "place bigint, n_rows bigint, n_values bigint, total double, lowest double, highest double"


def audit_searches(offers: DataFrame) -> DataFrame:
    """Check that each search has one booking, traveller, company and request time, as features and training assume.

    Duplicate offers are detected by a 128-bit fingerprint to avoid shuffling the wide rows.
    """
    content_cols = [
        quoted(name)
        for name in offers.columns
        if name not in (ID, SEARCH_ID, LABEL, *_CONTEXT_COLUMNS)
    ]
    hashed = extend(
        offers,
        {
            "_first_half": _row_hash_expr(content_cols, 1),
            "_second_half": _row_hash_expr(content_cols, 2),
        },
    )
    count_aggs = {"copies": "count(*)", "booked": f"count_if({LABEL} = 1)"}
    deduped = aggregate(
        hashed,
        [SEARCH_ID, *_CONTEXT_COLUMNS, "_first_half", "_second_half"],
        count_aggs,
    )
    checks = {
        "n_offers": "sum(copies)",
        "n_booked": "sum(booked)",
        "n_repeats": "sum(copies - 1)",
        "missing_context": " OR ".join(
            f"count({name}) < count(*)" for name in _CONTEXT_COLUMNS
        ),
        "mixed_context": " OR ".join(
            f"(count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name})))"
            for name in _CONTEXT_COLUMNS
        ),
    }
    return extend(
        aggregate(deduped, [SEARCH_ID], checks),
        {"is_sound": f"NOT ({' OR '.join(_AUDIT_FAILURE_CONDITIONS.values())})"},
    )


def _row_hash_expr(columns: Sequence[str], seed: int) -> str:
    """Build a row hash expression. ``xxhash64`` skips nulls, so the null mask is hashed as well."""
    return f"xxhash64({seed}, {array_expr(f'{name} IS NULL' for name in columns)}, {', '.join(columns)})"


def get_quarantined_offers(
    offers: DataFrame, audit: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Return the offers from searches that failed the audit, each with its list of failure ``reasons``."""
    reasons = array_expr(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in _AUDIT_FAILURE_CONDITIONS.items()
    )
    failed_searches = audit.filter("NOT is_sound").selectExpr(
        SEARCH_ID, f"array_compact({reasons}) AS reasons"
    )
    return (skew or SkewDetector(offers)).join(
        offers, failed_searches, SEARCH_ID, "inner"
    )


def profile_columns(df: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """Profile each column of a stored table: its null count, and whether it is constant or too sparse to be a feature.

    Most columns have two distinct values in the first rows, so they only need counts. The rest are constant if their
    min and max over the whole table are equal. No values are shuffled, and columns are read in narrow scans, which
    stay vectorised and together read the table once.
    """
    first_rows = df.limit(_CONSTANT_CHECK_ROWS).toArrow()
    varying_cols = [
        name for name in df.columns if len(first_rows[name].drop_null().unique()) > 1
    ]
    constant_candidates = [name for name in df.columns if name not in varying_cols]

    def summary_expr(name: str) -> str:
        is_constant = (
            f"min({quoted(name)}) <=> max({quoted(name)})"
            if name in constant_candidates
            else "false"
        )
        counts = f"count(*) AS n_rows, count(*) - count({quoted(name)}) AS n_null"
        return f"struct({text_literal(name)} AS column_name, {counts}, {is_constant} AS is_constant)"

    column_batches = [
        *batched(varying_cols, _COLUMNS_PER_SCAN),
        *batched(constant_candidates, _COLUMNS_PER_SCAN),
    ]
    summaries = (
        df.selectExpr(f"{array_expr(map(summary_expr, columns))} AS summaries")
        for columns in column_batches
    )
    profile = extend(
        union_all(summaries).selectExpr("inline(summaries)"),
        {"null_share": "try_divide(n_null, n_rows)"},
    )
    uninformative = (
        f"is_constant OR null_share > {max_null_fraction}D AS is_uninformative"
    )
    return profile.selectExpr(
        "column_name", "n_rows", "n_null", "null_share", "is_constant", uninformative
    )


def _aggregate_by_feature(
    vectors: FeatureVectors, aggs: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``value`` per ``feature``, treating missing values as null."""
    values = vectors.rows.selectExpr(f"posexplode({FEATURES}) AS (place, value)")
    summaries = aggregate(
        extend(values, {"value": sentinel_to_null_expr("value")}), ["place"], aggs
    )
    return summaries.selectExpr(
        f"{array_expr(map(text_literal, vectors.types))}[place] AS feature", *aggs
    )


def _compute_feature_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of vectors to one ``_FEATURE_TOTALS_SCHEMA`` row per feature. As in SQL, NaN sorts highest."""
    for batch in filter(len, batches):
        flattened = batch[FEATURES].flatten().fill_null(float(MISSING_NUMBER))
        values = flattened.to_numpy().reshape(len(batch), -1)
        is_present = ~(np.abs(values - MISSING_NUMBER) <= SENTINEL_TOLERANCE)
        n_values = is_present.sum(axis=0)
        counts = {
            "place": np.arange(len(n_values)),
            "n_rows": np.full(len(n_values), len(batch)),
            "n_values": n_values,
        }
        reducers = {
            "total": (np.add, 0.0),
            "lowest": (np.fmin, np.nan),
            "highest": (np.maximum, -np.inf),
        }
        totals = {
            name: ufunc.reduce(values, where=is_present, initial=initial)
            for name, (ufunc, initial) in reducers.items()
        }
        yield pa.record_batch(
            counts
            | {
                name: pa.array(result, mask=n_values == 0)
                for name, result in totals.items()
            }
        )


def compute_training_serving_skew(
    training: FeatureVectors, scoring: FeatureVectors
) -> DataFrame:
    """Compare each feature's missing rate, mean, min and max between the training and scoring data."""

    def describe(vectors: FeatureVectors, prefix: str) -> DataFrame:
        aggs = {
            f"{prefix}_missing_share": "(sum(n_rows) - sum(n_values)) / sum(n_rows)",
            f"{prefix}_mean": "try_divide(sum(total), sum(n_values))",
            f"{prefix}_min": "min(lowest)",
            f"{prefix}_max": "max(highest)",
        }
        totals = vectors.rows.select(FEATURES).mapInArrow(
            _compute_feature_totals, _FEATURE_TOTALS_SCHEMA
        )
        name_expr = f"{array_expr(map(text_literal, vectors.types))}[place] AS feature"
        return aggregate(totals, ["place"], aggs).selectExpr(name_expr, *aggs)

    return describe(training, "train").join(
        describe(scoring, "scoring"), "feature", "full"
    )


def compute_quantile_bin_edges(
    vectors: FeatureVectors, n_bins: int = 256, accuracy: int = 2_000
) -> DataFrame:
    """Compute ``n_bins - 1`` bin edges per feature from non-missing values, with rank error at most ``1 / accuracy``."""
    probabilities = array_expr(f"{i / n_bins}D" for i in range(1, n_bins))
    aggs = {
        "n_values": "count(value)",
        "cuts": f"percentile_approx(value, {probabilities}, {accuracy})",
    }
    bin_edges = _aggregate_by_feature(vectors, aggs).selectExpr(
        "*", "posexplode(cuts) AS (cut, cut_value)"
    )
    return bin_edges.selectExpr("feature", "cut + 1 AS cut_no", "n_values", "cut_value")
