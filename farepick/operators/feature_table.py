"""Build the wide feature tables used to train rankers and score offers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType

from farepick.functions.sql import array_expr, extend
from farepick.operators.carriers import (
    POPULARITY_FEATURES,
    add_carrier_popularity,
    carrier_rates,
)
from farepick.operators.entity_stats import (
    MISSING_STATS,
    lookup_entity_stats_by_search,
    own_counts_by_search,
)
from farepick.operators.history import (
    EMPTY_HISTORY_EXPR,
    EMPTY_HISTORY_STATS,
    compute_booking_history,
)
from farepick.operators.missing import fill_sentinel_expr, sentinel_to_null_expr
from farepick.operators.offer_features import (
    OFFER_FEATURES,
    OFFER_INPUTS,
    add_offer_features,
)
from farepick.operators.ordering import add_row_numbers
from farepick.operators.reranking import OUTBOUND_HOURS
from farepick.operators.search_features import (
    COMPARED_FEATURES,
    SEARCH_FEATURES,
    compute_search_boundaries,
    compute_search_features,
)
from farepick.operators.skew import SkewDetector, Transform
from farepick.operators.vectors import (
    FEATURES,
    FeatureVectors,
    VectorParts,
    UnencodedVectors,
    doubles_to_bytes,
    double_array_expr,
    get_column_types,
)
from farepick.operators.vocabulary import (
    PACKED_CATEGORIES_COLUMN,
    Encoder,
    encode_array,
    pack_categories,
    build_task_encoder,
)
from farepick.schema import (
    CATEGORICAL_COLUMNS,
    COMPANY,
    DOUBLE,
    ENTITIES,
    FIRST_CARRIER_COLUMNS,
    ID,
    INT,
    LABEL,
    LABELLED_OFFERS_SCHEMA,
    LEG_TIME_COLUMNS,
    LONG,
    MEASURES,
    PROFILE,
    SEARCH_ID,
    SEGMENT_ATTRIBUTES,
    segment_columns,
)
from farepick.session import configure_for_wide_rows
from farepick.sources.fitted_state import Encodings, FittedState
from farepick.sources.workspace import materialize

TRAINING_KEYS = (ID, SEARCH_ID, LABEL, "requestDate", "profileId")
# Features needed for routing and re-ranking after scoring.
SCORING_CONTEXT = ("ranker_count", *OUTBOUND_HOURS)

# Columns excluded from the features: keys and label, raw strings used only to derive other features, and
# columns that are nearly always null or constant.
NON_FEATURE_COLUMNS = frozenset(
    [
        *TRAINING_KEYS,
        *LEG_TIME_COLUMNS,
        "frequentFlyer",
        "searchRoute",
        "group_size",
        "miniRules0_percentage",
        "miniRules1_percentage",
        "pricingInfo_passengerCount",
        *segment_columns(*SEGMENT_ATTRIBUTES, segments=[3]),
    ]
)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the sorted feature names: all columns not in ``NON_FEATURE_COLUMNS``, including extra input columns."""
    return sorted(set(df.columns) - NON_FEATURE_COLUMNS)


def get_categorical_columns(offers: DataFrame) -> list[str]:
    """Return the declared categorical columns plus any undeclared columns that are neither numeric nor boolean."""
    declared_columns = set(LABELLED_OFFERS_SCHEMA.names)
    extra_fields = [f for f in offers.schema if f.name not in declared_columns]
    return [
        *CATEGORICAL_COLUMNS,
        *(
            f.name
            for f in extra_fields
            if not isinstance(f.dataType, (NumericType, BooleanType))
        ),
    ]


def get_profile_history_features(
    statistics: Collection[str] = ("count", "mean", "std", "median")
) -> list[str]:
    """Return the profile features excluded from cold-start rankers. Pass ``STATISTICS`` to drop the quartiles too."""
    return [
        PROFILE.feature(measure, statistic)
        for measure in MEASURES
        for statistic in statistics
    ]


def get_stored_features(df: DataFrame) -> FeatureVectors:
    """Return the feature vectors of a stored training or validation table."""
    return FeatureVectors.of(df, get_feature_names(df))


def training_features(
    offers: DataFrame,
    bookings: DataFrame,
    encodings: Encodings,
    skew: SkewDetector,
    booking_skew: SkewDetector,
) -> FeatureVectors:
    """Build features for the offers that ``encodings`` were fitted on, using only ``bookings`` before each search.

    Carrier lookups run first, so the shuffle by search is the last one. Search counts and history then join without
    reshuffling the offers, and each search's rows are written together, so their repeated values compress well.
    """
    profile_history, company_history = (
        compute_booking_history(bookings, entity, booking_skew) for entity in ENTITIES
    )
    history = profile_history.join(company_history, SEARCH_ID, "full")
    history = materialize(history) if skew.has_hot_keys(SEARCH_ID) else history
    history = history.withColumns(
        {
            entity.packed_bytes: doubles_to_bytes(
                f"coalesce({entity.packed}, {EMPTY_HISTORY_EXPR})"
            )
            for entity in ENTITIES
        }
    )

    def build_features(
        subset_df: DataFrame, subset_skew: SkewDetector
    ) -> FeatureVectors:
        lookup = partial(
            own_counts_by_search,
            offers=subset_df,
            counts=encodings.search_counts,
            skew=subset_skew,
        )
        base_vectors = _build_base_features(
            subset_df, TRAINING_KEYS, encodings, subset_skew, lookup
        )
        joined_df = subset_skew.shuffle_join(base_vectors.rows, history, SEARCH_ID)
        return FeatureVectors(
            extend(joined_df, {PROFILE.key: fill_sentinel_expr(PROFILE.key, LONG)}),
            base_vectors.types,
        )

    enriched_vectors = _build_features_by_search_size(offers, build_features, skew)
    vectors = _assemble_vectors(
        enriched_vectors,
        TRAINING_KEYS,
        _get_code_array_types(offers),
        EMPTY_HISTORY_STATS,
        _build_encoder(offers, encodings),
    )
    return replace(vectors, offers=offers)


def build_scoring_features(
    offers: DataFrame,
    state: FittedState,
    keys: Sequence[str] = (ID, SEARCH_ID),
    skew: SkewDetector | None = None,
) -> FeatureVectors:
    """Build the same features as in training for offers that ``state`` was not fitted on.

    Labels are read only if ``own_carrier_rates`` is set. The offers are shuffled once, by search, regardless of the
    size of the statistics tables.
    """
    skew, encodings = skew or SkewDetector(offers), state.encodings
    if encodings.quirks.own_carrier_rates:
        encodings = encodings._replace(carrier_rates=materialize(carrier_rates(offers)))

    def build_features(
        subset_df: DataFrame, subset_skew: SkewDetector
    ) -> FeatureVectors:
        base_vectors = _build_base_features(subset_df, keys, encodings, subset_skew)
        lookup_tables = (
            state.profile_stats,
            state.company_stats,
            encodings.search_counts,
        )
        return FeatureVectors(
            lookup_entity_stats_by_search(
                base_vectors.rows, subset_df, lookup_tables, subset_skew
            ),
            base_vectors.types,
        )

    array_types = _get_code_array_types(offers) | {
        double_array_expr(["ranker_count"]): {"ranker_count": LONG}
    }
    return _assemble_vectors(
        _build_features_by_search_size(offers, build_features, skew),
        keys,
        array_types,
        MISSING_STATS,
        _build_encoder(offers, encodings),
    )


def _build_features_by_search_size(
    offers: DataFrame,
    build_features: Callable[[DataFrame, SkewDetector], FeatureVectors],
    skew: SkewDetector,
) -> FeatureVectors:
    """Build features for oversized searches separately, so the rest stay partitioned by search between steps."""
    if not skew.has_hot_keys(SEARCH_ID):
        return build_features(offers, skew)
    regular_df, oversized_df = skew.split(offers, SEARCH_ID)
    regular_vectors = build_features(regular_df, skew.without(SEARCH_ID))
    oversized_vectors = build_features(oversized_df, skew)
    return FeatureVectors(
        regular_vectors.rows.unionByName(oversized_vectors.rows), regular_vectors.types
    )


def _build_base_features(
    offers: DataFrame,
    keys: Sequence[str],
    encodings: Encodings,
    skew: SkewDetector,
    lookup: Transform | None = None,
) -> FeatureVectors:
    """Build the numeric offer and search features shared by training and scoring, then any added by ``lookup``.

    Each step copies rows field by field, and strings are the most expensive. Offer-level features are therefore
    derived and packed right after the scan, so only about a dozen columns pass through the joins, shuffle and sorts.

    Categories are returned both raw in ``PACKED_CATEGORIES_COLUMN`` and encoded in ``_codes``; Spark prunes whichever
    is unused. Encoding runs before the shuffle because Spark loses partitioning information in that step.
    """
    configure_for_wide_rows(offers.sparkSession)
    categories = pack_categories(offers, get_categorical_columns(offers))
    quirks = encodings.quirks
    raw_features = [
        name
        for name in get_feature_names(offers)
        if name not in (*categories.columns, *OFFER_FEATURES)
    ]
    key_columns = dict.fromkeys([*keys, ID, SEARCH_ID, PROFILE.key, COMPANY.key])
    input_df = offers.selectExpr(
        *key_columns,
        *(name for name in OFFER_INPUTS if name in offers.columns),
        f"{double_array_expr(raw_features)} AS {FEATURES}",
        *categories.selected,
    )
    offer_features_df = add_offer_features(input_df, quirks.count_filled_durations)
    columns_to_drop = {*OFFER_FEATURES, *OFFER_INPUTS} - {
        *COMPARED_FEATURES,
        *FIRST_CARRIER_COLUMNS,
    }
    packed_df = extend(
        offer_features_df, {"_own": double_array_expr(OFFER_FEATURES)}
    ).drop(*columns_to_drop)
    popularity_df = add_carrier_popularity(packed_df, encodings.carrier_rates, skew)
    encoded_df = encode_array(popularity_df, "_codes", categories, encodings.vocabulary)

    passthrough_columns = (
        *key_columns,
        FEATURES,
        "_own",
        *POPULARITY_FEATURES,
        PACKED_CATEGORIES_COLUMN,
        "_codes",
    )
    search_features_df = compute_search_features(
        encoded_df,
        {name: name for name in passthrough_columns if name not in (ID, SEARCH_ID)},
        skew,
        is_raw=False,
    )
    if quirks.count_filled_durations:
        search_features_df = extend(search_features_df, {"is_direct_cheapest": "0"})
    enriched_df = lookup(search_features_df) if lookup else search_features_df

    derived_features = (
        *SEARCH_FEATURES,
        *POPULARITY_FEATURES,
        *(
            name
            for name in enriched_df.columns
            if name not in search_features_df.columns
        ),
    )
    features_expr = (
        f"concat({FEATURES}, _own, {double_array_expr(derived_features)}) AS {FEATURES}"
    )
    types = (
        get_column_types(offers, raw_features)
        | get_column_types(offer_features_df, OFFER_FEATURES)
        | get_column_types(enriched_df, derived_features)
    )
    return FeatureVectors(
        enriched_df.selectExpr(
            *key_columns, features_expr, PACKED_CATEGORIES_COLUMN, "_codes"
        ),
        types,
    )


def _build_encoder(offers: DataFrame, encodings: Encodings) -> Encoder | None:
    return build_task_encoder(
        pack_categories(offers, get_categorical_columns(offers)), encodings.vocabulary
    )


def _get_code_array_types(offers: DataFrame) -> dict[str, Mapping[str, DataType]]:
    """Map the category code array column to the names and types of the features it holds."""
    return {"_codes": dict.fromkeys(get_categorical_columns(offers), INT)}


def _assemble_vectors(
    base_vectors: FeatureVectors,
    keys: Sequence[str],
    array_types: Mapping[str, Mapping[str, DataType]],
    default_stats: Sequence[int],
    encoder: Encoder | None,
) -> FeatureVectors:
    """Append the arrays in ``array_types`` and both entities' statistics, keeping only ``keys`` and the features.

    Null statistics fall back to ``default_stats``. Statistics make up most of the features, so ``parts`` reuses their
    binary form, which is serialized once per search or entity.
    """
    default_array = array_expr(f"{value}D" for value in default_stats)
    default_bytes = f"X'{np.array(default_stats, float).tobytes().hex()}'"
    vectors = base_vectors
    for array, types in array_types.items():
        vectors = vectors.appended(f"CAST({array} AS ARRAY<DOUBLE>)", types)
    for entity in ENTITIES:
        vectors = vectors.appended(
            f"coalesce({entity.packed}, {default_array})",
            dict.fromkeys(entity.features, DOUBLE),
        )

    indexable_arrays = {FEATURES: base_vectors.types, **array_types}
    part_exprs = [
        *indexable_arrays,
        *(f"coalesce({entity.packed_bytes}, {default_bytes})" for entity in ENTITIES),
    ]
    element_exprs = [
        f"get({FEATURES}._{i}, {j})"
        for i, feature_types in enumerate(indexable_arrays.values())
        for j in range(len(feature_types))
    ]
    struct_fields = ", ".join(f"{expr} AS _{i}" for i, expr in enumerate(part_exprs))
    parts = VectorParts(
        base_vectors.rows.selectExpr(*keys, f"struct({struct_fields}) AS {FEATURES}"),
        element_exprs,
    )
    unencoded_vectors = (
        _build_unencoded_vectors(base_vectors.rows, keys, part_exprs, encoder)
        if encoder
        else None
    )
    return FeatureVectors(
        vectors.rows.selectExpr(*keys, FEATURES),
        vectors.types,
        parts=parts,
        uncoded=unencoded_vectors,
    )


def _build_unencoded_vectors(
    df: DataFrame, keys: Sequence[str], part_exprs: Sequence[str], encoder: Encoder
) -> UnencodedVectors:
    """Select ``part_exprs`` as columns, replacing the codes with raw categories to be encoded per Arrow batch."""
    column_exprs = {
        f"_{i}": PACKED_CATEGORIES_COLUMN if expr == "_codes" else expr
        for i, expr in enumerate(part_exprs)
    }

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        fields = [
            encoder(batch[name]) if expr == PACKED_CATEGORIES_COLUMN else batch[name]
            for name, expr in column_exprs.items()
        ]
        return pa.StructArray.from_arrays(fields, list(column_exprs))

    return UnencodedVectors(
        df.selectExpr(
            *keys, *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        ),
        encode_batch,
    )


def build_ranking_matrix(
    vectors: FeatureVectors, offers: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Build the training matrix for export, with rows numbered in search key order and missing features as null.

    Feature names are stored in the ``features`` column's metadata, which Parquet preserves. Search boundaries are
    computed from ``offers``, which has the same keys as ``vectors`` but is cheaper to read.
    """
    skew = skew or SkewDetector(offers)
    numbered_df = add_row_numbers(vectors.rows, SEARCH_ID, [ID], "_place", skew)
    joined_df = skew.join(numbered_df, compute_search_boundaries(offers), SEARCH_ID)
    sorted_features_expr = f"transform({array_expr(vectors.places(vectors.names))}, place -> {sentinel_to_null_expr(f'{FEATURES}[place]')})"
    layout_exprs = ("group_start + _place AS row_no", "group_no", "group_size")
    matrix_df = joined_df.selectExpr(
        ID, SEARCH_ID, LABEL, *layout_exprs, f"{sorted_features_expr} AS {FEATURES}"
    )
    return matrix_df.withMetadata(FEATURES, {"names": vectors.names})
