"""Queries for offer-level and within-search features, grouped by feature family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.operators import offer_features as single
from farepick.operators.carriers import (
    POPULARITY_FEATURES,
    add_carrier_popularity,
    carrier_rates,
)
from farepick.operators.data_checks import compute_quantile_bin_edges
from farepick.operators.search_features import (
    MEDIAN_DEVIATIONS,
    MINIMUM_FLAGS,
    RANK_FEATURES,
    compute_search_features,
)
from farepick.operators.vectors import FeatureVectors
from farepick.queries.tables import train_offers
from farepick.schema import ID, SEARCH_ID, segment_columns
from farepick.sources.inputs import OPTIONAL_OFFER_COLUMNS
from farepick.sources.workspace import materialize

_OPTIONAL_COLUMNS_WITH_SEGMENTS = OPTIONAL_OFFER_COLUMNS | set(
    segment_columns("duration", "marketingCarrier_code")
)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, weekday and business-hours flag for each departure and arrival."""
    return single.add_time_features(train_offers(spark, data_dir)).selectExpr(
        ID, *single.TIME_FEATURES
    )


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute durations in minutes, total trip duration, the leg duration ratio and a one-way flag."""
    return single.add_itinerary_features(train_offers(spark, data_dir)).selectExpr(
        ID, *single.DURATION_FEATURES
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios between price and taxes, and the log price."""
    return single.add_price_features(train_offers(spark, data_dir)).selectExpr(
        ID, *single.PRICE_FEATURES
    )


def traveller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty, VIP, corporate-tariff and travel-policy features."""
    return single.add_traveller_features(train_offers(spark, data_dir)).selectExpr(
        ID, *single.TRAVELLER_FEATURES
    )


def fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baggage, free-cancellation, free-exchange and cabin-class features."""
    return single.add_fare_features(train_offers(spark, data_dir)).selectExpr(
        ID, *single.FARE_FEATURES
    )


def route_carrier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popular-route and major-carrier flags for each offer."""
    offers = train_offers(spark, data_dir, _OPTIONAL_COLUMNS_WITH_SEGMENTS)
    return single.add_route_carrier_flags(offers).selectExpr(
        ID, *single.ROUTE_CARRIER_FLAGS
    )


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flight segments in each leg and flag direct legs."""
    offers = train_offers(spark, data_dir, _OPTIONAL_COLUMNS_WITH_SEGMENTS)
    return single.add_itinerary_features(offers).selectExpr(
        ID, *single.SEGMENT_FEATURES
    )


def segment_features_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``segment_features`` after filling null durations with 0, for models trained that way."""
    offers = train_offers(spark, data_dir, _OPTIONAL_COLUMNS_WITH_SEGMENTS)
    return single.add_itinerary_features(
        offers, count_filled_durations=True
    ).selectExpr(ID, *single.SEGMENT_FEATURES)


def search_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers within each search by price and by duration, using the average rank for ties."""
    return compute_search_features(train_offers(spark, data_dir)).selectExpr(
        ID, SEARCH_ID, *RANK_FEATURES
    )


def search_minimum_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each search's cheapest offers, those with the fewest segments, and the cheapest direct offers."""
    return compute_search_features(train_offers(spark, data_dir)).selectExpr(
        ID, SEARCH_ID, *MINIMUM_FLAGS
    )


def median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled deviation of each offer's price and duration from the search median."""
    return compute_search_features(train_offers(spark, data_dir)).selectExpr(
        ID, SEARCH_ID, *MEDIAN_DEVIATIONS
    )


def carrier_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate of each leg's first carrier."""
    offers = train_offers(spark, data_dir)
    return add_carrier_popularity(
        offers, materialize(carrier_rates(offers))
    ).selectExpr(ID, *POPULARITY_FEATURES)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 256 quantile bins for each continuous price and duration feature."""
    base_features = {
        "totalPrice": "totalPrice",
        "taxes": "taxes",
        "total_duration": single.RAW_TRIP_MINUTES,
    }
    search_features = compute_search_features(
        train_offers(spark, data_dir), base_features
    )
    return compute_quantile_bin_edges(
        FeatureVectors.of(
            search_features, [*base_features, "price_pct_rank", *MEDIAN_DEVIATIONS]
        )
    )
