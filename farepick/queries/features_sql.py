"""DuckDB reference SQL for the ``features`` queries."""

from collections.abc import Iterable

from farepick.operators import offer_features as single
from farepick.operators.search_features import (
    MEDIAN_DEVIATIONS,
    MINIMUM_FLAGS,
    RANK_FEATURES,
)
from farepick.schema import DURATION_COLUMNS, LEG_TIME_COLUMNS, segment_columns


def _parse_timestamp_expr(column: str) -> str:
    well_formed = rf"regexp_full_match({column}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d')"
    return (
        f"CASE WHEN {well_formed} THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S') END"
    )


def hour_expr(column: str) -> str:
    """Return a SQL expression for the hour of a timestamp string, defaulting to 12 if null or invalid."""
    return f"coalesce(hour({_parse_timestamp_expr(column)}), 12)::INT"


def _duration_minutes_expr(column: str) -> str:
    def extract_int(source: str, pattern: str) -> str:
        return (
            f"coalesce(try_cast(regexp_extract({source}, '{pattern}', 1) AS BIGINT), 0)"
        )

    time_part = f"regexp_replace({column}, '^[0-9]+[.]', '')"
    return f"{extract_int(column, '^([0-9]+)[.]')} * 1440 + {extract_int(time_part, '^([0-9]+):')} * 60 + {extract_int(time_part, ':([0-9]+):')}"


def _count_non_null_expr(columns: Iterable[str]) -> str:
    return f"list_count([{', '.join(columns)}])::INT"


def offer_features_sql(offers: str) -> str:
    """Return SQL that adds all offer-level features to a table of raw offers."""
    time_features = ", ".join(
        f"""{hour_expr(column)} AS {column}_hour, coalesce(isodow({_parse_timestamp_expr(column)}), 0)::INT AS {column}_weekday,
            ({column}_hour BETWEEN 6 AND 9 OR {column}_hour BETWEEN 17 AND 20)::INT AS {column}_business_time"""
        for column in LEG_TIME_COLUMNS
    )
    return f"""
    SELECT *,
           legs0_duration + legs1_duration AS total_duration,
           CASE WHEN legs1_duration > 0 THEN legs0_duration / (legs1_duration + 1) ELSE 1 END AS duration_ratio,
           (legs1_duration = 0 OR legs1_segments0_departureFrom_airport_iata IS NULL)::INT AS is_one_way,
           n_segments_leg0 + n_segments_leg1 AS total_segments,
           (n_segments_leg0 = 1)::INT AS is_direct_leg0,
           (n_segments_leg1 = 1 AND is_one_way = 0)::INT AS is_direct_leg1,
           is_direct_leg0 * is_direct_leg1 AS both_direct
    FROM (
        SELECT * REPLACE ({", ".join(f"{_duration_minutes_expr(column)} AS {column}" for column in DURATION_COLUMNS)}),
               {time_features},
               {_count_non_null_expr(segment_columns("marketingCarrier_code"))} AS l0_seg,
               {_count_non_null_expr(segment_columns("duration", legs=[0]))} AS n_segments_leg0,
               {_count_non_null_expr(segment_columns("duration", legs=[1]))} AS n_segments_leg1,
               totalPrice / nullif(taxes + 1, 0) AS price_per_tax,
               taxes / nullif(totalPrice + 1, 0) AS tax_rate,
               CASE WHEN totalPrice > -1 THEN ln(1 + totalPrice) END AS log_price,
               coalesce(len(string_split(nullif(frequentFlyer, ''), '/')), 0)::INT AS n_ff_programs,
               (isVip OR n_ff_programs > 0)::INT AS is_vip_freq,
               (corporateTariffCode IS NOT NULL)::INT AS has_corporate_tariff,
               (pricingInfo_isAccessTP = 1)::INT AS has_access_tp,
               coalesce(legs0_segments0_baggageAllowance_quantity, 0)
                   + coalesce(legs1_segments0_baggageAllowance_quantity, 0) AS baggage_total,
               (baggage_total > 0)::INT AS has_baggage,
               (miniRules0_monetaryAmount = 0 AND miniRules0_statusInfos = 1)::INT AS free_cancel,
               (miniRules1_monetaryAmount = 0 AND miniRules1_statusInfos = 1)::INT AS free_exchange,
               list_avg([legs0_segments0_cabinClass, legs1_segments0_cabinClass]) AS avg_cabin_class,
               coalesce(legs0_segments0_cabinClass, 0) - coalesce(legs1_segments0_cabinClass, 0) AS cabin_class_diff,
               (searchRoute IN {single.POPULAR_ROUTES})::INT AS is_popular_route,
               (legs0_segments0_marketingCarrier_code IN {single.MAJOR_CARRIERS})::INT AS is_major_carrier
        FROM {offers})
    """


def _mean_rank_expr(column: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY ranker_id ORDER BY {column} NULLS LAST)"
    return f"CASE WHEN {column} IS NOT NULL THEN {min_rank} + (count(*) OVER (PARTITION BY ranker_id, {column}) - 1) / 2 END"


def _median_deviation_expr(column: str) -> str:
    return f"({column} - median({column}::DOUBLE) OVER search) / (stddev_samp({column}) OVER search + 1)"


def search_features_sql(offers: str) -> str:
    """Return SQL that adds all offer-level and within-search features to a table of raw offers."""
    return f"""
    SELECT *,
           ln(1 + count(*) OVER search) AS group_size_log,
           {_mean_rank_expr("totalPrice")} AS price_rank,
           {_mean_rank_expr("totalPrice")} / count(totalPrice) OVER search AS price_pct_rank,
           {_mean_rank_expr("total_duration")} AS duration_rank,
           (totalPrice = min(totalPrice) OVER search)::INT AS is_cheapest,
           (l0_seg = min(l0_seg) OVER search)::INT AS is_min_segments,
           coalesce(is_direct_leg0 = 1 AND totalPrice = min(totalPrice) FILTER (is_direct_leg0 = 1) OVER search,
                    false)::INT AS is_direct_cheapest,
           {_median_deviation_expr("totalPrice")} AS price_from_median,
           {_median_deviation_expr("total_duration")} AS duration_from_median
    FROM ({offer_features_sql(offers)})
    WINDOW search AS (PARTITION BY ranker_id)
    """


def carrier_popularity_sql(offers: str, fitted_on: str) -> str:
    """Return SQL for each offer's ``Id`` and carrier popularity features, using the labels in ``fitted_on``."""
    joins = " ".join(
        f"""LEFT JOIN (SELECT {carrier}, avg(selected) AS rate FROM {fitted_on} GROUP BY ALL) leg{leg}
            USING ({carrier})"""
        for leg, carrier in enumerate(
            segment_columns("marketingCarrier_code", segments=[0])
        )
    )
    return f"""
    SELECT Id, coalesce(leg0.rate, 0) AS carrier0_pop, coalesce(leg1.rate, 0) AS carrier1_pop,
           carrier0_pop * carrier1_pop AS carrier_pop_product
    FROM {offers} {joins}
    """


def _select_offer_features_sql(features: Iterable[str]) -> str:
    return (
        f"SELECT Id, {', '.join(features)} FROM ({offer_features_sql('train_offers')})"
    )


def _select_search_features_sql(features: Iterable[str]) -> str:
    return f"SELECT Id, ranker_id, {', '.join(features)} FROM ({search_features_sql('train_offers')})"


TIME_FEATURES = _select_offer_features_sql(single.TIME_FEATURES)
DURATION_FEATURES = _select_offer_features_sql(single.DURATION_FEATURES)
PRICE_FEATURES = _select_offer_features_sql(single.PRICE_FEATURES)
TRAVELLER_FEATURES = _select_offer_features_sql(single.TRAVELLER_FEATURES)
FARE_FEATURES = _select_offer_features_sql(single.FARE_FEATURES)
ROUTE_CARRIER_FLAGS = _select_offer_features_sql(single.ROUTE_CARRIER_FLAGS)
SEGMENT_FEATURES = _select_offer_features_sql(single.SEGMENT_FEATURES)
SEARCH_RANKS = _select_search_features_sql(RANK_FEATURES)
SEARCH_MINIMUM_FLAGS = _select_search_features_sql(MINIMUM_FLAGS)
MEDIAN_DEVIATION = _select_search_features_sql(MEDIAN_DEVIATIONS)
CARRIER_POPULARITY = carrier_popularity_sql("train_offers", fitted_on="train_offers")

SEGMENT_FEATURES_AFTER_FILL = f"""
SELECT Id, {_count_non_null_expr(segment_columns("marketingCarrier_code"))} AS l0_seg,
       3 + (legs0_segments3_duration IS NOT NULL)::INT AS n_segments_leg0,
       3 + (legs1_segments3_duration IS NOT NULL)::INT AS n_segments_leg1,
       n_segments_leg0 + n_segments_leg1 AS total_segments, 0 AS is_direct_leg0, 0 AS is_direct_leg1, 0 AS both_direct
FROM train_offers
"""
