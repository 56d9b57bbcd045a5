"""Row-level offer features. These are stateless projections, so they also work on streaming DataFrames.

Flags are 0 or 1, or null when they cannot be determined from the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from farepick.functions.parsing import (
    hour_of_day,
    hour_of_week,
    minutes_of,
    day_of_week,
)
from farepick.functions.sql import array_expr, count_non_null, extend, indicator, is_in
from farepick.schema import (
    DURATION_COLUMNS,
    FIRST_CARRIER_COLUMNS,
    LEG_TIME_COLUMNS,
    LEGS,
    segment_columns,
)

# The busiest routes, the largest carriers, and the morning and evening hours that business travellers prefer.
POPULAR_ROUTES = ("MOWLED/LEDMOW", "LEDMOW/MOWLED", "MOWLED", "LEDMOW", "MOWAER/AERMOW")
MAJOR_CARRIERS = ("SU", "S7", "U6")
BUSINESS_HOURS = (6, 7, 8, 9, 17, 18, 19, 20)

# Output columns of each feature group.
TIME_FEATURES = tuple(
    f"{column}_{suffix}"
    for column in LEG_TIME_COLUMNS
    for suffix in ("hour", "weekday", "business_time")
)
DURATION_FEATURES = (
    *DURATION_COLUMNS,
    "total_duration",
    "duration_ratio",
    "is_one_way",
)
PRICE_FEATURES = ("price_per_tax", "tax_rate", "log_price")
TRAVELLER_FEATURES = (
    "n_ff_programs",
    "is_vip_freq",
    "has_corporate_tariff",
    "has_access_tp",
)
FARE_FEATURES = (
    "baggage_total",
    "has_baggage",
    "free_cancel",
    "free_exchange",
    "avg_cabin_class",
    "cabin_class_diff",
)
ROUTE_CARRIER_FLAGS = ("is_popular_route", "is_major_carrier")
SEGMENT_FEATURES = (
    "l0_seg",
    "n_segments_leg0",
    "n_segments_leg1",
    "total_segments",
    "is_direct_leg0",
    "is_direct_leg1",
    "both_direct",
)
OFFER_FEATURES = (
    *TIME_FEATURES,
    *DURATION_FEATURES,
    *PRICE_FEATURES,
    *TRAVELLER_FEATURES,
    *FARE_FEATURES,
    *ROUTE_CARRIER_FLAGS,
    *SEGMENT_FEATURES,
)

# Raw input columns that the features are derived from.
OFFER_INPUTS = (
    *LEG_TIME_COLUMNS,
    "legs0_duration",
    "legs1_duration",
    "legs1_segments0_departureFrom_airport_iata",
    *segment_columns("duration", "marketingCarrier_code"),
    *segment_columns("baggageAllowance_quantity", "cabinClass", segments=[0]),
    *(
        f"miniRules{rule}_{name}"
        for rule in (0, 1)
        for name in ("monetaryAmount", "statusInfos")
    ),
    "totalPrice",
    "taxes",
    "frequentFlyer",
    "isVip",
    "corporateTariffCode",
    "pricingInfo_isAccessTP",
    "searchRoute",
)

_TRIP_MINUTES_TEMPLATE = "coalesce(try_add({}, {}), 0L)"
# ``total_duration`` computed directly from the raw duration strings.
RAW_TRIP_MINUTES = _TRIP_MINUTES_TEMPLATE.format(
    minutes_of("legs0_duration"), minutes_of("legs1_duration")
)


def _get_present_columns(offers: DataFrame, columns: Iterable[str]) -> list[str]:
    present_columns = set(offers.columns)
    return [column for column in columns if column in present_columns]


def _parsed_array_expr(columns: Sequence[str], parse: Callable[[str], str]) -> str:
    """Return SQL that parses string columns into an array. One shared parser keeps plans and generated code small."""
    return f"transform(CAST({array_expr(columns)} AS ARRAY<STRING>), text -> {parse('text')})"


def _with_parsed_times(offers: DataFrame) -> DataFrame:
    return extend(
        offers,
        {
            "_times": _parsed_array_expr(
                _get_present_columns(offers, LEG_TIME_COLUMNS), hour_of_week
            )
        },
    )


def add_time_features(offers: DataFrame, is_parsed: bool = False) -> DataFrame:
    """Add hour, weekday and a business-hours flag for each departure and arrival time column in the input."""
    columns = _get_present_columns(offers, LEG_TIME_COLUMNS)
    feature_exprs = {}
    for i, column in enumerate(columns):
        time_expr = f"get(_times, {i})"
        feature_exprs[f"{column}_hour"] = hour_of_day(time_expr)
        feature_exprs[f"{column}_weekday"] = day_of_week(time_expr)
        feature_exprs[f"{column}_business_time"] = indicator(
            f"array_contains({array_expr(BUSINESS_HOURS)}, {hour_of_day(time_expr)})"
        )
    return extend(
        offers if is_parsed else _with_parsed_times(offers), feature_exprs
    ).drop("_times")


def flight_count_expr(
    offers: DataFrame, attribute: str, legs: Iterable[int] = LEGS
) -> str:
    """Return SQL that counts a raw offer's segments with a non-null ``attribute``. Missing columns count as null."""
    return count_non_null(
        _get_present_columns(offers, segment_columns(attribute, legs=legs))
    )


def add_itinerary_features(
    offers: DataFrame, count_filled_durations: bool = False
) -> DataFrame:
    """Parse duration strings into minutes, count flight segments, and flag one-way and direct trips.

    A segment is counted if its duration string is not null. ``count_filled_durations`` counts after null durations
    are filled with 0 instead, so no trip is flagged as direct. It exists for models trained on those counts.
    """
    # Parse legs and segments separately, so queries that need only leg durations skip parsing the segments.
    duration_columns = {
        "_leg_minutes": DURATION_COLUMNS[: len(LEGS)],
        "_flight_minutes": _get_present_columns(offers, DURATION_COLUMNS[len(LEGS) :]),
    }
    minutes_exprs = {
        name: f"get({array}, {i})"
        for array, columns in duration_columns.items()
        for i, name in enumerate(columns)
    }
    count_exprs = {"l0_seg": flight_count_expr(offers, "marketingCarrier_code")}
    count_exprs |= {
        f"n_segments_leg{leg}": flight_count_expr(offers, "duration", [leg])
        for leg in LEGS
    }
    # Count and parse in the same projection to avoid copying the strings in later steps.
    parsed_df = extend(
        offers,
        {
            array: _parsed_array_expr(columns, minutes_of)
            for array, columns in duration_columns.items()
        }
        | count_exprs,
    )
    itinerary_df = (
        extend(extend(parsed_df, minutes_exprs), count_exprs)
        if count_filled_durations
        else extend(parsed_df, minutes_exprs)
    )

    is_one_way = (
        "(legs1_duration = 0 OR legs1_segments0_departureFrom_airport_iata IS NULL)"
    )
    is_direct_return = f"n_segments_leg1 = 1 AND NOT {is_one_way}"
    feature_exprs = {
        "total_duration": _TRIP_MINUTES_TEMPLATE.format(
            "legs0_duration", "legs1_duration"
        ),
        "duration_ratio": "IF(legs1_duration > 0, legs0_duration / (legs1_duration + 1D), 1D)",
        "is_one_way": indicator(is_one_way),
        "total_segments": "n_segments_leg0 + n_segments_leg1",
        "is_direct_leg0": indicator("n_segments_leg0 = 1"),
        "is_direct_leg1": indicator(is_direct_return),
        "both_direct": indicator(f"n_segments_leg0 = 1 AND {is_direct_return}"),
    }
    return extend(itinerary_df, feature_exprs).drop(*duration_columns)


def add_price_features(offers: DataFrame) -> DataFrame:
    """Add the ratios between price and taxes, and the log price. Undefined results are null."""
    return extend(
        offers,
        {
            "price_per_tax": "try_divide(totalPrice, taxes + 1)",
            "tax_rate": "try_divide(taxes, totalPrice + 1)",
            "log_price": "log1p(totalPrice)",
        },
    )


def add_traveller_features(offers: DataFrame) -> DataFrame:
    """Add loyalty, VIP, corporate-tariff and travel-policy features."""
    is_frequent_flyer = "coalesce(frequentFlyer, '') != ''"
    delimiter_count = (
        "octet_length(frequentFlyer) - octet_length(replace(frequentFlyer, '/'))"
    )
    return extend(
        offers,
        {
            "n_ff_programs": f"IF({is_frequent_flyer}, {delimiter_count} + 1, 0)",
            "is_vip_freq": indicator(f"isVip OR {is_frequent_flyer}"),
            "has_corporate_tariff": indicator("corporateTariffCode IS NOT NULL"),
            "has_access_tp": indicator("pricingInfo_isAccessTP = 1"),
        },
    )


def add_fare_features(offers: DataFrame) -> DataFrame:
    """Add baggage and cabin features from each leg's first segment, and flags for free cancellation and exchange."""
    baggage_exprs = [
        f"coalesce({column}, 0)"
        for column in segment_columns("baggageAllowance_quantity", segments=[0])
    ]
    outbound_cabin, inbound_cabin = segment_columns("cabinClass", segments=[0])
    return extend(
        offers,
        {
            "baggage_total": " + ".join(baggage_exprs),
            "has_baggage": indicator(f"{' + '.join(baggage_exprs)} > 0"),
            "free_cancel": indicator(
                "miniRules0_monetaryAmount = 0 AND miniRules0_statusInfos = 1"
            ),
            "free_exchange": indicator(
                "miniRules1_monetaryAmount = 0 AND miniRules1_statusInfos = 1"
            ),
            "avg_cabin_class": f"coalesce(({outbound_cabin} + {inbound_cabin}) / 2, {outbound_cabin}, {inbound_cabin})",
            "cabin_class_diff": f"coalesce({outbound_cabin}, 0) - coalesce({inbound_cabin}, 0)",
        },
    )


def add_route_carrier_flags(
    offers: DataFrame,
    routes: Sequence[str] = POPULAR_ROUTES,
    carriers: Sequence[str] = MAJOR_CARRIERS,
) -> DataFrame:
    """Flag popular routes and major carriers. ``is_major_carrier`` is 0 if the carrier column is missing."""
    carrier_column = FIRST_CARRIER_COLUMNS[0]
    return extend(
        offers,
        {
            "is_popular_route": indicator(is_in("searchRoute", routes)),
            "is_major_carrier": (
                indicator(is_in(carrier_column, carriers))
                if carrier_column in offers.columns
                else "0"
            ),
        },
    )


def add_offer_features(
    offers: DataFrame, count_filled_durations: bool = False
) -> DataFrame:
    """Add all row-level offer features. Strings are parsed in the first projection so later ones do not copy them."""
    for transform in (
        add_price_features,
        add_traveller_features,
        add_fare_features,
        add_route_carrier_flags,
    ):
        offers = transform(offers)
    offers = add_itinerary_features(_with_parsed_times(offers), count_filled_durations)
    return add_time_features(offers, is_parsed=True)
