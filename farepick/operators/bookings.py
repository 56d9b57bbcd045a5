"""Extraction of booked offers, the source of all traveller and company history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farepick.operators.offer_features import (
    add_fare_features,
    add_time_features,
    flight_count_expr,
)
from farepick.operators.search_features import compute_search_features
from farepick.operators.skew import SkewDetector, with_group_aggregates
from farepick.schema import (
    ID,
    LABEL,
    LEG_TIME_COLUMNS,
    MEASURES,
    SEARCH_ID,
    segment_columns,
)

BOOKING_CONTEXT_COLUMNS = (ID, SEARCH_ID, "requestDate", "profileId", "companyID")

_DETAIL_COLUMNS = (
    *BOOKING_CONTEXT_COLUMNS[2:],
    *LEG_TIME_COLUMNS,
    "legs0_segments0_seatsAvailable",
    *segment_columns("baggageAllowance_quantity", "cabinClass", segments=[0]),
    *(
        f"miniRules{rule}_{name}"
        for rule in (0, 1)
        for name in ("monetaryAmount", "statusInfos")
    ),
)

# The raw columns that ``find_bookings`` reads.
BOOKING_INPUT_COLUMNS = (
    ID,
    SEARCH_ID,
    LABEL,
    "totalPrice",
    "legs0_duration",
    "legs1_duration",
    *segment_columns("marketingCarrier_code"),
    *_DETAIL_COLUMNS,
)


def find_bookings(offers: DataFrame, skew: SkewDetector | None = None) -> DataFrame:
    """Return one row per booked raw offer, with its context columns and ``MEASURES``.

    Ranks and deviations are computed over all offers in the search, but only price and travel time are shuffled for
    unbooked offers. Features that depend only on the booked row are computed after filtering.
    """
    flight_count = flight_count_expr(offers, "marketingCarrier_code")
    details = {
        "booking": f"IF({LABEL} = 1, struct({', '.join(_DETAIL_COLUMNS)}, {flight_count} AS l0_seg), NULL)"
    }
    booked = (
        compute_search_features(offers, details, skew)
        .filter("booking IS NOT NULL")
        .selectExpr("*", "booking.*")
    )
    return add_fare_features(add_time_features(booked)).selectExpr(
        *BOOKING_CONTEXT_COLUMNS, *MEASURES
    )


def find_anchored_bookings(
    offers: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Return ``find_bookings`` with an ``anchor`` column: the booking with the highest ``Id`` in the same search.

    Rows of a search may have conflicting travellers, companies or request times. The anchor's values take precedence.
    """
    skew = skew or SkewDetector(offers)
    anchor_agg = {"anchor": f"max(struct({ID}, requestDate, profileId, companyID))"}
    return with_group_aggregates(
        find_bookings(offers, skew), [SEARCH_ID], anchor_agg, skew
    )
