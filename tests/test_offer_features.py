"""Tests for per-offer features against hand-computed values. The malformed strings are synthetic."""

from __future__ import annotations

import math

import pytest

from farepick.operators import offer_features as features
from farepick.schema import segment_columns
from tests.rows import make_df, values


def test_parses_only_valid_timestamps_in_exact_format(spark):
    cases = {
        "2024-01-07T09:59:00": (9, 7, 1),
        "2024-01-08T17:00:00": (17, 1, 1),
        "2024-02-29T21:00:00": (21, 4, 0),
        "2024-03-10T02:30:00": (2, 7, 0),
    }
    invalid = [
        None,
        "",
        "n/a",
        "2024-02-30T10:15:00",
        "2024-06-11T24:00:00",
        "2024-06-11T08:00:60",
        "2024-06-11",
    ]
    invalid += [
        " 2024-01-07T09:59:00",
        "2024-01-07T09:59:00\n",
        "2024-01-07 09:59:00",
        "2024-01-07T09:59:00Z",
    ]
    cases |= dict.fromkeys(invalid, (12, 0, 0))
    offers = features.add_time_features(
        make_df(spark, [{"legs1_arrivalAt": text} for text in cases])
    )
    columns = (
        f"legs1_arrivalAt_{suffix}" for suffix in ("hour", "weekday", "business_time")
    )
    assert values(offers, *columns) == list(cases.values())


def test_parses_durations_to_minutes(spark):
    cases = {
        "02:40:00": 160,
        "1.03:15:59": 1635,
        "02:40": 120,
        "-01:20:00": 20,
        " 02:40:00": 40,
        "100:5:": 6005,
    }
    cases |= {
        "2.x": 2880,
        "": 0,
        "PT3H15M": 0,
        None: 0,
        "٠٢:٤٠:٠٠": 0,
        "9" * 30 + ":00:00": 0,
    }
    offers = features.add_itinerary_features(
        make_df(spark, [{"legs0_duration": text} for text in cases])
    )
    assert values(offers, "legs0_duration") == list(cases.values())


def test_total_duration_ratio_and_one_way_flag(spark):
    return_leg = {"legs1_segments0_departureFrom_airport_iata": "LED"}
    rows = [
        {"legs0_duration": "02:00:00", **return_leg},
        {"legs0_duration": "02:00:00", "legs1_duration": "00:59:00", **return_leg},
        {"legs0_duration": "02:00:00", "legs1_duration": "00:59:00"},
    ]
    offers = features.add_itinerary_features(make_df(spark, rows))
    assert values(offers, "total_duration", "duration_ratio", "is_one_way") == [
        (120, 1, 1),
        (179, 2, 0),
        (179, 2, 1),
    ]


def test_segment_counts_use_raw_duration_strings(spark):
    direct_return = {
        "legs1_duration": "01:00:00",
        "legs1_segments0_departureFrom_airport_iata": "LED",
    }
    rows = [
        {"legs0_segments0_duration": "", "legs1_segments0_duration": "01:00:00"},
        {
            "legs0_segments0_duration": "01:00:00",
            "legs1_segments0_duration": "01:00:00",
            **direct_return,
        },
        {"legs0_segments0_duration": "junk", "legs0_segments3_duration": "01:00:00"},
    ]
    offers = make_df(spark, rows)
    columns = ("n_segments_leg0", "is_direct_leg0", "is_direct_leg1", "both_direct")
    assert values(features.add_itinerary_features(offers), *columns) == [
        (1, 1, 0, 0),
        (1, 1, 1, 1),
        (2, 0, 0, 0),
    ]
    after_fill = features.add_itinerary_features(offers, count_filled_durations=True)
    assert values(after_fill, *columns) == [(3, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_missing_segment_columns_are_treated_as_null(spark):
    offers = make_df(spark, [{}]).drop(
        *segment_columns("duration", "marketingCarrier_code")
    )
    assert values(
        features.add_offer_features(offers),
        "l0_seg",
        "total_segments",
        "is_major_carrier",
    ) == [(0, 0, 0)]


def test_undefined_price_features_are_null(spark):
    rows = [
        {"totalPrice": 99.0, "taxes": 10.0},
        {"totalPrice": -1.0, "taxes": -1.0},
        {"totalPrice": 0.0},
    ]
    actual = values(
        features.add_price_features(make_df(spark, rows)), *features.PRICE_FEATURES
    )
    assert actual == [
        pytest.approx((9, 0.1, math.log(100))),
        (None, None, None),
        (None, None, 0),
    ]


def test_loyalty_features(spark):
    cases = {
        (None, None): (0, None),
        ("", False): (0, 0),
        ("SU", None): (1, 1),
        ("/SU//", False): (4, 1),
    }
    rows = [
        {"frequentFlyer": programmes, "isVip": is_vip} for programmes, is_vip in cases
    ]
    offers = features.add_traveller_features(make_df(spark, rows))
    assert values(offers, "n_ff_programs", "is_vip_freq") == list(cases.values())


def test_free_cancel_uses_three_valued_logic(spark):
    cases = {(0.0, 1.0): 1, (5.0, 1.0): 0, (None, 1.0): None, (None, 0.0): 0}
    rows = [
        {"miniRules0_monetaryAmount": fee, "miniRules0_statusInfos": allowed}
        for fee, allowed in cases
    ]
    assert values(
        features.add_fare_features(make_df(spark, rows)), "free_cancel"
    ) == list(cases.values())


def test_cabin_features(spark):
    cases = {(1.0, 2.0): (1.5, -1), (2.0, None): (2, 2), (None, None): (None, 0)}
    rows = [
        dict(zip(segment_columns("cabinClass", segments=[0]), classes))
        for classes in cases
    ]
    offers = features.add_fare_features(make_df(spark, rows))
    assert values(offers, "avg_cabin_class", "cabin_class_diff") == list(cases.values())


def test_route_and_carrier_flags_require_exact_match(spark):
    cases = {
        ("MOWLED", "SU"): (1, 1),
        ("mowled", "SU "): (0, 0),
        (None, None): (None, None),
    }
    rows = [
        {"searchRoute": route, "legs0_segments0_marketingCarrier_code": carrier}
        for route, carrier in cases
    ]
    offers = features.add_route_carrier_flags(make_df(spark, rows))
    assert values(offers, *features.ROUTE_CARRIER_FLAGS) == list(cases.values())
