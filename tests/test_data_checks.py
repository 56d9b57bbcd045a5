"""Tests for data quality audits and column profiling, checked against hand-computed results."""

from __future__ import annotations

from farepick.operators import data_checks
from farepick.operators.vectors import FeatureVectors
from farepick.schema import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from tests.rows import day, make_df, values

SEARCH_CONTEXT = {"profileId": 1, "companyID": 2, "requestDate": day(0)}


def test_audit_counts_duplicates_and_quarantines_with_reasons(spark):
    searches = {
        "sound": [{"selected": 1, "taxes": 1.0}, {"taxes": 1.0}, {"totalPrice": 1.0}],
        "twice": [
            {"selected": 1, "searchRoute": "MOWLED"},
            {"selected": 1, "searchRoute": "mowled"},
        ],
        "mixed": [{}, {"profileId": None}],
        "anonymous": [{"selected": 1, "companyID": None}],
    }
    offers_df = make_df(
        spark,
        [
            SEARCH_CONTEXT | row | {"ranker_id": search_id}
            for search_id, rows in searches.items()
            for row in rows
        ],
    )
    audit_df = data_checks.audit_searches(offers_df)
    assert sorted(audit_df.collect()) == [
        ("anonymous", 1, 1, 0, True, False, False),
        ("mixed", 2, 0, 0, True, True, False),
        ("sound", 3, 1, 1, False, False, True),
        ("twice", 2, 2, 0, False, False, False),
    ]
    reasons = [["several_bookings"]] * 2 + [
        ["no_booking", "missing_context", "mixed_context"]
    ] * 2
    assert values(
        data_checks.get_quarantined_offers(offers_df, audit_df), "reasons"
    ) == [*reasons, ["missing_context"]]


def test_columns_are_uninformative_if_constant_or_over_90_percent_null(spark):
    schema = build_schema({"constant": STRING, "empty": DOUBLE, "borderline": STRING})
    rows = [
        {"constant": "x", "borderline": "a"},
        {"constant": "x", "borderline": "a "},
    ] + [{"constant": "x"}] * 18
    assert sorted(
        data_checks.profile_columns(make_df(spark, rows, schema)).collect()
    ) == [
        ("borderline", 20, 18, 0.9, False, False),
        ("constant", 20, 0, 0.0, True, True),
        ("empty", 20, 20, 1.0, True, True),
    ]


def test_skew_report_detects_feature_missing_at_serving_time(spark):
    def make_vectors(rows: list[dict]) -> FeatureVectors:
        df = make_df(
            spark, rows, build_schema({"Id": LONG, "seats": DOUBLE, "vip": BOOLEAN})
        )
        return FeatureVectors.of(df, ["seats", "vip"])

    training_rows = [{"seats": 2.0, "vip": True}, {"seats": 4.0}]
    serving_rows = [{"seats": -1.0, "vip": False}]
    assert sorted(
        data_checks.compute_training_serving_skew(
            make_vectors(training_rows), make_vectors(serving_rows)
        ).collect()
    ) == [
        ("seats", 0.0, 3.0, 2.0, 4.0, 1.0, None, None, None),
        ("vip", 0.5, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0),
    ]
