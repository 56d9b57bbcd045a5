"""Tests for within-search features on both regular and oversized searches."""

from __future__ import annotations

import pytest

from farepick.operators.search_features import (
    filter_large_searches,
    compute_search_boundaries,
    compute_search_features,
)
from tests.rows import make_df, make_scored_searches


def test_ranks_flags_and_deviations(spark, both_paths):
    direct = {"legs0_segments0_duration": "01:00:00"}
    rows = [{"totalPrice": 10.0}, {"totalPrice": 10.0}, {"totalPrice": 20.0, **direct}]
    rows += [{"totalPrice": 30.0, **direct}] * 3 + [
        {"legs0_segments1_marketingCarrier_code": "", **direct}
    ]
    rows += [{"ranker_id": "alone", "totalPrice": 5.0}] + [
        {"ranker_id": "unpriced"}
    ] * 4
    actual = (
        compute_search_features(make_df(spark, rows))
        .toArrow()
        .sort_by("Id")
        .to_pydict()
    )

    assert actual["price_rank"] == [1.5, 1.5, 3, 5, 5, 5, None, 1] + [None] * 4
    assert actual["price_pct_rank"][:3] == [0.25, 0.25, 0.5]
    assert actual["duration_rank"] == [4] * 7 + [1] + [2.5] * 4
    assert actual["is_cheapest"] == [1, 1, 0, 0, 0, 0, None, 1] + [None] * 4
    assert actual["is_direct_cheapest"] == [0, 0, 1] + [0] * 9
    assert actual["is_min_segments"] == [1] * 6 + [0] + [1] * 5
    assert actual["price_from_median"][0] == pytest.approx(-1.384796, abs=1e-6)
    assert actual["price_from_median"][6:] == [None] * 6
    assert actual["duration_from_median"] == [0] * 7 + [None] + [0] * 4


def test_search_with_exactly_ten_offers_is_dropped(spark, both_paths):
    filtered = filter_large_searches(
        make_scored_searches(spark, [(10, []), (11, []), (2, [])])
    )
    assert [
        tuple(row) for row in filtered.select("ranker_id", "group_size").collect()
    ] == [("s1", 11)] * 11


def test_boundaries_follow_code_point_order(spark):
    offers = make_df(
        spark, [{"ranker_id": key} for key in ["b", "Z", "b", "я", "", "Z", "b"]]
    )
    actual = (
        compute_search_boundaries(offers)
        .select("group_no", "ranker_id", "group_size", "group_start")
        .collect()
    )
    assert sorted(actual) == [
        (0, "", 1, 0),
        (1, "Z", 2, 1),
        (2, "b", 3, 3),
        (3, "я", 1, 6),
    ]
