"""Point-in-time history and entity statistics, against hand-worked rows and brute force."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farepick.functions.running_statistics import compute_running_statistics
from farepick.operators.bookings import find_anchored_bookings
from farepick.operators.entity_stats import entity_stats
from farepick.operators.history import compute_booking_history, fill_missing_history
from farepick.operators.sketched_history import compute_approx_booking_history
from farepick.schema import COMPANY, MEASURES, PROFILE, STATISTICS
from farepick.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.rows import day, make_df, random_offers

SEATS_COLUMN = "legs0_segments0_seatsAvailable"


def compute_summary_stats(values: list[float]) -> list[float]:
    ordered, n = sorted(values), len(values)
    if n == 0:
        return [0, -1, -1, -1, -1, -1]
    quartiles = [ordered[math.floor((n - 1) * share + 0.5)] for share in (0.25, 0.75)]
    deviation = statistics.stdev(values) if n > 1 else -1
    return [
        n,
        statistics.fmean(values),
        deviation,
        statistics.median(values),
        *quartiles,
    ]


def collect_history_values(bookings: list, key: str) -> dict[str, list[list[float]]]:
    """Per search with a usable anchor and per measure, the values of its history."""
    histories = {}
    for anchor in bookings:
        if (
            anchor.Id == anchor.anchor.Id
            and anchor[key] is not None
            and anchor.requestDate is not None
        ):
            earlier = [
                other
                for other in bookings
                if other[key] == anchor[key] and other.ranker_id != anchor.ranker_id
                if other.requestDate is not None
                and other.requestDate < anchor.requestDate
            ]
            histories[anchor.ranker_id] = [
                [row[m] for row in earlier if row[m] is not None] for m in MEASURES
            ]
    return histories


@pytest.fixture(scope="module")
def bookings(spark):
    return materialize(
        find_anchored_bookings(make_df(spark, random_offers(seed=1, n_searches=500)))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([math.nan, -2.5, 0.0, 0.1, 3.0, 1e4, "read"]), min_size=1
        ),
        min_size=1,
    )
)
def test_running_statistics_equal_brute_force(groups):
    events = [event for group in groups for event in group]
    starts = np.cumsum([0, *map(len, groups[:-1])])
    weights = np.array([int(event != "read") for event in events])
    values = np.array([7.0 if event == "read" else event for event in events])
    expected = [
        compute_summary_stats(
            [
                value
                for value in group[:place]
                if value != "read" and not math.isnan(value)
            ]
        )
        for group in groups
        for place, event in enumerate(group)
        if event == "read"
    ]
    np.testing.assert_allclose(
        compute_running_statistics(starts, weights, values),
        np.reshape(expected, (-1, 6)),
        atol=1e-7,
    )


@settings(deadline=None)
@given(
    st.lists(st.floats(-1e3, 1e3, width=32), min_size=1, max_size=4),
    st.floats(0.1, 1e3),
    st.integers(2, 9),
)
def test_equal_values_have_no_deviation_once_the_others_are_taken_back(
    others, value, n
):
    values = np.array([*others, *[value] * n, *others, 0.0])
    weights = np.array([1] * (len(others) + n) + [-1] * len(others) + [0])
    [(count, mean, *rest)] = compute_running_statistics(
        np.array([0]), weights, values
    ).tolist()
    assert (count, mean, rest) == (n, pytest.approx(value), [0, value, value, value])


def test_one_traveller_by_hand(spark):
    booked = {
        "a": (1, 10.0),
        "b": (2, 20.0),
        "c": (2, 40.0),
        "d": (3, None),
        "e": (4, 70.0),
    }
    rows = [
        {
            "ranker_id": search,
            "selected": 1,
            "profileId": 1,
            "requestDate": day(when),
            SEATS_COLUMN: seats,
        }
        for search, (when, seats) in booked.items()
    ]
    offers = make_df(
        spark, [*rows, {"ranker_id": "f", "profileId": 1, "requestDate": day(5)}]
    )
    bookings = find_anchored_bookings(offers)
    place = MEASURES.index(SEATS_COLUMN) * len(STATISTICS)
    history = dict(
        fill_missing_history(
            compute_booking_history(bookings, PROFILE), offers, PROFILE
        ).collect()
    )

    after_three = pytest.approx([3, 23.333333, 15.275252, 20, 20, 40])
    empty = [0, -1, -1, -1, -1, -1]
    after_one = [1, 10, -1, 10, 10, 10]
    expected = {
        "a": empty,
        "b": after_one,
        "c": after_one,
        "d": after_three,
        "e": after_three,
        "f": empty,
    }
    assert {
        search: found[place : place + 6] for search, found in history.items()
    } == expected
    overall = (
        entity_stats(bookings, PROFILE)
        .select(*(PROFILE.feature(SEATS_COLUMN, name) for name in STATISTICS))
        .first()
    )
    assert list(overall) == pytest.approx([4, 35, 26.457513, 30, 20, 40])


@pytest.mark.parametrize("limit", [10_000, 20], ids=["whole", "in blocks"])
def test_history_equals_brute_force(bookings, limit_groups, limit):
    limit_groups(limit)
    expected = collect_history_values(bookings.collect(), COMPANY.key)
    found = compute_booking_history(bookings, COMPANY).collect()
    assert sorted(search for search, _ in found) == sorted(expected)
    for search, history in found:
        np.testing.assert_allclose(
            history,
            np.ravel([compute_summary_stats(values) for values in expected[search]]),
            atol=1e-7,
        )


def test_sketched_history_keeps_exact_counts_and_its_rank_bound(bookings, limit_groups):
    limit_groups(20)
    expected = collect_history_values(bookings.collect(), COMPANY.key)
    found = compute_approx_booking_history(bookings, COMPANY).collect()
    assert sorted(search for search, _ in found) == sorted(expected)
    n_estimates = 0
    for search, history in found:
        for values, (count, _, _, median, q25, q75) in zip(
            expected[search], np.reshape(history, (-1, 6))
        ):
            ordered = sorted(values) or [-1]
            last = max(len(values) - 1, 0)
            assert count == len(values)
            assert q25 <= median <= q75
            for share, value in ((0.25, q25), (0.5, median), (0.75, q75)):
                assert (
                    ordered[math.floor(last * (share - 0.02))]
                    <= value
                    <= ordered[math.ceil(last * (share + 0.02))]
                )
            n_estimates += [median, q25, q75] != compute_summary_stats(values)[3:]
    assert n_estimates > 0


def test_later_bookings_leave_earlier_history_untouched(bookings):
    past = bookings.filter(bookings.requestDate <= day(100))
    assert_same_rows(
        compute_booking_history(past, PROFILE),
        compute_booking_history(bookings, PROFILE).join(
            past.filter("Id = anchor.Id"), "ranker_id", "left_semi"
        ),
        tolerance=0,
    )


def test_statistics_of_oversized_entities_equal_the_others(bookings, limit_groups):
    expected = entity_stats(bookings, COMPANY).toArrow()
    limit_groups(20)
    assert_same_rows(entity_stats(bookings, COMPANY), expected)
