"""Tests for ranking, reranking and evaluation metrics against hand-computed values."""

from __future__ import annotations

import math

import pytest

from farepick.evaluation import breakdowns, comparisons, metrics
from farepick.operators.cold_start import route_scores
from farepick.operators.ranking import rank_by_score, top_k
from farepick.operators.reranking import apply_hour_penalty
from farepick.schema import (
    DOUBLE,
    INT,
    LONG,
    SCORED_OFFERS_SCHEMA,
    STRING,
    build_schema,
)
from tests.rows import day, make_df, make_scored_searches, values

HOURLY_SCORES_SCHEMA = build_schema(
    {"Id": LONG, "ranker_id": STRING, "hour": INT, "pred_score": DOUBLE}
)


def test_ties_are_broken_by_lowest_id(spark, both_paths):
    rows = [
        {"pred_score": score, "selected": int(score == 0)}
        for score in (-0.0, 2.0, 0.0, 2.0, 5.0)
    ]
    scored = make_df(spark, rows, SCORED_OFFERS_SCHEMA)
    assert values(rank_by_score(scored), "selected") == [4, 2, 5, 3, 1]
    assert values(top_k(scored, k=2), "Id", "score_rank") == [(1, 2), (4, 1)]


def test_hour_penalty_demotes_lower_scored_offer_in_same_hour(spark, both_paths):
    rows = [
        {"hour": hour, "pred_score": score}
        for hour, score in [(8, 1.0), (8, 0.9), (9, 0.895), (None, 0.1)]
    ]
    penalized = apply_hour_penalty(make_df(spark, rows, HOURLY_SCORES_SCHEMA), ["hour"])
    assert values(penalized, "pred_score") == pytest.approx([1.0, 0.89, 0.895, 0.1])


@pytest.mark.parametrize(
    ("step", "buckets"),
    [(1, [1, 3, 23]), (2, [0, 4, 0]), (3, [0, 3, 0]), (5, [0, 5, 25])],
)
def test_hour_buckets_round_half_to_even_and_wrap_at_24(spark, step, buckets):
    scored = make_df(
        spark,
        [{"hour": hour, "pred_score": 1.0} for hour in (1, 3, 23)],
        HOURLY_SCORES_SCHEMA,
    )
    assert (
        values(apply_hour_penalty(scored, ["hour"], hour_step=step), "hour_rounded")
        == buckets
    )


def test_cold_start_routes_to_even_indexed_members(spark):
    scored = spark.range(2).selectExpr(
        "id AS Id", "id + 1 AS ranker_count", "1 AS a", "10 AS b", "100 AS c"
    )
    assert values(route_scores(scored, ["a", "b", "c"]), "pred_score") == [101, 10]


def test_hit_rate_excludes_small_searches_and_includes_unbooked_searches(spark):
    scored = make_scored_searches(spark, [(10, [1]), (11, [2, 3]), (12, [4]), (11, [])])
    assert metrics.hit_rate(scored).collect() == [(3, 1, 1 / 3)]


def test_booked_ranks_for_multiple_score_expressions(spark, both_paths):
    scored = make_scored_searches(spark, [(30, [25, 28]), (11, []), (3, [1])])
    score_exprs = {
        "best_first": "pred_score",
        "worst_first": "-pred_score",
        "by_id": "0",
    }
    ranks = metrics.compute_booked_ranks(scored, score_exprs)
    assert sorted(ranks.collect()) == [
        ("s0", 30, 25, 3, 3),
        ("s1", 11, None, None, None),
    ]


def test_ndcg(spark):
    discount = 1 / math.log2(3)
    cases = {
        (1,): 1,
        (2,): discount,
        (3,): 0.5,
        (4,): 0,
        (): 1,
        (2, 5): discount / (1 + discount),
        (1, 2, 3, 4): 1,
    }
    actual = metrics.ndcg(
        make_scored_searches(spark, [(5, booked_ranks) for booked_ranks in cases])
    ).first()
    assert actual == (7, 1, pytest.approx(sum(cases.values()) / 7))


def test_reports_handle_no_eligible_searches(spark):
    scored = make_scored_searches(spark, [(3, [1])])
    outcomes = metrics.compute_search_outcomes(scored, metrics.CURVE_DEPTH)
    assert metrics.hit_rate(scored).collect() == [(0, 0, None)]
    assert metrics.bootstrap_hit_rate_interval(scored).collect() == [
        (0, None, None, None)
    ]
    assert breakdowns.search_size_quantiles(scored).collect() == [
        (0, None, None, None, None, None)
    ]
    assert breakdowns.hit_rate_curve(outcomes).collect() == [
        (k, 0, 0, None) for k in range(1, 21)
    ]
    assert breakdowns.hit_rate_by_size_band(outcomes).isEmpty()
    members = ["pred_score", "-pred_score"]
    assert comparisons.greedy_forward_selection(scored, members).collect() == [
        (1, 0, 0, None),
        (2, 1, 0, None),
    ]


@pytest.mark.parametrize(
    ("search_sizes", "bins"), [([11, 22, 352], [0, 10, 49]), ([12], [0])]
)
def test_log_bins_include_lower_bound(spark, search_sizes, bins):
    outcomes = metrics.compute_search_outcomes(
        make_scored_searches(spark, [(size, [1]) for size in search_sizes * 3])
    )
    assert [
        row.bin_idx for row in breakdowns.hit_rate_by_log_bin(outcomes).collect()
    ] == bins


def test_history_depth_excludes_all_bookings_from_current_search(spark):
    current = [{"ranker_id": "s0", "requestDate": day(50)}] + [
        {"ranker_id": "s0", "requestDate": day(0)}
    ] * 29
    others = [{"ranker_id": f"other{i}", "requestDate": day(41 + i)} for i in range(30)]
    offers = make_df(
        spark, [{"profileId": 1, "selected": 1, **row} for row in current + others]
    )
    actual = breakdowns.hit_rate_by_history_depth(
        make_scored_searches(spark, [(30, [1])]), offers
    )
    assert actual.collect() == [("3-9", 1, 1, 1.0)]
