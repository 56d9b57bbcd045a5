"""Tests for the physical plan properties that the design relies on."""

from __future__ import annotations

import re

import pytest

from farepick.operators.feature_table import build_scoring_features
from farepick.operators.skew import GROUP_LIMIT_CONF_KEY, SkewDetector
from farepick.operators.splitting import split_by_position
from farepick.queries import evaluation, features, history, ranking
from farepick.queries.tables import fit_with_saved_codes, train_offers, load_test_offers
from farepick.sources.sizes import is_broadcastable
from farepick.sources.workspace import materialize
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        return plan

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"\bExchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "job", [features.time_features, features.duration_features, features.fare_features]
)
def test_offer_features_avoid_shuffles_and_python_udfs(spark, tiny_dir, plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job(spark, tiny_dir)))


def test_search_features_shuffle_once_and_prune_columns(spark, tiny_dir, plan_of):
    ranks = features.search_ranks(spark, tiny_dir)
    assert get_shuffle_keys(plan_of(ranks)) == ["ranker_id"]
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(ranks, "formatted"))
    assert set(re.findall(r"(\w+):", schema)) == {
        "Id",
        "ranker_id",
        "totalPrice",
        "legs0_duration",
        "legs1_duration",
    }


def test_hit_rate_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", plan_of(evaluation.hit_rate(spark, tiny_dir))
    )


def test_penalty_sweep_settings_share_one_shuffle(spark, tiny_dir, plan_of):
    assert get_shuffle_keys(plan_of(evaluation.penalty_sweep(spark, tiny_dir))) == [
        "ranker_id"
    ]
    assert get_shuffle_keys(plan_of(ranking.hour_penalty(spark, tiny_dir))) == [
        "ranker_id"
    ]


def test_history_shuffles_bookings_once_by_entity(spark, tiny_dir, plan_of):
    assert (
        get_shuffle_keys(plan_of(history.company_history(spark, tiny_dir))).count(
            "entity"
        )
        == 1
    )


def test_validation_split_filter_is_pushed_down(spark, tiny_dir, plan_of):
    validation = split_by_position(train_offers(spark, tiny_dir)).validation
    assert "GreaterThanOrEqual(Id," in plan_of(validation, "formatted")


def test_lookups_above_threshold_are_not_broadcast(
    spark, tiny_dir, plan_of, no_broadcasts
):
    state = fit_with_saved_codes(
        train_offers(spark, tiny_dir), tiny_dir
    ).state_for_scoring()
    assert "Broadcast" not in plan_of(
        build_scoring_features(load_test_offers(spark, tiny_dir), state).rows
    )


@pytest.mark.parametrize("limit", [10_000, 100], ids=["ordinary", "some oversized"])
def test_scoring_shuffles_offers_once_when_statistics_are_large(
    spark, tiny_dir, plan_of, set_option, limit
):
    state = fit_with_saved_codes(
        train_offers(spark, tiny_dir), tiny_dir
    ).state_for_scoring()
    expected = build_scoring_features(
        load_test_offers(spark, tiny_dir), state
    ).rows.toArrow()
    set_option("spark.sql.autoBroadcastJoinThreshold", "10KB")
    set_option(GROUP_LIMIT_CONF_KEY, limit)
    assert not is_broadcastable(state.profile_stats) and not is_broadcastable(
        state.company_stats
    )
    actual = build_scoring_features(load_test_offers(spark, tiny_dir), state).rows
    assert get_shuffle_keys(plan_of(actual).split("FileScan")[0]) == ["ranker_id"]
    assert_same_rows(actual, expected)


def test_training_offers_shuffle_once_and_history_join_reuses_partitioning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        fit_with_saved_codes(train_offers(spark, tiny_dir), tiny_dir)
        .training_features()
        .rows
    )
    # Spark prints the offers subplan first, from the final operator down to the scan.
    subplan = plan[: plan.index("FileScan")]
    assert get_shuffle_keys(subplan) == ["ranker_id"]
    assert "SortMergeJoin" in subplan


def test_wide_table_packed_into_array_is_not_broadcast(spark, plan_of, set_option):
    wide = materialize(
        spark.range(2_000).selectExpr(
            "id AS key", *(f"rand({i}) AS c{i}" for i in range(96))
        )
    )
    packed = wide.selectExpr("key", "array(* EXCEPT (key)) AS packed")
    df = spark.range(10).selectExpr("id AS Id", "id AS key")
    set_option("spark.sql.autoBroadcastJoinThreshold", "200KB")
    assert "Broadcast" in plan_of(df.join(packed, "key", "left"))
    assert "Broadcast" not in plan_of(SkewDetector(df).join(df, packed, "key"))
