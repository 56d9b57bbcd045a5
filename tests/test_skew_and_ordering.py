"""Tests for the skew-handling utilities that distribute hot keys across partitions."""

from __future__ import annotations

import pytest

from farepick.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    find_kth_smallest,
)
from farepick.operators.skew import SkewDetector, spread_aggregates, window_aggregates
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark, limit_groups):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    limit_groups(50)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 97 + 1 END"
    )
    return spark.range(0, 1200, 1, 4).selectExpr(
        "id AS Id", f"{key_expr} AS key", "hash(id) % 20 AS value"
    )


def test_hot_keys_are_returned_with_row_counts(rows):
    assert dict(SkewDetector(rows).hot_keys("key").collect()) == {0: 400, None: 200}
    assert SkewDetector(rows).hot_keys("Id") is None


def test_hot_keys_are_detected_by_sampling(spark, limit_groups):
    limit_groups(20_000)
    keys = spark.range(150_000).selectExpr("IF(id % 3 = 0, -1, id % 50) AS key")
    assert dict(SkewDetector(keys).hot_keys("key").collect()) == {
        -1: pytest.approx(50_000, rel=0.2)
    }


def test_thousands_of_hot_keys_are_salted_and_other_keys_use_regular_path(
    spark, limit_groups, set_option
):
    limit_groups(10)
    set_option("spark.sql.adaptive.enabled", False)
    df = spark.range(91_000).selectExpr(
        "id AS Id", "IF(id < 90000, id % 3000, id) AS key"
    )
    detector = SkewDetector(df)
    assert (
        detector.route(
            df,
            "key",
            ordinary=lambda subset: subset,
            oversized=lambda subset: subset.limit(0),
        ).count()
        == 1_000
    )
    joined = detector.shuffle_join(df, spark.range(3_000).toDF("key"), "key", "inner")
    partition_counts = (
        joined.selectExpr("key", "spark_partition_id() AS task")
        .toPandas()
        .groupby("key")
        .task.nunique()
    )
    assert len(partition_counts) == 3_000 and partition_counts.min() > 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, no_broadcasts, how):
    lookup = spark.range(60).selectExpr("nullif(id, 59) AS key", "id * 2 AS found")
    assert_same_rows(
        SkewDetector(rows).join(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, rows, no_broadcasts, set_option
):
    set_option("spark.sql.adaptive.enabled", False)
    joined = SkewDetector(rows).join(
        rows, spark.range(60).selectExpr("id AS key"), "key"
    )
    assignments = joined.selectExpr("key", "spark_partition_id() AS task").collect()
    partitions_by_key = {
        key: {row.task for row in assignments if row.key == key} for key in (0, None, 5)
    }
    assert (
        len(partitions_by_key[0]) > 4
        and len(partitions_by_key[None]) > 4
        and len(partitions_by_key[5]) == 1
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_spread_aggregates_match_window_aggregates_including_null_keys(
    rows, set_option, threshold
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    aggregates = {"n": "count(*)", "highest": "max(value)"}
    assert_same_rows(
        spread_aggregates(rows, ["key"], aggregates),
        window_aggregates(rows, ["key"], aggregates),
    )


def test_running_totals_match_window_functions(rows):
    totals = add_running_totals(
        rows, ["key"], ["value", "Id"], before={"earlier": "value"}, overall={"n": "1"}
    )
    prefix_sum_expr = (
        "sum(value) OVER (PARTITION BY key ORDER BY value, Id) - value AS earlier"
    )
    assert_same_rows(
        totals,
        rows.selectExpr("*", prefix_sum_expr, "count(*) OVER (PARTITION BY key) AS n"),
    )


def test_row_numbers_match_window_function_on_skewed_data(rows):
    expected = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value DESC, Id) - 1L AS place",
    )
    assert_same_rows(add_row_numbers(rows, "key", ["-value", "Id"], "place"), expected)


def test_find_kth_smallest_handles_gaps_and_extreme_values(spark):
    numbers = [-(2**63), -5, 0, 1, 10**10, 2**63 - 1]
    df = spark.sql(
        f"SELECT explode(array({', '.join(f'{number}L' for number in numbers)})) AS Id"
    )
    assert [
        find_kth_smallest(df, "Id", k, numbers[0], numbers[-1]) for k in (0, 2, 3, 5)
    ] == [numbers[k] for k in (0, 2, 3, 5)]
