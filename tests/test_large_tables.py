"""Tests that jobs bound memory and disk usage at scale, simulated on small tables with lowered thresholds."""

from __future__ import annotations

import math
import re
import threading
from collections import Counter
from pathlib import Path

import pytest

from farepick.operators.data_checks import compute_training_serving_skew
from farepick.operators.feature_table import build_ranking_matrix
from farepick.operators.ordering import ensure_sorted_runs
from farepick.operators.search_features import compute_search_features
from farepick.operators.vectors import FeatureVectors
from farepick.plans.prepare import fit
from farepick.plans.upkeep import OfferTable
from farepick.queries import evaluation, ranking, streams
from farepick.queries.tables import create_run_settings, train_offers
from farepick.schema import DOUBLE, SCORED_OFFERS_SCHEMA, build_schema
from farepick.sources.sizes import KeySet
from farepick.sources.workspace import ScratchTable
from tests.comparing import assert_same_rows
from tests.rows import random_offers, values, write_table
from tests.test_streaming import get_shuffle_write_bytes

ID_LOOKUP_QUERIES = [
    ranking.cold_start_routing,
    ranking.column_penalty,
    evaluation.hit_rate_by_history_depth,
    streams.stream_daily_hit_rate,
    evaluation.penalty_by_column,
    ranking.hour_penalty,
    evaluation.rerank_hit_rate,
    evaluation.hit_rate_by_company,
    evaluation.penalty_sweep,
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    """Create a data directory with synthetic offers and scores."""
    path = tmp_path_factory.mktemp("data")
    offers = [
        row | dict.fromkeys(["pred_score", "score_0"], row["Id"] % 7.0)
        for row in random_offers(1, 200)
    ]
    member_schema = build_schema(
        {field.name: field.dataType for field in SCORED_OFFERS_SCHEMA}
        | {"score_0": DOUBLE}
    )
    write_table(path / "train_offers.parquet", offers)
    write_table(path / "scored_offers.parquet", offers, SCORED_OFFERS_SCHEMA)
    write_table(path / "member_scores.parquet", offers, member_schema)
    return path


@pytest.fixture
def large_offers(folder, set_option) -> None:
    """Set the broadcast threshold below the offers table size but above Spark's estimate for a narrow projection."""
    set_option(
        "spark.sql.autoBroadcastJoinThreshold",
        (folder / "train_offers.parquet").stat().st_size // 2,
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every scratch table written during the test."""
    plans, original_init = [], ScratchTable.__init__

    def recording_init(table, rows, **options):
        plans.append(get_physical_plan(rows))
        original_init(table, rows, **options)

    monkeypatch.setattr(ScratchTable, "__init__", recording_init)
    return plans


@pytest.mark.parametrize("job", ID_LOOKUP_QUERIES)
def test_narrow_projection_of_large_table_is_not_broadcast(
    spark, folder, large_offers, stored_plans, job
):
    plans = [get_physical_plan(job(spark, str(folder))), *stored_plans]
    assert set(re.findall(r"(\w+Join) \[Id#.*LeftOuter", "".join(plans))) == {
        "SortMergeJoin"
    }


def test_reranking_scales_partitions_with_input_and_shuffles_once(
    spark, folder, monkeypatch, limit_groups
):
    limit_groups(200)
    expected = ranking.hour_penalty(spark, str(folder)).toArrow()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "farepick.operators.skew._ROWS_PER_TASK", expected.num_rows / (2.5 * cores)
    )
    plan = get_physical_plan(evaluation.penalty_by_column(spark, str(folder)))
    assert re.findall(r"Exchange hashpartitioning\(ranker_id#\d+, (\d+)", plan) == [
        str(3 * cores)
    ]
    assert_same_rows(ranking.hour_penalty(spark, str(folder)), expected)


def test_search_features_scale_partitions_with_input(
    spark, folder, monkeypatch, limit_groups
):
    limit_groups(200)
    offers = train_offers(spark, str(folder))
    cores = spark.sparkContext.defaultParallelism
    expected = compute_search_features(offers).toArrow()
    monkeypatch.setattr(
        "farepick.operators.skew._ROWS_PER_TASK", expected.num_rows / (2.5 * cores)
    )
    actual = compute_search_features(offers)
    assert re.findall(
        r"Exchange hashpartitioning\(ranker_id#\d+, (\d+)", get_physical_plan(actual)
    ) == [str(3 * cores)]
    assert_same_rows(actual, expected)


def test_ranking_matrix_does_not_shuffle_feature_vectors(spark, folder):
    offers = train_offers(spark, str(folder))
    vectors = fit(
        offers, create_run_settings(spark, str(folder), "matrix")
    ).training_features()
    # Spark prints the offers subplan first, from the final operator down to the scan.
    subplan = get_physical_plan(build_ranking_matrix(vectors, offers)).split(
        "FileScan"
    )[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", subplan) == ["ranker_id"]


def test_large_upsert_shuffles_small_fraction_of_target_table(
    spark, tmp_path, no_broadcasts
):
    offers = spark.range(40_000).selectExpr("id AS Id", "sha2(string(id), 512) AS fare")
    updates = spark.range(0, 41_000, 50).selectExpr(
        "id AS Id", "'new' AS fare", "id AS delivery_id"
    )
    target = OfferTable(spark, str(tmp_path))
    bytes_before = get_shuffle_write_bytes(spark)
    target.start(offers)
    target.merge(updates)
    merged = target.table.read().toArrow()
    assert get_shuffle_write_bytes(spark) - bytes_before < merged.nbytes / 10
    assert Counter(merged["merge_action"].to_pylist()) == {
        "kept": 39_200,
        "updated": 800,
        "inserted": 20,
    }


def test_anti_join_on_large_key_set_preserves_nulls_and_duplicates(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("farepick.sources.sizes._MAX_WORDS", 20)
    df = spark.range(6_000).selectExpr("int(nullif(id % 3000, 7)) AS key", "id")
    keys = spark.range(1, 3_000, 3).selectExpr("nullif(id, 7) AS key")
    assert_same_rows(KeySet(keys).rows_not_in(df), df.join(keys, "key", "left_anti"))


def test_ensure_sorted_runs_sorts_unordered_input(spark):
    df = spark.range(1_000).selectExpr("id * 7 % 1000 AS Id")
    assert [row.Id for row in ensure_sorted_runs(df, "Id").collect()] == list(
        range(1_000)
    )


def test_training_serving_skew_does_not_explode_vectors(spark):
    rows = [
        (1.0, None, math.nan),
        (-1.0, -1.0, 2.0),
        (None, None, 3.0),
        (4.0, None, None),
    ]
    vectors = FeatureVectors.of(
        spark.createDataFrame(rows, "a double, b double, c double").coalesce(2),
        list("abc"),
    )
    report = compute_training_serving_skew(vectors, vectors)
    assert "Generate" not in get_physical_plan(report)
    actual = {row.feature: repr(row[1:5]) for row in report.collect()}
    assert actual == {
        "a": "(0.5, 2.5, 1.0, 4.0)",
        "b": "(1.0, None, None, None)",
        "c": "(0.25, nan, 2.0, nan)",
    }
