"""Tests for large-table optimizations in feature preparation, training and model explanation. All offers are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from farepick.functions.batches import rebatch_by_size
from farepick.learning import explanations
from farepick.learning.scoring import Scorer
from farepick.operators.vectors import FeatureVectors
from farepick.operators.vocabulary import fit_vocabulary
from farepick.schema import TREE_NODES_SCHEMA
from farepick.session import BATCH_SETTING
from farepick.sources.workspace import materialize
from tests.rows import make_df, make_stump, values
from tests.test_large_tables import get_physical_plan

N_OFFERS, N_HABITS = 6_000, 40


@pytest.fixture
def vectors(spark) -> FeatureVectors:
    """Build vectors for 30-offer searches with shared history features and some null, sentinel (-1) or NaN prices."""
    price_expr = "CASE id % 500 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN double('nan') ELSE id % 700 / 7 END AS price"
    history_exprs = (
        f"double(id div 30 % {index + 2}) AS habit_{index}" for index in range(N_HABITS)
    )
    key_exprs = (
        "id AS Id",
        "string(id div 30) AS ranker_id",
        "bigint(id % 30 = 0) AS selected",
    )
    df = spark.range(0, N_OFFERS, 1, 1).selectExpr(
        *key_exprs, price_expr, *history_exprs
    )
    return FeatureVectors.of(df, df.columns[len(key_exprs) :])


def test_rebatching_preserves_rows_and_order():
    batches = [
        pa.record_batch({"n": part})
        for part in np.split(np.arange(23), [0, 2, 3, 15, 15, 20])
    ]
    rebatched = [batch["n"].to_pylist() for batch in rebatch_by_size(batches, 5)]
    assert rebatched == [
        list(range(start, min(start + 5, 23))) for start in range(0, 23, 5)
    ]


def test_training_uses_small_arrow_batches_unless_size_is_configured(
    spark, vectors, set_option
):
    set_option(BATCH_SETTING, "32m")
    vectors.stashed()
    assert spark.conf.get(BATCH_SETTING) == "32m"
    spark.conf.unset(BATCH_SETTING)
    vectors.stashed()
    assert spark.conf.get(BATCH_SETTING) == str(4 << 20)


def test_categories_are_deduplicated_before_resolving_column_names(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "farepick.operators.vocabulary.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    offers = spark.range(4).selectExpr(
        "id % 2 AS fare", "nullif(string(id div 2), '0') AS cabin"
    )
    codes = sorted(map(tuple, fit_vocabulary(offers, offers.columns).collect()))
    assert codes == [("cabin", "1", 0), ("fare", "0", 0), ("fare", "1", 1)]
    assert set(
        re.findall(
            r"HashAggregate\(keys=\[(\w+)", get_physical_plan(materialized_dfs[0])
        )
    ) == {"_place"}


def test_offers_with_same_decision_path_share_one_shap_traversal(spark, monkeypatch):
    traversal_sizes = []
    original_below = explanations._TreeShapExplainer._below

    def record_traversal(explainer, path, product, asked):
        traversal_sizes.append(len(product))
        return original_below(explainer, path, product, asked)

    monkeypatch.setattr(explanations._TreeShapExplainer, "_below", record_traversal)
    nodes = make_df(spark, make_stump(0), TREE_NODES_SCHEMA)
    forest = Scorer(nodes)._share(nodes, ["price"]).value
    matrix = np.array([[*range(20), np.nan], [np.nan] * 21])
    shap_values = np.zeros_like(matrix)
    assert explanations._TreeShapExplainer(forest, 0, matrix, shap_values).base == 1.5
    assert shap_values[0] == pytest.approx([-0.5] * 10 + [0.5] * 10 + [1.5])
    assert set(traversal_sizes) == {3}
