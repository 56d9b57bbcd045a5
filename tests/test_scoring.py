"""Tests for scoring with saved tree ensembles, including malformed trees."""

from __future__ import annotations

import math
import random
from itertools import permutations

import numpy as np
import pytest

from farepick.learning.ensemble import Ensemble
from farepick.learning.explanations import explain
from farepick.learning.scoring import Scorer, score_members
from farepick.operators.vectors import FeatureVectors
from farepick.queries.ranking import explain_scores
from farepick.schema import BOOLEAN, DOUBLE, LONG, TREE_NODES_SCHEMA, build_schema
from tests.comparing import assert_same_rows
from tests.rows import make_df, make_stump, values


def offers(spark) -> FeatureVectors:
    rows = [
        {"price": 9.999999999},
        {"price": 10.0, "vip": True},
        {"price": -1.0, "vip": False},
        {},
    ]
    df = make_df(
        spark, rows, build_schema({"Id": LONG, "price": DOUBLE, "vip": BOOLEAN})
    )
    return FeatureVectors.of(df, ["price", "vip"])


def test_scoring_handles_valid_and_malformed_nodes(spark):
    cases = [
        ({}, [1, 2, 3, 3]),
        ({"feature": "vip", "threshold": 0.5}, [3, 2, 1, 3]),
        ({"feature": "unknown"}, [3, 3, 3, 3]),
        ({"threshold": None}, [2, 2, 3, 3]),
        ({"yes_node": None, "no_node": 99_999}, [0, 0, 3, 3]),
        ({"missing_node": 500}, [1, 2, 0, 0]),
        ({"feature": None}, [0, 0, 0, 0]),
        ({"node_no": 7}, [0, 0, 0, 0]),
    ]
    nodes = make_df(
        spark,
        [node for i, (root, _) in enumerate(cases) for node in make_stump(i, **root)],
        TREE_NODES_SCHEMA,
    )
    scores = values(score_members(offers(spark), nodes), "scores")
    assert [list(member_scores) for member_scores in zip(*scores)] == [
        expected for _, expected in cases
    ]


def test_chunked_ensemble_scoring_matches_unchunked(spark):
    trees = [
        make_stump(member, tree, scale=member + tree / 8)
        for member in range(3)
        for tree in range(4)
    ]
    nodes = make_df(spark, [node for tree in trees for node in tree], TREE_NODES_SCHEMA)
    assert_same_rows(
        score_members(offers(spark), nodes, max_nodes=10),
        score_members(offers(spark), nodes),
    )


def test_feature_masking_with_cumulative_scores(spark):
    nodes = make_df(
        spark,
        make_stump(0, 0) + make_stump(0, 1, scale=10) + make_stump(1, 0, scale=100),
        TREE_NODES_SCHEMA,
    )
    scored = Scorer(nodes, by=["member_no", "tree_no"]).score(
        offers(spark), without=[(), ["price"]], cumulative=True
    )
    assert values(scored, "scores")[0] == [1, 11, 100, 3, 33, 300]


def test_merged_ensemble_preserves_distinct_members_after_save(spark, tmp_path):
    first = Ensemble(
        make_df(spark, make_stump(0), TREE_NODES_SCHEMA), [{"features": ["price"]}]
    )
    second = Ensemble(
        make_df(spark, make_stump(0, scale=10), TREE_NODES_SCHEMA),
        [{"features": ["price", "vip"]}],
    )
    loaded = first.joined_by(second).save(str(tmp_path))
    assert [member["features"] for member in loaded.members] == [
        ["price"],
        ["price", "vip"],
    ]
    assert values(score_members(offers(spark), loaded.nodes), "scores", "pred_score")[
        1
    ] == ([2, 20], 22)


def random_trees(features: list[str]) -> dict[int, dict]:
    """Generate trees with repeated and unknown features, dedicated missing-value branches and dangling child IDs."""
    rng, nodes = random.Random(1), {}

    def build_subtree(tree_no: int, depth: int) -> int:
        node = {
            "node_id": len(nodes),
            "member_no": 0,
            "tree_no": tree_no,
            "node_no": depth,
        }
        nodes[len(nodes)] = node
        node["cover"] = rng.choice([0.0, -1.0, *(rng.random() for _ in range(8))])
        if depth == 5 or rng.random() < 0.15:
            node["leaf_value"] = rng.choice([None, *(rng.gauss() for _ in range(5))])
        else:
            yes_id = build_subtree(tree_no, depth + 1)
            no_id = build_subtree(tree_no, depth + 1) if rng.random() < 0.9 else -1
            missing_id = (
                build_subtree(tree_no, 5)
                if rng.random() < 0.2
                else rng.choice([yes_id, no_id])
            )
            node |= {
                "feature": rng.choice([*features, "unknown"]),
                "threshold": rng.random(),
            }
            node |= {"yes_node": yes_id, "no_node": no_id, "missing_node": missing_id}
        return node["node_id"]

    for tree_no in range(6):
        build_subtree(tree_no, 0)
    return nodes


@pytest.mark.parametrize("max_nodes", [10_000, 100], ids=["whole", "in parts"])
def test_contributions_match_brute_force_shapley_values(spark, max_nodes):
    features = ["a", "b", "c", "d"]
    rng = random.Random(2)
    nodes = random_trees(features)
    rows = [
        {
            name: rng.choice([None, -1.0, *(rng.random() for _ in range(6))])
            for name in features
        }
        for _ in range(12)
    ]

    def compute_expectation(node_id: int, observed: dict) -> float:
        node = nodes.get(node_id, {})
        if "feature" not in node:
            return node.get("leaf_value") or 0.0
        if node["feature"] in [*observed, "unknown"]:
            value = observed.get(node["feature"])
            branch = (
                "missing"
                if value in (None, -1)
                else "yes" if value < node["threshold"] else "no"
            )
            return compute_expectation(node[f"{branch}_node"], observed)
        children = [
            nodes[child]
            for child in (node["yes_node"], node["no_node"])
            if child in nodes
        ]
        covers = {
            child["node_id"]: child["cover"] for child in children if child["cover"] > 0
        }
        return sum(
            cover / sum(covers.values()) * compute_expectation(child, observed)
            for child, cover in covers.items()
        )

    def explain_brute_force(row: dict) -> list[float]:
        def score_subset(subset: tuple) -> float:
            return sum(
                compute_expectation(i, {name: row[name] for name in subset})
                for i in nodes
                if nodes[i]["node_no"] == 0
            )

        shap_values = dict.fromkeys(features, 0.0)
        for order in permutations(features):
            for i, name in enumerate(order):
                shap_values[name] += (
                    score_subset(order[: i + 1]) - score_subset(order[:i])
                ) / math.factorial(len(features))
        return [score_subset(tuple(features)), score_subset(()), *shap_values.values()]

    df = make_df(
        spark, rows, build_schema({"Id": LONG} | dict.fromkeys(features, DOUBLE))
    )
    explanations = explain(
        FeatureVectors.of(df, features[::-1]),
        make_df(spark, nodes.values(), TREE_NODES_SCHEMA),
        max_nodes,
    )
    actual = values(
        explanations, "concat(array(pred_score, base_score), contributions)"
    )
    np.testing.assert_allclose(actual, list(map(explain_brute_force, rows)), atol=1e-12)


def test_saved_ensemble_contributions_sum_to_predicted_scores(spark, tiny_dir):
    explanations = explain_scores(spark, tiny_dir).toPandas()
    contributions = np.stack(explanations.contributions)
    assert contributions.shape == (600, 329)
    np.testing.assert_allclose(
        explanations.base_score + contributions.sum(axis=1),
        explanations.pred_score,
        atol=1e-9,
    )
