"""Decompose an ensemble's score into exact per-feature Shapley values (Lundberg et al., "TreeSHAP", 2018).

On the path to a leaf, each feature has a *cover fraction* z, the fraction of cover that passes its splits, and a
per-offer *match indicator* o, which is 1 if the offer satisfies all those splits. The leaf's contribution to feature i
is its value times (o_i - z_i) times the integral, over t from 0 to 1, of the product of z (1 - t) + o t over the other
features. The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points, and partial products
are reused across leaves in one depth-first traversal per tree.

Offers with the same decision pattern (the same branch at every split) get the same SHAP values from a tree, so only one
representative per pattern is evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from farepick.learning.scoring import (
    MAX_BROADCAST_NODES,
    Forest,
    Scorer,
    sum_tree_predictions,
)
from farepick.operators.vectors import FeatureVectors
from farepick.schema import SCORE

# Branch indices: 0 = no, 1 = yes, 2 = missing.
_MISSING_BRANCH = 2
# This many base-3 branch indices fit in 64 bits alongside an offer's pattern ID.
_SPLIT_BATCH_SIZE = 20


class _PathCondition(NamedTuple):
    """The cover fraction (``share``) and match mask accumulated over one feature's splits on the current path."""

    share: float
    matches: np.ndarray


def _iter_children(
    forest: Forest, node: int, path: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield (child, branch mask, cover fraction) for each child, skipping any that would form a cycle."""
    targets = forest["next"][3 * node : 3 * node + 3]
    covers = np.fmax(forest["cover"][targets[:_MISSING_BRANCH]], 0.0)
    for child in sorted(set(targets.tolist()).difference(path)):
        yield child, targets == child, covers[
            targets[:_MISSING_BRANCH] == child
        ].sum() / (covers.sum() or 1.0)


def _max_path_features(forest: Forest, path: tuple[int, ...]) -> int:
    """Return the maximum number of distinct features on any root-to-leaf path that starts with ``path``."""
    if forest["is_leaf"][path[-1]]:
        return len(set(forest["feature"][list(path[:-1])].tolist()))
    children = set(forest["next"][3 * path[-1] : 3 * path[-1] + 3].tolist()).difference(
        path
    )
    return max(
        (_max_path_features(forest, (*path, child)) for child in children), default=0
    )


def _find_split_nodes(forest: Forest, root: int) -> list[int]:
    """Return the non-leaf nodes reachable from ``root``."""
    visited, stack = set(), [root]
    while stack:
        if (node := stack.pop()) not in visited and not forest["is_leaf"][node]:
            visited.add(node)
            stack += forest["next"][3 * node : 3 * node + 3].tolist()
    return sorted(visited)


def _branch_indices(values: np.ndarray, threshold: float) -> np.ndarray:
    return (values < threshold).view(np.uint8) + _MISSING_BRANCH * np.isnan(
        values
    ).view(np.uint8)


def _group_by_decision_pattern(
    forest: Forest, splits: list[int], matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each offer's decision pattern ID and the index of one representative offer per pattern."""
    pattern_ids = np.zeros(matrix.shape[1], np.int64)
    for split_batch in batched(splits, _SPLIT_BATCH_SIZE):
        for node in split_batch:
            pattern_ids *= 3
            pattern_ids += _branch_indices(
                matrix[forest["feature"][node]], forest["threshold"][node]
            )
        pattern_ids = pd.factorize(pattern_ids)[0]
    representatives = np.empty(pattern_ids.max() + 1, np.intp)
    representatives[pattern_ids] = np.arange(len(pattern_ids))
    return pattern_ids, representatives


@cache
def _gauss_legendre_quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


class _TreeShapExplainer:
    """Adds one tree's contributions to ``shap_values`` (same shape as ``matrix``) and computes its ``base`` value."""

    def __init__(
        self, forest: Forest, root: int, matrix: np.ndarray, shap_values: np.ndarray
    ):
        self._points, self._weights = _gauss_legendre_quadrature(
            max(1, (_max_path_features(forest, (root,)) + 1) // 2)
        )
        splits = _find_split_nodes(forest, root)
        pattern_ids, representatives = _group_by_decision_pattern(
            forest, splits, matrix
        )
        self._forest = forest
        self._absent = len(matrix) - 1
        self._values = {
            feature: matrix[feature].take(representatives)
            for feature in set(forest["feature"][splits].tolist())
        }
        self._totals = {
            feature: np.zeros(len(representatives)) for feature in self._values
        }
        self._unasked = _PathCondition(1.0, np.ones(len(representatives), bool))
        self.base = 0.0
        self._below((root,), np.ones((len(representatives), len(self._points))), {})
        for feature, pattern_totals in self._totals.items():
            shap_values[feature] += pattern_totals.take(pattern_ids)

    def _below(
        self,
        path: tuple[int, ...],
        product: np.ndarray,
        conditions: dict[int, _PathCondition],
    ) -> np.ndarray:
        """Sum leaf value times path product over the subtree, per representative offer and quadrature point."""
        forest, node = self._forest, path[-1]
        if forest["is_leaf"][node]:
            self.base += forest["value"][node] * math.prod(
                condition.share for condition in conditions.values()
            )
            return product * forest["value"][node]
        feature = forest["feature"][node]
        total = np.zeros_like(product)
        before = conditions.get(feature, self._unasked)
        branches = _branch_indices(self._values[feature], forest["threshold"][node])
        for child, branch_mask, cover_fraction in _iter_children(forest, node, path):
            if feature == self._absent:
                # A feature absent from the input always takes the missing branch and gets no attribution.
                total += (
                    self._below((*path, child), product, conditions)
                    if branch_mask[_MISSING_BRANCH]
                    else 0.0
                )
                continue
            after = _PathCondition(
                before.share * cover_fraction,
                before.matches & branch_mask.take(branches),
            )
            states = np.add(before.matches, after.matches, dtype=np.intp)
            ratios, attribution_deltas = self._changes(before.share, after.share)
            subtree_sum = self._below(
                (*path, child),
                product * ratios.take(states, axis=0),
                conditions | {feature: after},
            )
            self._totals[feature] += np.einsum(
                "op,op->o", subtree_sum, attribution_deltas.take(states, axis=0)
            )
            total += subtree_sum
        return total

    def _changes(
        self, fraction_before: float, fraction_after: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the factor ratios and attribution deltas that a split applies to its feature.

        Rows are indexed by match state: 0 = failed an earlier split, 1 = fails this split, 2 = still matches.
        """
        matches = np.array([[0, 1, 1], [0, 0, 1]])[:, :, None]
        fractions = np.array([[[fraction_before]], [[fraction_after]]])
        factors = fractions * (1 - self._points) + matches * self._points
        inverses = np.divide(
            1.0, factors, out=np.zeros_like(factors), where=factors > 0
        )
        attributions = (matches - fractions) * inverses * self._weights
        return factors[1] * inverses[0], attributions[1] - attributions[0]


def explain(
    vectors: FeatureVectors, nodes: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return each offer's keys, ``pred_score``, ``base_score`` and SHAP ``contributions`` in feature name order.

    The base score is the expected score when no features are known. It and the contributions sum to ``pred_score``.
    """
    feature_indices = vectors.places(vectors.names)

    def compute_shap_values(forest: Forest, matrix: np.ndarray) -> np.ndarray:
        shap_values = np.zeros_like(matrix)
        base_score = sum(
            _TreeShapExplainer(forest, root, matrix, shap_values).base
            for root in forest["roots"].tolist()
        )
        scores = sum_tree_predictions(
            forest, matrix, hidden=np.zeros(len(matrix), bool), n_groups=1
        )
        return np.concatenate(
            [scores, np.full_like(scores, base_score), shap_values[feature_indices]]
        )

    shap_df = Scorer(nodes, max_nodes=max_nodes).apply(
        vectors, compute_shap_values, width=2 + len(feature_indices)
    )
    contributions = f"slice(scores, 3, {len(feature_indices)}) AS contributions"
    return shap_df.selectExpr(
        *vectors.keys, f"scores[0] AS {SCORE}", "scores[1] AS base_score", contributions
    )
