"""Score a feature table using a table of tree nodes.

Each tree's root has ``node_no`` 0. A split routes values below its threshold to ``yes_node``, missing values and
unknown features to ``missing_node``, and everything else to ``no_node``. A node with a null feature is a leaf. A path
that never reaches a leaf, or ends in a leaf with a null value, scores 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from farepick.functions.batches import (
    to_feature_major_matrix,
    rebatch_by_size,
    to_list_array,
    to_float_array,
)
from farepick.functions.sql import aggregate, extend, union_all
from farepick.operators.vectors import FEATURES, FeatureVectors
from farepick.schema import DOUBLE, SCORE
from farepick.session import limit_arrow_batch_size
from farepick.sources.workspace import materialize

# About 150 MB of arrays in each Python worker.
MAX_BROADCAST_NODES = 3_000_000

_SCORING_BATCH_SIZE = 10_000
_BRANCH_COLUMNS = ("no_node", "yes_node", "missing_node")

Forest = dict[str, np.ndarray]
# Maps a forest and a (features x offers) matrix to an (outputs x offers) matrix.
ForestEvaluator = Callable[[Forest, np.ndarray], np.ndarray]


class Scorer:
    """Scores feature tables, summing tree predictions into one score per group of the node columns ``by``.

    Ensembles of up to ``max_nodes`` nodes are broadcast whole, with no shuffle. Larger ensembles are split into shards
    of about that size, and the partial scores are summed per offer.
    """

    def __init__(
        self,
        nodes: DataFrame,
        by: Sequence[str] = (),
        max_nodes: int = MAX_BROADCAST_NODES,
    ):
        node_counts = sorted(nodes.groupBy(*by).count().collect())
        self.groups = [tuple(row[:-1]) for row in node_counts]
        self._nodes, self._by = nodes, list(by)
        self._n_parts = math.ceil(sum(row[-1] for row in node_counts) / max_nodes)
        self._whole: dict[tuple[str, ...], Broadcast] = {}

    def score(
        self,
        vectors: FeatureVectors,
        without: Sequence[Collection[str]] = ((),),
        cumulative: bool = False,
    ) -> DataFrame:
        """Return each offer's keys and a ``scores`` array with one element per entry of ``groups``.

        ``without`` lists feature sets to mask as missing; the scores for each set are concatenated in order.
        With ``cumulative``, a group's score includes earlier groups with the same value in the first ``by`` column.
        """
        n_groups, groups = len(self.groups), self.groups
        feature_masks = [
            np.array([*(name in names for name in vectors.types), True])
            for names in without
        ]
        cumulative_groups = [
            i
            for i in range(1, n_groups)
            if cumulative and groups[i][0] == groups[i - 1][0]
        ]

        def sum_groups(forest: Forest, matrix: np.ndarray) -> np.ndarray:
            sums = np.stack(
                [
                    sum_tree_predictions(forest, matrix, mask, n_groups)
                    for mask in feature_masks
                ]
            )
            for group in cumulative_groups:
                sums[:, group] += sums[:, group - 1]
            return np.concatenate(sums)

        return self.apply(vectors, sum_groups, n_groups * len(without))

    def apply(
        self, vectors: FeatureVectors, evaluator: ForestEvaluator, width: int
    ) -> DataFrame:
        """Return each offer's keys and ``scores``: the ``width`` outputs of ``evaluator``, summed over all trees."""
        features = tuple(vectors.types)
        if self._n_parts <= 1:
            if features not in self._whole:
                self._whole[features] = self._share(self._nodes, features)
            return _evaluate_rows(vectors, self._whole[features], evaluator)
        vectors, partial_dfs = vectors.stashed(), []
        for shard in range(self._n_parts):
            nodes = self._nodes.filter(
                f"pmod(hash(member_no, tree_no), {self._n_parts}) = {shard}"
            )
            scored_df = materialize(
                _evaluate_rows(vectors, self._share(nodes, features), evaluator)
            )
            partial_dfs.append(extend(scored_df, {"part": str(shard)}))
        # Sum the shards in a fixed order so identical features produce identical floating-point scores.
        partial_scores = "sort_array(collect_list(struct(part, scores))).scores"
        zeros = f"array_repeat(0D, {width})"
        sum_expr = f"aggregate({partial_scores}, {zeros}, (total, more) -> zip_with(total, more, (a, b) -> a + b))"
        return aggregate(union_all(partial_dfs), vectors.keys, {"scores": sum_expr})

    def _share(self, nodes: DataFrame, features: Sequence[str]) -> Broadcast:
        forest = _flatten_trees(
            nodes.drop("gain").toArrow(), features, self._by, self.groups
        )
        return nodes.sparkSession.sparkContext.broadcast(forest)


def _evaluate_rows(
    vectors: FeatureVectors, forest: Broadcast, evaluator: ForestEvaluator
) -> DataFrame:
    limit_arrow_batch_size(vectors.rows.sparkSession)
    keys = vectors.keys

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_features = np.unique(forest.value["feature"])
        for batch in rebatch_by_size(batches, _SCORING_BATCH_SIZE):
            results = evaluator(
                forest.value,
                to_feature_major_matrix(
                    batch.column(FEATURES), split_features, spare_rows=1
                ),
            )
            yield batch.select(keys).append_column("scores", to_list_array(results.T))

    output_schema = StructType(
        [
            *(vectors.rows.schema[name] for name in keys),
            StructField("scores", ArrayType(DOUBLE)),
        ]
    )
    return vectors.for_tasks.mapInArrow(evaluate_batches, output_schema)


@lru_cache(maxsize=2)
def _get_member_scorer(nodes: DataFrame, max_nodes: int) -> Scorer:
    """Return a cached scorer, so loaded trees are counted and broadcast once across tables and micro-batches."""
    return Scorer(nodes, ["member_no"], max_nodes)


def score_members(
    vectors: FeatureVectors, nodes: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return each offer's keys, the per-member ``scores`` and their sum as ``pred_score``."""
    scored_df = _get_member_scorer(nodes, max_nodes).score(vectors)
    return extend(
        scored_df, {SCORE: "aggregate(scores, 0D, (total, score) -> total + score)"}
    )


def _flatten_trees(
    nodes: pa.Table, features: Sequence[str], by: Sequence[str], groups: Sequence[tuple]
) -> Forest:
    """Convert the node table to flat arrays.

    Dangling child references map to a sentinel leaf with value 0, and unknown features to an extra trailing index.
    """
    nodes = nodes.sort_by("node_id")
    sentinel_leaf = nodes.num_rows

    def lookup_indices(
        values: pa.ChunkedArray, value_set: pa.Array, default: int
    ) -> np.ndarray:
        return np.append(
            pc.index_in(values, value_set).fill_null(default).to_numpy(), default
        ).astype(np.intp)

    roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
    group_index = {group: index for index, group in enumerate(groups)}
    node_ids = nodes["node_id"].combine_chunks()
    return {
        "roots": roots,
        "group": np.array(
            [
                group_index[tuple(root[name] for name in by)]
                for root in nodes.take(roots).to_pylist()
            ]
        ),
        "is_leaf": np.append(nodes["feature"].is_null().to_numpy(), True).astype(bool),
        "feature": lookup_indices(
            nodes["feature"], pa.array(features, pa.string()), len(features)
        ),
        "threshold": np.append(to_float_array(nodes, "threshold"), np.nan),
        "next": np.column_stack(
            [
                lookup_indices(nodes[branch], node_ids, sentinel_leaf)
                for branch in _BRANCH_COLUMNS
            ]
        ).ravel(),
        "cover": np.append(to_float_array(nodes, "cover"), 0.0),
        "value": np.append(nodes["leaf_value"].fill_null(0.0).to_numpy(), 0.0),
    }


def sum_tree_predictions(
    forest: Forest, matrix: np.ndarray, hidden: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum tree predictions by group for each offer (a column of ``matrix``).

    Features masked by ``hidden`` are read from the matrix's last row, which holds only missing values.
    """
    n_rows, n_offers = matrix.shape
    values = matrix.ravel()
    feature_offsets = (np.where(hidden, n_rows - 1, np.arange(n_rows)) * n_offers)[
        forest["feature"]
    ]
    sums = np.zeros((n_groups, n_offers))
    for root, group in zip(forest["roots"], forest["group"]):
        offers = np.arange(n_offers)
        node = np.full(n_offers, root)
        # Bound the traversal: a path longer than the node count must contain a cycle.
        for _ in range(len(feature_offsets)):
            at_leaf = forest["is_leaf"].take(node)
            if at_leaf.any():
                finished = np.flatnonzero(at_leaf)
                active = np.flatnonzero(~at_leaf)
                sums[group][offers.take(finished)] += forest["value"].take(
                    node.take(finished)
                )
                offers = offers.take(active)
                node = node.take(active)
            if len(offers) == 0:
                break
            feature_values = values.take(feature_offsets.take(node) + offers)
            branch = (feature_values < forest["threshold"].take(node)).view(
                np.uint8
            ) + 2 * np.isnan(feature_values).view(np.uint8)
            node = forest["next"].take(3 * node + branch)
    return sums
