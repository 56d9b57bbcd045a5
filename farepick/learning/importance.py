"""Gain-based feature importance for ensemble members."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farepick.functions.sql import aggregate
from farepick.operators.ordering import top_k_per_group


def feature_gains(
    nodes: DataFrame, metric: str = "total_gain", top_k: int = 1_000
) -> DataFrame:
    """Return each member's ``top_k`` features by ``total_gain`` or ``mean_gain``, with a 1-based ``feature_rank``."""
    agg_exprs = {
        "n_splits": "count(*)",
        "n_trees": "count(DISTINCT tree_no)",
        "total_gain": "sum(gain)",
        "mean_gain": "avg(gain)",
    }
    gains_df = aggregate(
        nodes.filter("feature IS NOT NULL AND gain IS NOT NULL"),
        ["member_no", "feature"],
        agg_exprs,
    )
    return top_k_per_group(
        gains_df, ["member_no"], [f"{metric} DESC", "feature"], top_k, "feature_rank"
    )


def top_features(nodes: DataFrame, member_no: int = 0, top_k: int = 10) -> DataFrame:
    """Return one member's most important features, where ``importance`` is the mean gain per split."""
    ranked_df = feature_gains(
        nodes.filter(f"member_no = {member_no}"), "mean_gain", top_k
    )
    return ranked_df.selectExpr("feature", "mean_gain AS importance", "feature_rank")
