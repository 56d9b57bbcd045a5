"""Diagnostics for a saved ensemble on a validation table: feature ablation and learning curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from farepick.evaluation.metrics import HIT_RATE, compute_booked_ranks, count_hits, ndcg
from farepick.functions.sql import extend, create_literal_df, unpivot
from farepick.learning.scoring import Scorer
from farepick.operators.carriers import POPULARITY_FEATURES
from farepick.operators.search_features import (
    MEDIAN_DEVIATIONS,
    MINIMUM_FLAGS,
    RANK_FEATURES,
)
from farepick.operators.vectors import FeatureVectors
from farepick.schema import (
    CATEGORICAL_COLUMNS,
    COMPANY,
    ID,
    INT,
    LABEL,
    PROFILE,
    SCORE,
    SEARCH_ID,
)
from farepick.sources.workspace import materialize

FEATURE_FAMILIES = {
    "none": (),
    "profile_history": PROFILE.features,
    "company_history": COMPANY.features,
    "categories": CATEGORICAL_COLUMNS,
    "carrier_popularity": POPULARITY_FEATURES,
    "within_search": (*RANK_FEATURES, *MINIMUM_FLAGS, *MEDIAN_DEVIATIONS),
}


def feature_family_ablation(
    validation: FeatureVectors,
    nodes_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FEATURE_FAMILIES,
) -> DataFrame:
    """Compute the hit rate with each feature family in turn masked as missing at scoring time, in a single pass."""
    scored_df = materialize(
        Scorer(nodes_df).score(validation, without=list(families.values()))
    )
    hits_df = count_hits(
        compute_booked_ranks(
            scored_df, {name: f"scores[{i}]" for i, name in enumerate(families)}
        )
    )
    unpivoted_df = unpivot(
        hits_df,
        {name: name for name in families},
        "family",
        "n_hits",
        keep=["n_searches"],
    )
    return extend(unpivoted_df.select("family", "n_searches", "n_hits"), HIT_RATE)


def learning_curves(
    validation: FeatureVectors, nodes_df: DataFrame, eval_interval: int = 4
) -> DataFrame:
    """Compute each member's NDCG@3 at every ``tree_no`` that is a multiple of ``eval_interval``, and at its last tree.

    Each tree is evaluated only once: tree outputs are summed between consecutive evaluation points, and those partial
    sums are then accumulated.
    """
    is_eval_point = f"tree_no % {eval_interval} = 0 OR tree_no = max(tree_no) OVER (PARTITION BY member_no)"
    trees_df = extend(
        nodes_df.select("member_no", "tree_no").distinct(),
        {"point": f"IF({is_eval_point}, tree_no, NULL)"},
    )
    trees_df = extend(
        trees_df,
        {"point": "min(point) OVER (PARTITION BY member_no ORDER BY tree_no DESC)"},
    )
    scorer = Scorer(
        nodes_df.join(trees_df, ["member_no", "tree_no"]), by=["member_no", "point"]
    )

    scored_df = materialize(scorer.score(validation, cumulative=True))
    exploded_df = scored_df.selectExpr(
        ID, SEARCH_ID, LABEL, f"posexplode(scores) AS (place, {SCORE})"
    )
    indexed_points = [(i, *point) for i, point in enumerate(scorer.groups)]
    points_df = create_literal_df(
        nodes_df.sparkSession,
        indexed_points,
        {"place": INT, "member_no": INT, "tree_no": INT},
    )
    curves_df = points_df.join(
        ndcg(exploded_df, by=["place"], labels=scored_df), "place", "left"
    )
    return curves_df.selectExpr(
        "member_no", "tree_no", "coalesce(n_searches, 0) AS n_searches", "ndcg"
    )
