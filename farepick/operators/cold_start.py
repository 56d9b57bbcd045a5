"""Routing of cold-start and returning travellers to different ensemble members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farepick.functions.sql import extend, sum_columns
from farepick.operators.entity_stats import lookup_search_counts, search_counts
from farepick.operators.skew import SkewDetector
from farepick.schema import ID, PROFILE, SCORE, SEARCH_ID
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize

IS_COLD_START = "ranker_count = 1"


def route_scores(scored: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Add ``pred_score``: the sum of even-indexed member scores for cold-start travellers, odd-indexed otherwise."""
    return extend(
        scored,
        {
            SCORE: f"IF({IS_COLD_START}, {sum_columns(score_cols[0::2])}, {sum_columns(score_cols[1::2])})"
        },
    )


def add_prior_search_counts(scored: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each traveller's ``ranker_count`` to logged scores, counting only the unscored searches in ``offers``."""
    searches = offers.select(PROFILE.key, SEARCH_ID).distinct()
    skew = SkewDetector(offers)
    prior = skew.join(
        searches,
        scored.select(SEARCH_ID).distinct(),
        SEARCH_ID,
        "left_anti",
        spread_by=PROFILE.key,
    )
    with_traveller = scored.join(
        with_join_hint(offers.select(ID, PROFILE.key)), ID, "left"
    )
    return lookup_search_counts(with_traveller, materialize(search_counts(prior)), skew)
