"""Rank offers by descending score, breaking ties by ascending ``Id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farepick.operators.ordering import top_k_per_group, add_row_numbers
from farepick.operators.skew import SkewDetector
from farepick.schema import ID, LABEL, SCORE, SEARCH_ID

# Top-k cutoff used to evaluate ranking quality.
SHORTLIST_SIZE = 3


def rank_by_score(
    scored_df: DataFrame, score: str = SCORE, skew: SkewDetector | None = None
) -> DataFrame:
    """Rank offers within each search, returning ``Id``, ``ranker_id`` and the 1-based rank in ``selected``."""
    numbered_df = add_row_numbers(
        scored_df.select(ID, SEARCH_ID, score),
        SEARCH_ID,
        [f"-{score}", ID],
        "_place",
        skew,
    )
    return numbered_df.selectExpr(ID, SEARCH_ID, f"CAST(_place + 1 AS INT) AS {LABEL}")


def top_k(
    scored_df: DataFrame,
    k: int = SHORTLIST_SIZE,
    score: str = SCORE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` offers per search with their ``score_rank``. ``by`` lists additional grouping columns."""
    return top_k_per_group(
        scored_df, [SEARCH_ID, *by], [f"{score} DESC", ID], k, "score_rank"
    )
