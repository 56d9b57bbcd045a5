"""Diversity re-ranking: penalize offers that score below a similar offer in the same search."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from farepick.functions.parsing import (
    DEFAULT_HOUR,
    hour_of_day,
    hour_of_week,
    round_hour,
)
from farepick.functions.sql import extend, quoted
from farepick.operators.skew import SkewDetector, spread_aggregates, window_aggregates
from farepick.schema import ID, SCORE, SEARCH_ID
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize

OUTBOUND_HOURS = ("legs0_departureAt_hour", "legs0_arrivalAt_hour")

# Default penalty factors for grouping by hour and by a categorical column such as the carrier.
HOUR_PENALTY = 0.1
CATEGORY_PENALTY = 0.05


@dataclass(frozen=True)
class RerankPass:
    """Configuration for one re-ranking pass. Offers are grouped by ``column``; ``hour_round`` buckets hour values."""

    column: str
    strength: float
    hour_round: int = 1


DIVERSITY_PASSES = tuple(RerankPass(column, HOUR_PENALTY) for column in OUTBOUND_HOURS)


class Penalty(NamedTuple):
    """A penalty pass over offers grouped by search and ``column``. ``factors`` maps score columns to penalty factors."""

    column: str
    factors: Mapping[str, float]

    def best(self, score: str = SCORE) -> str:
        """Return the name of the added column that holds each group's maximum score before this pass."""
        return f"max_{score.removeprefix('pred_')}_same_{self.column}"


def apply_penalties(
    scored_df: DataFrame, penalties: Sequence[Penalty], skew: SkewDetector | None = None
) -> DataFrame:
    """Apply each penalty in order, replacing score ``s`` with ``s - factor * (group_max - s)``.

    All passes share one shuffle. Scores never increase, and the top score in each group is unchanged.
    """

    def apply_passes(
        df: DataFrame, add_aggregates: Callable[..., DataFrame]
    ) -> DataFrame:
        for penalty in penalties:
            max_exprs = {
                penalty.best(score): f"max({score})" for score in penalty.factors
            }
            penalized_exprs = {
                s: f"{s} - {factor!r}D * ({penalty.best(s)} - {s})"
                for s, factor in penalty.factors.items()
            }
            df = extend(
                add_aggregates(df, [SEARCH_ID, penalty.column], max_exprs),
                penalized_exprs,
            )
        return df

    skew = skew or SkewDetector(scored_df)
    return skew.route(
        scored_df,
        SEARCH_ID,
        ordinary=lambda subset_df: apply_passes(
            subset_df, partial(window_aggregates, skew=skew)
        ),
        oversized=lambda subset_df: materialize(
            apply_passes(materialize(subset_df), spread_aggregates)
        ),
    )


def apply_rerank_passes(
    scored_df: DataFrame, passes: Sequence[RerankPass], skew: SkewDetector | None = None
) -> DataFrame:
    """Apply the passes sequentially, each to the previous pass's scores. Only ``pred_score`` changes."""
    group_exprs = {
        f"_alike_{i}": (
            quoted(rerank_pass.column)
            if rerank_pass.hour_round == 1
            else round_hour(rerank_pass.column, rerank_pass.hour_round)
        )
        for i, rerank_pass in enumerate(passes)
    }
    penalties = [
        Penalty(group_column, {SCORE: rerank_pass.strength})
        for group_column, rerank_pass in zip(group_exprs, passes)
    ]
    return apply_penalties(extend(scored_df, group_exprs), penalties, skew).select(
        *map(quoted, scored_df.columns)
    )


def apply_column_penalty(
    scored_df: DataFrame,
    column: str,
    factor: float = 0.2,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Penalize offers that score below another offer in the search with the same value in ``column``."""
    return apply_penalties(scored_df, [Penalty(column, {SCORE: factor})], skew)


def apply_hour_penalty(
    scored_df: DataFrame,
    hour_columns: Sequence[str] = OUTBOUND_HOURS,
    factor: float = HOUR_PENALTY,
    hour_step: int = 1,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Apply one pass per hour column, grouping by ``{column}_rounded``: the hour rounded to ``hour_step`` multiples."""
    bucket_exprs = {
        f"{column}_rounded": round_hour(column, hour_step) for column in hour_columns
    }
    return apply_penalties(
        extend(scored_df, bucket_exprs),
        [Penalty(bucket_column, {SCORE: factor}) for bucket_column in bucket_exprs],
        skew,
    )


def add_outbound_hours(scored_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Left-join ``OUTBOUND_HOURS`` from the raw offers on ``Id``, using ``DEFAULT_HOUR`` for unmatched rows."""
    hour_exprs = (
        f"{hour_of_day(hour_of_week(column.removesuffix('_hour')))} AS {column}"
        for column in OUTBOUND_HOURS
    )
    joined_df = scored_df.join(
        with_join_hint(offers.selectExpr(ID, *hour_exprs)), ID, "left"
    )
    return extend(
        joined_df,
        {column: f"coalesce({column}, {DEFAULT_HOUR})" for column in OUTBOUND_HOURS},
    )
