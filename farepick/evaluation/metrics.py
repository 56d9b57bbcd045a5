"""Hit rate and NDCG.

A search is *eligible* if it has more than ten offers, and is a *hit* if a booked offer ranks in the top three. A search
without a booking is a miss. Most reports are built on *outcomes*: one row per eligible search, with its ``group_size``
and the ``booked_rank`` of its highest-ranked booking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from farepick.functions.sql import (
    aggregate,
    extend,
    indicator,
    to_aliased_columns,
    create_literal_df,
)
from farepick.operators.draws import DEFAULT_SEED
from farepick.operators.ranking import SHORTLIST_SIZE, top_k
from farepick.operators.search_features import SMALL_SEARCH_THRESHOLD
from farepick.operators.skew import SkewDetector, with_group_aggregates
from farepick.schema import DOUBLE, ID, LABEL, LONG, SCORE, SEARCH_ID

CURVE_DEPTH = 20
HIT_RATE = {"hit_rate": "try_divide(n_hits, n_searches)"}
IS_ELIGIBLE_SEARCH = f"group_size > {SMALL_SEARCH_THRESHOLD}"


def compute_search_outcomes(
    scored_df: DataFrame,
    max_k: int = SHORTLIST_SIZE,
    score_col: str = SCORE,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute outcomes for one score column. ``booked_rank`` is null beyond ``max_k``; ``extra`` adds aggregates.

    Only the top-k offers and the per-search counts are shuffled.
    """
    sizes_df = aggregate(
        scored_df, [SEARCH_ID], {"group_size": "count(*)", **(extra or {})}
    )
    top_booked_df = top_k(
        scored_df.select(ID, SEARCH_ID, LABEL, score_col), max_k, score_col
    ).filter(f"{LABEL} = 1")
    ranks_df = aggregate(top_booked_df, [SEARCH_ID], {"booked_rank": "min(score_rank)"})
    return sizes_df.filter(IS_ELIGIBLE_SEARCH).join(ranks_df, SEARCH_ID, "left")


def compute_booked_ranks(
    scored_df: DataFrame,
    score_exprs: Mapping[str, str],
    skew: SkewDetector | None = None,
    first_offer: Sequence[str] = (),
) -> DataFrame:
    """Return each eligible search's ``group_size`` and the rank of its best booking under each named score.

    A rank is one plus the number of offers ahead of the booking, which avoids sorting by score and lets all scores
    share one shuffle. The columns in ``first_offer`` are taken from the offer with the lowest ``Id``.
    """
    projected_df = scored_df.select(
        ID, SEARCH_ID, LABEL, *first_offer, *to_aliased_columns(score_exprs)
    )
    best_booking_aggs = {
        f"_{name}": f"min(IF({LABEL} = 1, struct(-{name} AS behind, {ID}), NULL))"
        for name in score_exprs
    }
    with_best_df = with_group_aggregates(
        projected_df, [SEARCH_ID], best_booking_aggs, skew or SkewDetector(scored_df)
    )
    aggs = {"group_size": "count(*)"}
    for name in score_exprs:
        is_ahead = f"-{name} < _{name}.behind OR (-{name} = _{name}.behind AND {ID} < _{name}.{ID})"
        aggs[name] = f"CAST(sum({indicator(is_ahead)}) + 1 AS INT)"
    aggs |= {name: f"min_by({name}, {ID})" for name in first_offer}
    return aggregate(with_best_df, [SEARCH_ID], aggs).filter(IS_ELIGIBLE_SEARCH)


def count_hits(ranks_df: DataFrame, k: int = SHORTLIST_SIZE) -> DataFrame:
    """Aggregate ``compute_booked_ranks`` output into one row with ``n_searches`` and a hit count named after each score."""
    hit_aggs = {
        name: f"count_if({name} <= {k})"
        for name in ranks_df.columns
        if name not in (SEARCH_ID, "group_size")
    }
    return aggregate(ranks_df, [], {"n_searches": "count(*)"} | hit_aggs)


def summarise_hits(
    outcomes_df: DataFrame, by: Sequence[str] = (), k: int = SHORTLIST_SIZE
) -> DataFrame:
    """Aggregate outcomes into ``n_searches``, ``n_hits`` and ``hit_rate``, overall or per group."""
    aggs = {"n_searches": "count(*)", "n_hits": f"count_if(booked_rank <= {k})"}
    return extend(aggregate(outcomes_df, by, aggs), HIT_RATE)


def hit_rate(
    scored_df: DataFrame, k: int = SHORTLIST_SIZE, score_col: str = SCORE
) -> DataFrame:
    """Compute HitRate@k, the primary metric: the fraction of eligible searches with a booking in the top ``k``."""
    return summarise_hits(compute_search_outcomes(scored_df, k, score_col), k=k)


def bootstrap_hit_rate_interval(
    scored_df: DataFrame,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the hit rate with a search-level bootstrap confidence interval.

    Each search is a hit or a miss, so the hit count of a resample is exactly binomial. Sampling those counts is
    equivalent to resampling the searches and requires only one pass over the data.
    """
    n_searches, _, rate = hit_rate(scored_df).first()
    bounds = [None, None]
    if n_searches:
        resampled_rates = (
            np.random.default_rng(seed).binomial(n_searches, rate, n_resamples)
            / n_searches
        )
        bounds = np.quantile(
            resampled_rates, [(1 - confidence) / 2, (1 + confidence) / 2]
        ).tolist()
    schema = {
        "n_searches": LONG,
        "hit_rate": DOUBLE,
        "rate_low": DOUBLE,
        "rate_high": DOUBLE,
    }
    return create_literal_df(
        scored_df.sparkSession, [(n_searches, rate, *bounds)], schema
    )


def ndcg(
    scored_df: DataFrame,
    k: int = SHORTLIST_SIZE,
    by: Sequence[str] = (),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Compute mean NDCG@k over all searches regardless of size. A search without a booking scores 1.

    To evaluate several rankings of the same offers, pass the columns that identify a ranking as ``by`` and a DataFrame
    with one row per offer as ``labels``.
    """
    booking_counts_df = aggregate(
        scored_df if labels is None else labels,
        [SEARCH_ID],
        {"n_booked": f"count_if({LABEL} = 1)"},
    )
    dcg_expr = f"sum(IF({LABEL} = 1, 1 / log2(score_rank + 1), 0D))"
    searches_df = aggregate(
        top_k(scored_df, k, by=by), [SEARCH_ID, *by], {"gain": dcg_expr}
    ).join(booking_counts_df, SEARCH_ID)
    ideal_dcg_expr = " + ".join(
        f"IF(n_booked >= {rank}, 1 / log2({rank + 1}), 0D)" for rank in range(1, k + 1)
    )
    aggs = {
        "n_searches": "count(*)",
        "n_unbooked": "count_if(n_booked = 0)",
        "ndcg": f"avg(IF(n_booked = 0, 1D, gain / ({ideal_dcg_expr})))",
    }
    return aggregate(searches_df, by, aggs)
