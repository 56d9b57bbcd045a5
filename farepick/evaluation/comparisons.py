"""Compare rankings of the same offers: baselines, ensemble members, candidate rankers and re-ranking settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from farepick.evaluation.breakdowns import CHEAPEST_FIRST_SCORE
from farepick.evaluation.metrics import (
    HIT_RATE,
    IS_ELIGIBLE_SEARCH,
    compute_booked_ranks,
    count_hits,
)
from farepick.functions.parsing import DEFAULT_HOUR, round_hour
from farepick.functions.sql import (
    aggregate,
    array_expr,
    extend,
    create_literal_df,
    unpivot,
    sum_columns,
)
from farepick.operators.offer_features import add_itinerary_features, add_time_features
from farepick.operators.ranking import SHORTLIST_SIZE, top_k
from farepick.operators.reranking import (
    CATEGORY_PENALTY,
    HOUR_PENALTY,
    OUTBOUND_HOURS,
    RerankPass,
    Penalty,
    apply_penalties,
    apply_hour_penalty,
)
from farepick.operators.skew import SkewDetector
from farepick.schema import (
    DOUBLE,
    FIRST_CARRIER_COLUMNS,
    ID,
    INT,
    LABEL,
    LEG_TIME_COLUMNS,
    LONG,
    SCORE,
    SEARCH_ID,
)
from farepick.session import run_concurrently
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize

# Score expressions for heuristic rankings. A constant score falls back to ordering by ``Id``.
BASELINES = {
    "listed": "0",
    "cheapest": CHEAPEST_FIRST_SCORE,
    "fastest": "-total_duration",
    "fewest_flights": "-l0_seg",
}

# Candidate columns for grouping similar offers during re-ranking, mapped to their penalty factors.
PENALTY_CANDIDATES = {
    **{f"{time_col}_hour": HOUR_PENALTY for time_col in LEG_TIME_COLUMNS},
    **dict.fromkeys(
        [*FIRST_CARRIER_COLUMNS, "miniRules0_statusInfos"], CATEGORY_PENALTY
    ),
}


def baseline_hit_rates(offers: DataFrame) -> DataFrame:
    """Compute the hit rates of ``BASELINES`` on raw offers. A trained ranker should outperform them."""
    hits_df = count_hits(
        compute_booked_ranks(
            add_itinerary_features(offers), BASELINES, SkewDetector(offers)
        )
    )
    unpivoted_df = unpivot(
        hits_df,
        {name: name for name in BASELINES},
        "baseline",
        "n_hits",
        keep=["n_searches"],
    )
    return extend(unpivoted_df.select("baseline", "n_searches", "n_hits"), HIT_RATE)


def member_hit_rates(
    scored_df: DataFrame, member_cols: Sequence[str], skew: SkewDetector | None = None
) -> DataFrame:
    """Compute the hit rate of each ensemble member's own score and of the cumulative score up to that member."""
    member_indices = range(len(member_cols))
    score_exprs = {f"alone_{i}": member_cols[i] for i in member_indices}
    score_exprs |= {
        f"up_to_{i}": sum_columns(member_cols[: i + 1]) for i in member_indices
    }
    pairs_expr = array_expr(
        f"struct(alone_{i} AS alone, up_to_{i} AS up_to)" for i in member_indices
    )
    hits_df = count_hits(compute_booked_ranks(scored_df, score_exprs, skew))
    exploded_df = hits_df.selectExpr(
        "n_searches", f"posexplode({pairs_expr}) AS (member_no, hits)"
    )
    return exploded_df.selectExpr(
        "member_no",
        "n_searches",
        "try_divide(hits.alone, n_searches) AS member_hit_rate",
        "try_divide(hits.up_to, n_searches) AS running_hit_rate",
    )


def greedy_forward_selection(
    scored_df: DataFrame, member_cols: Sequence[str]
) -> DataFrame:
    """Order members by greedily adding the one that maximizes hits. Each step evaluates all candidates in one pass."""
    skew = SkewDetector(scored_df)
    selected = []
    steps = []
    with skew.kept_by(scored_df, SEARCH_ID) as cached_df:
        for step_no in range(1, len(member_cols) + 1):
            # Already selected members are re-evaluated and ignored so that every pass reuses the same generated code.
            selected_cols = [member_cols[i] for i in selected]
            candidate_exprs = {
                f"with_{i}": sum_columns([*selected_cols, member_col])
                for i, member_col in enumerate(member_cols)
            }
            n_searches, *hits = count_hits(
                compute_booked_ranks(cached_df, candidate_exprs, skew)
            ).first()
            best_idx = max(
                (i for i in range(len(member_cols)) if i not in selected),
                key=hits.__getitem__,
            )
            selected.append(best_idx)
            steps.append(
                (
                    step_no,
                    best_idx,
                    hits[best_idx],
                    hits[best_idx] / n_searches if n_searches else None,
                )
            )
    schema = {"step_no": INT, "member_no": INT, "n_hits": LONG, "hit_rate": DOUBLE}
    return create_literal_df(scored_df.sparkSession, steps, schema)


def compare_rankers(live_df: DataFrame, trial_df: DataFrame) -> DataFrame:
    """Compare two rankers on the offers both scored, reporting paired hit counts and mean top-k overlap per search."""
    trial_scores_df = with_join_hint(trial_df.selectExpr(ID, f"{SCORE} AS trial_score"))
    joined_df = materialize(
        live_df.select(ID, SEARCH_ID, LABEL, SCORE).join(trial_scores_df, ID)
    )
    searches_df = aggregate(joined_df, [SEARCH_ID], {"group_size": "count(*)"}).filter(
        IS_ELIGIBLE_SEARCH
    )
    for name, score_col in (("live", SCORE), ("trial", "trial_score")):
        top_k_aggs = {
            f"{name}_top": f"collect_list({ID})",
            f"{name}_hits": f"max({LABEL}) = 1",
        }
        searches_df = searches_df.join(
            aggregate(top_k(joined_df, score=score_col), [SEARCH_ID], top_k_aggs),
            SEARCH_ID,
        )
    aggs = {
        "n_searches": "count(*)",
        "n_both_hit": "count_if(live_hits AND trial_hits)",
        "n_live_only": "count_if(live_hits AND NOT trial_hits)",
        "n_trial_only": "count_if(trial_hits AND NOT live_hits)",
        "n_neither": "count_if(NOT live_hits AND NOT trial_hits)",
        "mean_overlap": "avg(size(array_intersect(live_top, trial_top)))",
    }
    return aggregate(searches_df, [], aggs)


def reranking_effect(
    ranks_df: DataFrame, original_col: str = "plain", reranked_col: str = "reranked"
) -> DataFrame:
    """Compute hit rates before and after re-ranking, and the hits gained and lost, from two booked-rank columns."""
    hit_before, hit_after = (
        f"coalesce({rank_col} <= {SHORTLIST_SIZE}, false)"
        for rank_col in (original_col, reranked_col)
    )
    aggs = {
        "n_searches": "count(*)",
        "hit_rate_plain": f"avg(CAST({hit_before} AS INT))",
        "hit_rate_reranked": f"avg(CAST({hit_after} AS INT))",
        "n_gained": f"count_if({hit_after} AND NOT {hit_before})",
        "n_lost": f"count_if({hit_before} AND NOT {hit_after})",
    }
    return aggregate(ranks_df, [], aggs)


def rerank_hit_rate(
    scored_df: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Measure how re-ranking by hour affects the hit rate. ``scored_df`` must include the outbound hour columns."""
    skew = skew or SkewDetector(scored_df)
    penalised_df = apply_hour_penalty(
        extend(scored_df, {"plain_score": SCORE}), skew=skew
    )
    return reranking_effect(
        compute_booked_ranks(
            penalised_df, {"plain": "plain_score", "reranked": SCORE}, skew
        )
    )


def penalty_sweep(
    scored_df: DataFrame,
    hour_steps: Sequence[int] = (1, 2, 3),
    percents: Sequence[int] = (0, 5, 10, 20),
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Compute the hit rate over a grid of re-ranking settings. Each setting is a column, so all share one shuffle."""
    skew = skew or SkewDetector(scored_df)
    grid = {
        (step, percent): f"score_{step}_{percent}"
        for step in hour_steps
        for percent in percents
    }
    bucket_exprs = {
        f"{hour_col}_{step}": round_hour(hour_col, step)
        for step in hour_steps
        for hour_col in OUTBOUND_HOURS
    }
    penalties = [
        Penalty(
            f"{hour_col}_{step}",
            {grid[step, percent]: percent / 100 for percent in percents},
        )
        for step in hour_steps
        for hour_col in OUTBOUND_HOURS
    ]
    penalised_df = apply_penalties(
        extend(scored_df, bucket_exprs | dict.fromkeys(grid.values(), SCORE)),
        penalties,
        skew,
    )
    hits_df = count_hits(
        compute_booked_ranks(penalised_df, {name: name for name in grid.values()}, skew)
    )
    results_expr = array_expr(
        f"struct({step} AS hour_round, {percent} AS penalty_percent, n_searches, {name} AS n_hits)"
        for (step, percent), name in grid.items()
    )
    return extend(hits_df.selectExpr(f"inline({results_expr})"), HIT_RATE)


def join_penalty_candidates(scored_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Left-join the ``PENALTY_CANDIDATES`` columns from raw offers. Unmatched rows are treated as all-null offers."""
    raw_cols = [
        *LEG_TIME_COLUMNS,
        *(column for column in PENALTY_CANDIDATES if column in offers.columns),
    ]
    candidates_df = add_time_features(offers.select(ID, *raw_cols)).select(
        ID, *PENALTY_CANDIDATES
    )
    hour_exprs = {
        f"{time_col}_hour": f"coalesce({time_col}_hour, {DEFAULT_HOUR})"
        for time_col in LEG_TIME_COLUMNS
    }
    return extend(
        scored_df.join(with_join_hint(candidates_df), ID, "left"), hour_exprs
    ).select(*scored_df.columns, *PENALTY_CANDIDATES)


def penalty_by_column(
    scored_df: DataFrame,
    factors: Mapping[str, float] = PENALTY_CANDIDATES,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Compute the hit rate of a single re-ranking pass on each column, and the hits gained over the original scores."""
    skew = skew or SkewDetector(scored_df)
    score_cols = {column: f"score_{i}" for i, column in enumerate(factors)}
    penalties = [
        Penalty(column, {score_cols[column]: factor})
        for column, factor in factors.items()
    ]
    penalised_df = apply_penalties(
        extend(scored_df, dict.fromkeys(score_cols.values(), SCORE)), penalties, skew
    )
    hits_df = count_hits(
        compute_booked_ranks(
            penalised_df,
            {"plain": SCORE} | {name: name for name in score_cols.values()},
            skew,
        )
    )
    unpivoted_df = extend(
        unpivot(
            hits_df, score_cols, "column_name", "n_hits", keep=["n_searches", "plain"]
        ),
        HIT_RATE,
    )
    return unpivoted_df.selectExpr(
        "column_name",
        "n_searches",
        "n_hits",
        "hit_rate",
        "n_hits - plain AS hits_gained",
    )


def select_reranking_passes(
    scored_df: DataFrame, offers: DataFrame
) -> list[RerankPass]:
    """Select the re-ranking passes that improve the hit rate on logged scores for ``offers``.

    The two outbound-hour passes come first and use the best setting from the sweep, with ties broken by the smaller
    penalty and then the smaller hour step. They are followed by every other candidate that gains hits on its own.
    """
    skew = SkewDetector(scored_df)
    enriched_df = materialize(join_penalty_candidates(scored_df, offers))
    other_factors = {
        column: factor
        for column, factor in PENALTY_CANDIDATES.items()
        if column not in OUTBOUND_HOURS
    }
    sweep_results, column_results = run_concurrently(
        scored_df.sparkSession,
        penalty_sweep(enriched_df, skew=skew).collect,
        penalty_by_column(enriched_df, other_factors, skew).collect,
    )
    best = min(
        sweep_results,
        key=lambda row: (-row.n_hits, row.penalty_percent, row.hour_round),
    )
    hour_passes = [
        RerankPass(hour_col, best.penalty_percent / 100, best.hour_round)
        for hour_col in OUTBOUND_HOURS
    ]
    selected_cols = {row.column_name for row in column_results if row.hits_gained > 0}
    return (hour_passes if best.penalty_percent else []) + [
        RerankPass(*item) for item in other_factors.items() if item[0] in selected_cols
    ]
