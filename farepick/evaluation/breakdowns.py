"""Error analysis: hit rate by cutoff k, search size, company and booking history depth."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from farepick.evaluation.metrics import (
    CURVE_DEPTH,
    HIT_RATE,
    IS_ELIGIBLE_SEARCH,
    compute_booked_ranks,
    compute_search_outcomes,
    summarise_hits,
)
from farepick.functions.quantiles import nearest_rank_index
from farepick.functions.sql import aggregate, array_expr, extend
from farepick.operators.ordering import top_k_per_group
from farepick.operators.ranking import SHORTLIST_SIZE
from farepick.operators.skew import SkewDetector
from farepick.schema import COMPANY, ID, LABEL, PROFILE, SCORE, SEARCH_ID
from farepick.sources.sizes import with_join_hint
from farepick.sources.workspace import materialize

logger = logging.getLogger(__name__)

CHEAPEST_FIRST_SCORE = "coalesce(-totalPrice, double('-inf'))"
SUMMARY_K_VALUES = (1, 3, 5, 10)

# Maps each band label to its inclusive lower bound on the number of prior bookings.
HISTORY_DEPTH_BANDS = {"0": 0, "1-2": 1, "3-9": 3, "10+": 10}


def _aggregate_by_search_size(outcomes_df: DataFrame, max_k: int) -> DataFrame:
    """Return one row per search size with its search count, the count of smaller searches, and hits at each k.

    N offers yield at most sqrt(2N) distinct sizes, so the unpartitioned window stays small.
    """
    hit_aggs = {
        f"hits_{k}": f"count_if(booked_rank <= {k})" for k in range(1, max_k + 1)
    }
    sizes_df = aggregate(
        outcomes_df, ["group_size"], {"n_searches": "count(*)"} | hit_aggs
    )
    window_exprs = {
        "n_smaller": "sum(n_searches) OVER (ORDER BY group_size) - n_searches",
        "n_all": "sum(n_searches) OVER ()",
    }
    return extend(sizes_df, window_exprs)


def _build_hit_rate_curves(totals_df: DataFrame, group_cols: list[str]) -> DataFrame:
    points_df = totals_df.selectExpr(
        *group_cols, "n_searches", "posexplode(hits) AS (place, n_hits)"
    )
    return extend(
        points_df.selectExpr(*group_cols, "place + 1 AS k", "n_searches", "n_hits"),
        HIT_RATE,
    )


def hit_rate_curve(outcomes_df: DataFrame, max_k: int = CURVE_DEPTH) -> DataFrame:
    """Compute the hit rate at every cutoff ``k`` from 1 to ``max_k``."""
    hits_expr = array_expr(f"count_if(booked_rank <= {k})" for k in range(1, max_k + 1))
    return _build_hit_rate_curves(
        aggregate(outcomes_df, [], {"n_searches": "count(*)", "hits": hits_expr}), []
    )


def log_curve_summary(curve_df: DataFrame) -> None:
    """Log the hit rate at each cutoff in ``SUMMARY_K_VALUES``."""
    for k, rate in sorted(
        curve_df.filter(f"k IN {SUMMARY_K_VALUES}").select("k", "hit_rate").collect()
    ):
        logger.info("HitRate@%d: %s", k, rate)


def search_size_quantiles(offers: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of eligible search sizes."""
    searches_df = aggregate(offers, [SEARCH_ID], {"group_size": "count(*)"}).filter(
        IS_ELIGIBLE_SEARCH
    )
    quartile_aggs = {
        f"q{percent}": f"max(IF(n_smaller <= {nearest_rank_index('n_all', percent / 100)}, group_size, NULL))"
        for percent in (25, 50, 75)
    }
    aggs = {"n_searches": "coalesce(sum(n_searches), 0)", "min_size": "min(group_size)"}
    return aggregate(
        _aggregate_by_search_size(searches_df, 0),
        [],
        aggs | quartile_aggs | {"max_size": "max(group_size)"},
    )


def hit_rate_by_size_band(
    outcomes_df: DataFrame, max_k: int = CURVE_DEPTH
) -> DataFrame:
    """Compute hit rate curves by search size: "small" (up to Q1), "medium" (up to Q3) and "large"."""
    q1_index, q3_index = (
        nearest_rank_index("n_all", quantile) for quantile in (0.25, 0.75)
    )
    band_expr = f"CASE WHEN n_smaller <= {q1_index} THEN 'small' WHEN n_smaller <= {q3_index} THEN 'medium' ELSE 'large' END"
    aggs = {
        "n_searches": "sum(n_searches)",
        "hits": array_expr(f"sum(hits_{k})" for k in range(1, max_k + 1)),
    }
    return _build_hit_rate_curves(
        aggregate(
            extend(_aggregate_by_search_size(outcomes_df, max_k), {"band": band_expr}),
            ["band"],
            aggs,
        ),
        ["band"],
    )


def hit_rate_by_log_bin(
    outcomes_df: DataFrame, n_bins: int = 50, min_searches: int = 3
) -> DataFrame:
    """Compute the hit rate in log-spaced bins of search size, dropping bins with fewer than ``min_searches`` searches."""

    def bin_edge_expr(index_expr: str) -> str:
        return f"smallest * pow(largest / smallest, ({index_expr}) / {n_bins})"

    size_bounds = {
        "smallest": "min(group_size) OVER ()",
        "largest": "max(group_size) OVER ()",
    }
    # The epsilon prevents a size exactly on a bin edge from being rounded down into the previous bin.
    position_expr = f"try_divide(ln(group_size / smallest), ln(largest / smallest)) * {n_bins} + 1e-11"
    sizes_df = extend(
        _aggregate_by_search_size(outcomes_df, SHORTLIST_SIZE), size_bounds
    )
    binned_df = extend(
        sizes_df,
        {"bin_idx": f"least(CAST(coalesce({position_expr}, 0) AS INT), {n_bins - 1})"},
    )
    aggs = {
        "bin_center": f"max(({bin_edge_expr('bin_idx')} + {bin_edge_expr('bin_idx + 1')}) / 2)",
        "hitrate3": f"sum(hits_{SHORTLIST_SIZE}) / sum(n_searches)",
        "n_groups": "sum(n_searches)",
    }
    return (
        aggregate(binned_df, ["bin_idx"], aggs)
        .filter(f"n_groups >= {min_searches}")
        .orderBy("bin_idx")
    )


def hit_rate_by_company(scored_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare the ranker's hit rate with the cheapest-first baseline for each company."""
    priced_df = scored_df.join(
        with_join_hint(offers.select(ID, COMPANY.key, "totalPrice")), ID, "left"
    )
    score_exprs = {"ranked": SCORE, "cheapest": CHEAPEST_FIRST_SCORE}
    ranks_df = compute_booked_ranks(
        priced_df, score_exprs, SkewDetector(scored_df), first_offer=[COMPANY.key]
    )
    aggs = {
        "n_searches": "count(*)",
        "n_hits": f"count_if(ranked <= {SHORTLIST_SIZE})",
        "hit_rate": f"count_if(ranked <= {SHORTLIST_SIZE}) / count(*)",
        "cheapest_hit_rate": f"count_if(cheapest <= {SHORTLIST_SIZE}) / count(*)",
    }
    return aggregate(ranks_df, [COMPANY.key], aggs)


def hit_rate_by_history_depth(scored_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the hit rate by the number of prior bookings the traveller made in other searches.

    The top band starts at ten bookings. Keeping only a traveller's first twenty bookings, at most ten per search, is
    therefore enough to assign each of their searches to the exact band, however long their history is.
    """
    booking_cap = max(HISTORY_DEPTH_BANDS.values())
    booked_df = offers.filter(
        f"{LABEL} = 1 AND {PROFILE.key} IS NOT NULL AND requestDate IS NOT NULL"
    )
    earliest_df = top_k_per_group(
        booked_df, [PROFILE.key, SEARCH_ID], ["requestDate"], booking_cap, "_of_search"
    )
    earliest_df = top_k_per_group(
        earliest_df, [PROFILE.key], ["requestDate"], 2 * booking_cap, "_of_profile"
    )
    earliest_df = aggregate(
        earliest_df,
        [PROFILE.key],
        {"bookings": f"collect_list(struct({SEARCH_ID}, requestDate))"},
    )

    outcomes_df = compute_search_outcomes(scored_df, extra={ID: f"min({ID})"})
    outcomes_df = materialize(
        outcomes_df.join(
            with_join_hint(offers.select(ID, PROFILE.key, "requestDate")), ID, "left"
        )
    )
    prior_bookings = f"filter(bookings, b -> b.requestDate < requestDate AND b.{SEARCH_ID} != {SEARCH_ID})"
    depth_df = extend(
        SkewDetector(outcomes_df).join(outcomes_df, earliest_df, PROFILE.key),
        {"depth": f"coalesce(array_size({prior_bookings}), 0)"},
    )
    when_clauses = " ".join(
        f"WHEN depth >= {lower_bound} THEN '{band}'"
        for band, lower_bound in reversed(HISTORY_DEPTH_BANDS.items())
    )
    return summarise_hits(
        extend(depth_df, {"depth_band": f"CASE {when_clauses} END"}), ["depth_band"]
    )
