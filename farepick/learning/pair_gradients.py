"""Pairwise loss gradients for logged scores, for inspecting the direction and size of each offer's training signal."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farepick.functions.batches import to_list_array
from farepick.functions.sql import aggregate, extend
from farepick.operators.ordering import add_row_numbers
from farepick.operators.skew import SkewDetector, get_group_limit, window_aggregates
from farepick.schema import ID, LABEL, SCORE, SEARCH_ID
from farepick.sources.workspace import materialize

GRADIENT_COLUMNS = ("pull", "curvature", "ndcg_pull", "ndcg_curvature")

# Searches with at most this many bookings have few enough pairs to enumerate.
MAX_PAIRED_BOOKINGS = 16

_MAX_BLOCK_ROWS = 20_000
_N_SERIES_TERMS = 20
# At this score gap, the exponential terms underflow to zero in double precision.
_SATURATION_GAP = 1_000.0
_BLOCK_SUMMARY_SCHEMA = """
    search string, number bigint, first_place bigint, n_booked bigint, discounts double, lowest double, highest double,
    sums array<double>
"""
_BLOCK_CONTEXT_SCHEMA = "search string, number bigint, ideal double, sums array<double>"


def compute_pairwise_gradients(
    df: DataFrame, max_paired_bookings: int = MAX_PAIRED_BOOKINGS
) -> DataFrame:
    """Compute each offer's negative gradient (``pull``) and Hessian (``curvature``), unweighted and NDCG-weighted.

    The cost is linear in the number of offers. Nearly every search has one booking, which is joined to its other offers.
    Searches with many bookings use a series expansion that gives the same sums without enumerating pairs.
    """
    skew = SkewDetector(df)
    booking_skew = SkewDetector(df.filter(f"{LABEL} = 1"), max_paired_bookings)
    ranked = add_row_numbers(
        df.select(ID, SEARCH_ID, LABEL, SCORE),
        SEARCH_ID,
        [f"-{SCORE}", ID],
        "place",
        skew,
    )
    ranked = materialize(extend(ranked, {"discount": "1 / log2(place + 2)"}))
    return booking_skew.route(
        ranked,
        SEARCH_ID,
        lambda subset: _sum_gradients_by_pairs(subset, skew),
        _sum_gradients_by_series,
    )


def _sum_gradients_by_pairs(ranked: DataFrame, skew: SkewDetector) -> DataFrame:
    ideal_rank = f"row_number() OVER (PARTITION BY {SEARCH_ID} ORDER BY {ID})"
    bookings = extend(ranked.filter(f"{LABEL} = 1"), {"ideal_rank": ideal_rank})
    bookings = window_aggregates(
        bookings, [SEARCH_ID], {"ideal": "sum(1 / log2(ideal_rank + 1))"}
    )
    bookings = bookings.selectExpr(
        SEARCH_ID, f"struct({ID}, {SCORE}, discount, ideal) AS booking"
    )
    terms = skew.join(
        ranked.filter(f"{LABEL} != 1"), bookings, SEARCH_ID, "inner"
    ).selectExpr(
        SEARCH_ID,
        f"1 / (1 + exp(booking.{SCORE} - {SCORE})) AS rho",
        "abs(booking.discount - discount) / booking.ideal AS weight",
        f"inline(array(struct(booking.{ID}, 1 AS sign), struct({ID}, -1 AS sign)))",
    )
    zero_terms = ranked.selectExpr(
        SEARCH_ID, "0D AS rho", "0D AS weight", ID, "1 AS sign"
    )
    exprs = (
        "sign * rho",
        "rho * (1 - rho)",
        "sign * rho * weight",
        "rho * (1 - rho) * weight",
    )
    return aggregate(
        terms.unionByName(zero_terms),
        [ID, SEARCH_ID],
        {n: f"sum({sql})" for n, sql in zip(GRADIENT_COLUMNS, exprs)},
    )


def _sum_gradients_by_series(ranked: DataFrame) -> DataFrame:
    """Sum the gradients over all pairs in a search using prefix sums in rank order.

    For a score gap ``x >= 0``, a short series in ``exp(-k * x)`` approximates ``1 / (1 + exp(x))`` to double precision.
    Each term's sum over the higher- or lower-ranked offers is an exponentially decayed prefix sum. It depends only on
    score gaps, so it is numerically stable for arbitrarily large scores. Each search is split into blocks, which are
    summarised, cogrouped with the totals of the blocks above and below, and then processed independently.
    """
    block_size = min(_MAX_BLOCK_ROWS, get_group_limit(ranked.sparkSession))
    blocks = extend(ranked, {"block": f"place div {block_size}"}).groupBy(
        SEARCH_ID, "block"
    )
    contexts = (
        blocks.applyInArrow(_summarise_block, _BLOCK_SUMMARY_SCHEMA)
        .groupBy("search")
        .applyInArrow(_compute_block_contexts, _BLOCK_CONTEXT_SCHEMA)
    )
    output_schema = f"{ID} bigint, {SEARCH_ID} string, {', '.join(f'{name} double' for name in GRADIENT_COLUMNS)}"
    return blocks.cogroup(contexts.groupBy("search", "number")).applyInArrow(
        _compute_block_gradients, output_schema
    )


def _series_terms(block: pa.Table) -> np.ndarray:
    """Return each offer's contribution to the prefix sums. Axes: (offer, unbooked/booked, unweighted/discounted, k)."""
    label_one_hot = np.equal.outer(block[LABEL].to_numpy() == 1, [False, True])
    weights = np.power.outer(block["discount"].to_numpy(), [0, 1])
    return np.multiply.outer(
        label_one_hot[:, :, None] * weights[:, None, :], np.ones(_N_SERIES_TERMS + 1)
    )


def _decay_factors(
    scores: np.ndarray, reference_scores: np.ndarray | float
) -> np.ndarray:
    """Return ``exp(-k * gap)`` for each score gap, shaped to broadcast against ``_series_terms``."""
    gaps = 2 * np.minimum(np.abs(scores / 2 - reference_scores / 2), _SATURATION_GAP)
    return np.exp(np.multiply.outer(-gaps, np.arange(_N_SERIES_TERMS + 1)))[
        :, None, None, :
    ]


def _decayed_prefix_sums(terms: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute inclusive prefix sums with a doubling scan, decaying each term by its score gap to the current row."""
    sums, step = terms.copy(), 1
    while step < len(sums):
        sums[step:] += sums[:-step] * _decay_factors(scores[:-step], scores[step:])
        step *= 2
    return sums


def _read_block_sums(table: pa.Table) -> np.ndarray:
    return (
        table["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, 2, 2, _N_SERIES_TERMS + 1)
    )


def _summarise_block(block: pa.Table) -> pa.Table:
    """Return a one-row block summary, with its sums decayed to its minimum and maximum scores."""
    scores = block[SCORE].to_numpy()
    terms = _series_terms(block)
    sums = np.stack(
        [
            (terms * _decay_factors(scores, bound)).sum(axis=0)
            for bound in (scores.min(), scores.max())
        ]
    )
    stats = {
        "first_place": block["place"].to_numpy().min(),
        "n_booked": np.count_nonzero(block[LABEL].to_numpy() == 1),
        "discounts": block["discount"].to_numpy().sum(),
        "lowest": scores.min(),
        "highest": scores.max(),
        "sums": sums.ravel(),
    }
    keys = {"search": block[SEARCH_ID][:1], "number": block["block"][:1]}
    return pa.table(keys | {name: [value] for name, value in stats.items()})


def _compute_block_contexts(summaries: pa.Table) -> pa.Table:
    """For each block, compute the decayed sums of the blocks ranked above and below it, and the search's ideal DCG."""
    summaries = summaries.sort_by("number")
    sums = _read_block_sums(summaries)
    min_scores = summaries["lowest"].to_numpy()
    max_scores = summaries["highest"].to_numpy()
    context_sums = np.zeros_like(sums)
    boundary_decay = _decay_factors(min_scores[:-1], max_scores[1:])
    context_sums[1:, 0] = (
        _decayed_prefix_sums(sums[:, 0], min_scores)[:-1] * boundary_decay
    )
    context_sums[:-1, 1] = (
        _decayed_prefix_sums(sums[::-1, 1], max_scores[::-1])[::-1][1:] * boundary_decay
    )

    n_booked = summaries["n_booked"].to_numpy().sum()
    start_ranks = summaries["first_place"].to_numpy()
    cutoff_block = np.searchsorted(start_ranks, n_booked) - 1
    idcg = summaries["discounts"].to_numpy()[:cutoff_block].sum()
    idcg += np.sum(1 / np.log2(np.arange(start_ranks[cutoff_block], n_booked) + 2))
    keys = {name: summaries[name] for name in ("search", "number")}
    return pa.table(
        {
            **keys,
            "ideal": np.full(len(sums), idcg),
            "sums": to_list_array(context_sums.reshape(len(sums), -1)),
        }
    )


def _compute_block_gradients(block: pa.Table, context: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    is_booked = block[LABEL].to_numpy() == 1
    scores = block[SCORE].to_numpy()
    terms = _series_terms(block)
    carry_above, carry_below = _read_block_sums(context)[0]
    opposite_label = np.arange(len(is_booked)), np.where(is_booked, 0, 1)
    above = (
        _decayed_prefix_sums(terms, scores)
        + carry_above * _decay_factors(scores, scores[0])
    )[opposite_label]
    below = (
        _decayed_prefix_sums(terms[::-1], scores[::-1])[::-1]
        + carry_below * _decay_factors(scores, scores[-1])
    )[opposite_label]

    discounts = block["discount"].to_numpy()[:, None]
    idcg = context["ideal"][0].as_py()
    unweighted = above[:, 0], below[:, 0]
    weighted = (above[:, 1] - discounts * above[:, 0]) / idcg, (
        discounts * below[:, 0] - below[:, 1]
    ) / idcg
    coefficients = _series_coefficients()
    gradients = []
    for higher, lower in (unweighted, weighted):
        # For discordant pairs, where the booking has the lower score, rho is one minus the series.
        discordant, concordant = np.where(
            is_booked[:, None], (higher, lower), (lower, higher)
        )
        gradients.append(
            np.where(is_booked, 1, -1)
            * (discordant[:, 0] + (concordant - discordant) @ coefficients)
        )
        gradients.append(
            (higher + lower) @ (coefficients * np.arange(_N_SERIES_TERMS + 1))
        )
    return pa.table(
        {
            ID: block[ID],
            SEARCH_ID: block[SEARCH_ID],
            **dict(zip(GRADIENT_COLUMNS, gradients)),
        }
    )


def _series_coefficients() -> np.ndarray:
    """Return the coefficients of ``y / (1 + y) = y - y**2 + ...``, weighted for fast convergence on all of [0, 1].

    The weights are from Cohen, Rodriguez Villegas and Zagier, "Convergence Acceleration of Alternating Series" (2000).
    """
    n = _N_SERIES_TERMS
    tail_sums = np.cumsum(
        [n * math.comb(n + m, 2 * m) * 4**m // (n + m) for m in range(n, -1, -1)]
    )[::-1]
    return np.append(0.0, (-1.0) ** np.arange(n) * tail_sums[1:] / tail_sums[0])
