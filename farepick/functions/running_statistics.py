"""Exact running statistics, vectorised across groups: the executor-side step of point-in-time history."""

from __future__ import annotations

import numpy as np
import pandas as pd

from farepick.schema import MISSING_NUMBER, STATISTICS

_ROUNDING_TOLERANCE = 8 * np.finfo(np.float64).eps


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def range_kth_smallest(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    k: np.ndarray,
) -> np.ndarray:
    """Return the k-th smallest (0-based) of ``values[start:stop]`` for each query, with ``weights`` as frequencies.

    Implements a wavelet matrix range quantile query. All queries are processed together,
    one bit of the value's rank per step, so the cost is (rows + queries) * log(distinct values).
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    result_ranks = np.zeros_like(k)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_count, low_weight = _prefix_sums(is_low), _prefix_sums(weights * is_low)
        weight_below = low_weight[stop] - low_weight[start]
        in_high_half = k >= weight_below
        k = k - weight_below * in_high_half
        result_ranks = 2 * result_ranks + in_high_half
        start, stop = (
            np.where(in_high_half, low_count[-1] + end - low_count[end], low_count[end])
            for end in (start, stop)
        )
        partition_order = np.concatenate(
            [np.flatnonzero(is_low), np.flatnonzero(~is_low)]
        )
        ranks = ranks[partition_order]
        weights = weights[partition_order]
    return distinct[result_ranks]


def compute_running_statistics(
    group_starts: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
    m2: np.ndarray | None = None,
) -> np.ndarray:
    """Compute ``STATISTICS`` for each query row (weight 0) over the preceding rows in its group.

    ``group_starts`` holds each group's first row index. A positive weight adds a value that many times and a negative
    weight retracts it; NaN is skipped. A row may be pre-aggregated: its value is then the mean, and ``m2`` holds the
    sum of squared deviations. Undefined statistics are set to ``MISSING_NUMBER``.
    """
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(weights))
    )
    query_rows = np.flatnonzero(weights == 0)
    is_update = (weights != 0) & ~np.isnan(values)
    updates_before = _prefix_sums(is_update)
    group_offsets = updates_before[group_starts]
    start = group_offsets[group_ids[query_rows]]
    stop = updates_before[query_rows]
    group_ids = group_ids[is_update]
    weights = weights[is_update]
    values = values[is_update]

    cumulative_weight = _prefix_sums(weights)
    n = cumulative_weight[stop] - cumulative_weight[start]
    result = np.full((len(query_rows), len(STATISTICS)), float(MISSING_NUMBER))
    result[:, 0] = n
    has_history = n > 0
    if not has_history.any():
        return result
    n = n[has_history]
    start = start[has_history]
    stop = stop[has_history]

    # Shift by the group's first value to keep the sums small and make a constant series' variance exactly zero.
    shifted = values - values[group_offsets[group_ids]]
    squares = weights * shifted**2 + (0.0 if m2 is None else m2[is_update])
    terms = pd.DataFrame(
        {"linear": weights * shifted, "square": squares, "magnitude": np.abs(squares)}
    )
    linear_sum, square_sum, magnitude = (
        terms.groupby(group_ids, sort=False).cumsum().to_numpy()[stop - 1].T
    )
    # Retractions leave floating-point error that the square root would amplify, so clamp tiny residuals to zero.
    residual = square_sum - linear_sum**2 / n
    stddev = np.sqrt(
        np.where(residual > _ROUNDING_TOLERANCE * magnitude, residual, 0.0)
        / np.maximum(n - 1, 1)
    )

    ranks = np.concatenate([(n - 1) // 2, n // 2, (n + 1) // 4, (3 * n - 1) // 4])
    low, high, q25, q75 = range_kth_smallest(
        values, weights, np.tile(start, 4), np.tile(stop, 4), ranks
    ).reshape(4, -1)
    result[has_history, 1:] = np.column_stack(
        [
            values[start] + linear_sum / n,
            np.where(n > 1, stddev, MISSING_NUMBER),
            (low + high) / 2,
            q25,
            q75,
        ]
    )
    return result
