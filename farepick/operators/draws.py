"""Exact-size random sampling without a global sort.

Each candidate gets a *random key*: a hash of the seed and its id, so samples are stable under retries and repartitioning.
The candidates with the lowest random keys are selected, so only the threshold (the highest selected key) is needed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farepick.functions.sql import aggregate, array_expr, extend

DEFAULT_SEED = 42

_LOWEST_TICKET, _N_TICKETS = -(2**63), 2**64


class SampleQuota(NamedTuple):
    """The sample size (``winners``) and population size (``candidates``) of one sample."""

    winners: int
    candidates: int


def random_key_expr(seed: int, *keys: str) -> str:
    """Build an expression for a uniform 64-bit random key. It is collision-free if the last key is a unique bigint."""
    return f"xxhash64({seed}L, {', '.join(keys)})"


def compute_random_keys(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Compute a unique, uniform 64-bit random key per id within a task. Keys depend only on the id and the seeds."""
    offset, *multipliers = _derive_hash_multipliers(repr(seeds))
    hashes = ids.view(np.uint64) + offset
    for multiplier in multipliers:
        hashes ^= hashes >> 32
        hashes *= multiplier
    return hashes.view(np.int64)


@lru_cache(maxsize=8_192)
def _derive_hash_multipliers(seeds: str) -> tuple[np.uint64, ...]:
    return tuple(np.frombuffer(hashlib.sha256(seeds.encode()).digest(), "<u8") | 1)


def floor_share(total: int, fraction: float) -> int:
    """Return ``floor(total * fraction)``, treating ``fraction`` as an exact decimal to avoid floating-point error."""
    return math.floor(total * Fraction(str(fraction)))


def find_sampling_thresholds(
    get_random_keys: Callable[[Sequence[int]], DataFrame],
    quotas: Sequence[SampleQuota],
    margin: float = 7.0,
) -> list[int]:
    """Return the highest selected random key for each sample.

    ``get_random_keys`` returns rows of ``draw`` (an index into ``quotas``) and ``ticket`` (the random key). It receives
    an upper bound for each sample and may omit keys above it.
    """
    return find_thresholds_in_bands(
        lambda _, highs: extend(get_random_keys(highs), {"n": "1L"}), quotas, margin
    )


def find_thresholds_in_bands(
    get_key_counts: Callable[[Sequence[int], Sequence[int]], DataFrame],
    quotas: Sequence[SampleQuota],
    margin: float = 7.0,
) -> list[int]:
    """Like ``find_sampling_thresholds``, but for callers that can pre-aggregate key counts.

    ``get_key_counts`` receives the lower and upper bounds of each sample's band, and returns rows of ``draw``,
    ``ticket`` and ``n``. Every key within the band needs its own row; below it, one row may represent ``n`` keys.

    Keys are uniform, so the threshold lies within a few standard deviations of its expected value. Keys below that
    band are only counted, and only the band itself, with O(sqrt(sample size)) keys, is sorted. If a threshold falls
    outside its band, the search is retried with wider bands.
    """
    if any(not 0 < quota.winners <= quota.candidates for quota in quotas):
        raise ValueError(
            "Every draw needs at least one winner, and no more winners than candidates"
        )
    lows, highs = zip(*(_estimate_threshold_band(quota, margin) for quota in quotas))
    low = _draw_lookup_expr(lows)
    high = _draw_lookup_expr(highs)
    sample_size = _draw_lookup_expr([quota.winners for quota in quotas])
    aggs = {
        "n_below": f"sum(IF(ticket < {low}, n, 0))",
        "band": f"collect_list(IF(ticket >= {low}, ticket, NULL))",
    }
    bands = aggregate(
        get_key_counts(lows, highs).filter(f"ticket <= {high}"), ["draw"], aggs
    )
    by_sample = dict(
        bands.selectExpr(
            "draw", f"get(sort_array(band), CAST({sample_size} - n_below - 1 AS INT))"
        ).collect()
    )
    thresholds = [by_sample.get(i) for i in range(len(quotas))]
    if None not in thresholds:
        return thresholds
    if max(lows) == _LOWEST_TICKET and min(highs) == _LOWEST_TICKET + _N_TICKETS - 1:
        raise ValueError("A draw has fewer tickets than winners")
    return find_thresholds_in_bands(get_key_counts, quotas, 4 * margin + 1)


def _draw_lookup_expr(values: Sequence[int]) -> str:
    return f"{array_expr(f'{value}L' for value in values)}[draw]"


def _estimate_threshold_band(quota: SampleQuota, margin: float) -> tuple[int, int]:
    half_width = math.ceil(margin * (math.sqrt(quota.winners) + margin / 2))
    bounds = (
        (quota.winners + offset) * _N_TICKETS // quota.candidates
        for offset in (-half_width, half_width)
    )
    low, high = (
        _LOWEST_TICKET + min(max(bound, 0), _N_TICKETS - 1) for bound in bounds
    )
    return low, high
