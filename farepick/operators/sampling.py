"""Downsample training data by dropping whole searches or sampling offers within each search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farepick.functions.sql import aggregate, extend
from farepick.operators.draws import (
    DEFAULT_SEED,
    SampleQuota,
    floor_share,
    random_key_expr,
    find_sampling_thresholds,
)
from farepick.operators.ordering import top_k_per_group
from farepick.operators.skew import SkewDetector
from farepick.schema import ID, LABEL, SEARCH_ID
from farepick.sources.workspace import materialize

DEFAULT_GROUP_CAP = 50


def cap_groups(
    df: DataFrame,
    cap: int = DEFAULT_GROUP_CAP,
    jitter_range: tuple[int, int] | None = None,
    seed: int = DEFAULT_SEED,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Downsample each search with more than ``cap`` offers to ``cap + jitter`` random offers, plus all its bookings.

    The jitter is sampled per search from the inclusive ``jitter_range``, by default -2 to ``cap // 5 - 1``, so that
    downsampled searches vary in size. Computing the sampling thresholds reads only the key columns.
    """
    return filter_sampled_rows(
        df,
        compute_group_thresholds(df, cap, jitter_range, seed),
        seed,
        skew or SkewDetector(df),
    )


def compute_group_thresholds(
    df: DataFrame, cap: int, jitter_range: tuple[int, int] | None, seed: int
) -> DataFrame:
    """Return the threshold (largest sampled random key) for each search that ``cap_groups`` downsamples."""
    min_jitter, max_jitter = jitter_range or (-2, cap // 5 - 1)
    if min_jitter > max_jitter or cap + min_jitter < 1:
        raise ValueError(
            f"Cannot draw {cap} offers shifted by {min_jitter} to {max_jitter}"
        )
    sample_size = f"{cap + min_jitter} + pmod({random_key_expr(seed, SEARCH_ID)}, {max_jitter - min_jitter + 1})"
    random_keys = df.selectExpr(SEARCH_ID, f"{random_key_expr(seed, ID)} AS ticket")
    smallest_keys = top_k_per_group(
        random_keys, [SEARCH_ID], ["ticket"], cap + max(max_jitter, 1), "place"
    )
    thresholds = aggregate(
        smallest_keys,
        [SEARCH_ID],
        {"n": "count(*)", "_limit": f"max(IF(place <= {sample_size}, ticket, NULL))"},
    )
    return materialize(thresholds.filter(f"n > {cap}").drop("n"))


def flag_sampled_rows(
    df: DataFrame, thresholds: DataFrame, seed: int, skew: SkewDetector, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` that marks the offers retained in the sample.

    ``thresholds`` can come from ``compute_group_thresholds`` on any DataFrame with the same offers.
    """
    is_sampled = (
        f"_limit IS NULL OR {random_key_expr(seed, ID)} <= _limit OR {LABEL} = 1"
    )
    return extend(skew.join(df, thresholds, SEARCH_ID), {flag_col: is_sampled}).drop(
        "_limit"
    )


def filter_sampled_rows(
    df: DataFrame, thresholds: DataFrame, seed: int, skew: SkewDetector
) -> DataFrame:
    """Apply the thresholds from ``compute_group_thresholds`` to any DataFrame with the same offers."""
    return (
        flag_sampled_rows(df, thresholds, seed, skew, "_drawn")
        .filter("_drawn")
        .drop("_drawn")
    )


def drop_random_groups(
    df: DataFrame, frac: float, key: str = SEARCH_ID, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Drop exactly ``max(1, floor(n_groups * frac))`` whole groups. The rows are filtered without being shuffled."""
    if not 0 < frac <= 1:
        raise ValueError(f"frac must be above 0 and at most 1, not {frac}")
    groups = materialize(df.select(key).distinct())
    n_groups = groups.count()
    if n_groups == 0:
        return df
    random_keys = extend(groups, {"draw": "0", "ticket": random_key_expr(seed, key)})
    [threshold] = find_sampling_thresholds(
        lambda _: random_keys,
        [SampleQuota(max(1, floor_share(n_groups, frac)), n_groups)],
    )
    return df.filter(f"{random_key_expr(seed, key)} > {threshold}L")
