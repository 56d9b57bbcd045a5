"""Downsample, bin and pack feature vectors into persisted blocks for training rankers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farepick.functions.sql import extend, union_all
from farepick.learning.binning import MAX_BINS, bin_offers, summarise_features
from farepick.learning.blocks import assign_tiles, pack_blocks, packing_tasks
from farepick.learning.chunks import ChunkedOffers
from farepick.learning.gaps import draw_gaps, list_gaps
from farepick.operators.draws import DEFAULT_SEED
from farepick.operators.sampling import (
    DEFAULT_GROUP_CAP,
    compute_group_thresholds,
    flag_sampled_rows,
)
from farepick.operators.skew import SkewDetector
from farepick.operators.vectors import FEATURES, FeatureVectors
from farepick.schema import ID, LABEL, SEARCH_ID
from farepick.session import run_concurrently
from farepick.sources.workspace import ScratchTable


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for downsampling (as in ``cap_groups``) followed by missing-value injection (as in ``inject_missing``)."""

    cap: int = DEFAULT_GROUP_CAP
    shifts: tuple[int, int] | None = None
    missing_share: float = 0.0
    seed: int = DEFAULT_SEED


class TrainingData(NamedTuple):
    """Persisted blocks with their feature names and bin edges. ``fingerprint`` changes when any of these change."""

    blocks: DataFrame
    features: Sequence[str]
    edges: Sequence[np.ndarray]
    n_tasks: int
    has_tiles: bool
    fingerprint: str


def downsample(training: FeatureVectors, config: SamplingConfig) -> ChunkedOffers:
    """Sample using only the key columns, then materialize vectors for just the sampled offers."""
    return thin_each(training, [config])[0]


def thin_each(
    training: FeatureVectors, configs: Sequence[SamplingConfig]
) -> list[ChunkedOffers]:
    """Downsample once per config. Vectors are computed and materialized once, for the union of all samples."""
    keys_df = training.rows if training.offers is None else training.offers
    df, arrange, fetch = training.addresses or (
        training.for_tasks,
        lambda sampled_df: sampled_df,
        iter,
    )
    df = df.select(ID, SEARCH_ID, LABEL, FEATURES)
    skew = SkewDetector(keys_df)
    config_by_flag = {f"_drawn_{index}": config for index, config in enumerate(configs)}
    for flag, config in config_by_flag.items():
        thresholds = compute_group_thresholds(
            keys_df, config.cap, config.shifts, config.seed
        )
        df = flag_sampled_rows(df, thresholds, config.seed, skew, flag)
    sampled = ChunkedOffers.stashed(
        FeatureVectors(arrange(df.filter(" OR ".join(config_by_flag))), training.types),
        fetch,
    )
    return (
        [sampled.filter(flag) for flag in config_by_flag]
        if len(config_by_flag) > 1
        else [sampled]
    )


def pack_training_data(
    sampled: ChunkedOffers,
    validation: FeatureVectors | None = None,
    config: SamplingConfig = SamplingConfig(),
    max_bins: int = MAX_BINS,
    n_members: int = 1,
) -> TrainingData:
    """Bin and pack downsampled vectors, sampling the missing values to inject for each member.

    ``validation`` is used only for the training log.
    """
    spark = sampled.rows.sparkSession
    splits = {"false": sampled} | (
        {} if validation is None else {"true": ChunkedOffers.of(validation)}
    )
    skew = SkewDetector(union_all(split.searches for split in splits.values()))
    (edges, n_present), n_rows, has_tiles = run_concurrently(
        spark,
        lambda: summarise_features(sampled, max_bins),
        sampled.searches.count,
        lambda: skew.has_hot_keys(SEARCH_ID),
    )
    missingness = draw_gaps(
        sampled, n_present, config.missing_share, n_members, config.seed
    )
    tiled_dfs = (
        extend(assign_tiles(bin_offers(split, edges), skew), {"held_out": flag})
        for flag, split in splits.items()
    )
    n_tasks = packing_tasks(spark, n_rows)
    blocks = ScratchTable(
        pack_blocks(union_all(tiled_dfs), missingness, n_tasks), large_rows=True
    ).rows
    fingerprint = repr(
        (
            blocks.selectExpr("bit_xor(checksum)").first()[0],
            missingness,
            np.concatenate(edges).tobytes(),
        )
    )
    return TrainingData(blocks, sampled.names, edges, n_tasks, has_tiles, fingerprint)


def build_training_data(
    training: FeatureVectors,
    validation: FeatureVectors | None = None,
    config: SamplingConfig = SamplingConfig(),
    max_bins: int = MAX_BINS,
    n_members: int = 1,
) -> TrainingData:
    """Run ``downsample`` on the training set, then ``pack_training_data``."""
    return pack_training_data(
        downsample(training, config), validation, config, max_bins, n_members
    )


def build_member_training_sets(
    training: FeatureVectors, config: SamplingConfig, n_members: int
) -> DataFrame:
    """Return the offers sampled by ``build_training_data``, once per member, with that member's masked features."""
    sampled = downsample(training, config)
    n_present = summarise_features(sampled).n_present
    return list_gaps(
        sampled,
        draw_gaps(sampled, n_present, config.missing_share, n_members, config.seed),
    )
