"""Bloom filter cascade for exact membership tests over a known universe of keys, using a few bits per key.

Level 0 is a Bloom filter of the member keys. Level 1 holds the false positives of level 0, level 2 holds the member
keys that are false positives of level 1, and so on until none remain (Larisch et al., "CRLite", 2017). A key is a
member if it passes an odd number of levels. Only keys are shuffled, never the rows that contain them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    concat,
    explode,
    expr,
)
from xxhash import xxh3_128_digest

from farepick.functions.sql import quoted
from farepick.llm.tasks import share
from farepick.sources.workspace import materialize

# Each hash function halves the false positive rate. Using several costs a few bits but saves levels and Spark jobs.
_LOWER_LEVEL_N_HASHES = 4
# Upper bound on cascade size per member key: 64 hash functions at level 0, plus the lower levels.
_MAX_BYTES_PER_KEY = 16


class BloomLevel(NamedTuple):
    """One Bloom filter in a cascade. ``number`` seeds its hashes, so levels have independent false positives."""

    number: int
    n_hashes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set in the filter."""
        word_indices, bit_masks = _bit_positions(
            keys, self.number, self.n_hashes, len(self.words)
        )
        return (self.words[word_indices] & bit_masks != 0).all(axis=1)


def _bit_positions(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and bit mask for each key and hash function."""
    digests = b"".join(
        map(xxh3_128_digest, keys.cast(pa.large_binary()).to_pylist(), repeat(seed))
    )
    halves = np.frombuffer(digests, "<u8").reshape(-1, 2)
    positions = (
        halves[:, :1] + np.arange(n_hashes, dtype=np.uint64) * (halves[:, 1:] | 1)
    ) % (64 * n_words)
    positions = positions.astype(np.int64)
    return positions >> 6, 1 << (positions & 63)


def contains(cascade: Sequence[BloomLevel], keys: pa.Array) -> np.ndarray:
    """Test each key for membership. The result is exact only for keys in the universe the cascade was built on."""
    is_member = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for level in cascade:
        candidates = candidates[level.passes(keys.take(candidates))]
        is_member[candidates] ^= True
    return is_member


def _build_level(
    keys: DataFrame, n_keys: int, level_index: int, n_hashes: int
) -> BloomLevel:
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bit_masks = _bit_positions(
                batch.column(0), level_index, n_hashes, n_words
            )
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bits": bit_masks.ravel()}
            )

    set_bits = (
        keys.mapInArrow(hash_batches, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return BloomLevel(level_index, n_hashes, words)


def _filter_by_level(keys: DataFrame, level: BloomLevel) -> DataFrame:
    broadcast_level = share(keys.sparkSession, level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_keys = batch.column(0).unique()
            yield pa.record_batch(
                {"key": unique_keys.filter(broadcast_level.value.passes(unique_keys))}
            )

    return keys.mapInArrow(filter_batches, "key string")


def build_cascade(members: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build a cascade that separates ``members`` from the rest of ``universe``.

    Both DataFrames have a single ``key`` column, and ``members`` must be deduplicated.
    """
    n_members = members.count()
    if not n_members:
        return []
    n_universe = universe.agg(approx_count_distinct("key")).first()[0]
    cascade = [
        _build_level(
            members,
            n_members,
            0,
            n_hashes=math.ceil(math.log2(1 + n_universe / n_members)) + 2,
        )
    ]
    level_keys = members
    false_positives = materialize(
        _filter_by_level(universe, cascade[0]).distinct().subtract(members)
    )
    while n_false_positives := false_positives.count():
        cascade.append(
            _build_level(
                false_positives, n_false_positives, len(cascade), _LOWER_LEVEL_N_HASHES
            )
        )
        level_keys, false_positives = false_positives, materialize(
            _filter_by_level(level_keys, cascade[-1])
        )
    return cascade


def _filter_keys_by_cascade(
    spark: SparkSession, cascade: Sequence[BloomLevel], keys: Column
) -> Column:
    broadcast_cascade = share(spark, cascade)

    def filter_arrays(key_arrays: pa.Array) -> pa.Array:
        encoded_keys = key_arrays.flatten().dictionary_encode()
        is_member = contains(broadcast_cascade.value, encoded_keys.dictionary)[
            encoded_keys.indices.to_numpy()
        ]
        row_indices = np.repeat(
            np.arange(len(key_arrays)), pc.list_value_length(key_arrays).to_numpy()
        )
        offsets = np.searchsorted(
            row_indices[is_member], np.arange(len(key_arrays) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), key_arrays.flatten().filter(is_member)
        )

    return arrow_udf(filter_arrays, "array<string>")(keys)


def filter_listed_keys(
    df: DataFrame, column: str, members: DataFrame, max_bytes: int
) -> DataFrame:
    """Filter each array in ``column`` to the keys found in the ``key`` column of ``members``. Nulls are not allowed.

    The universe is the set of keys across all rows. If the cascade could exceed ``max_bytes``, the keys are
    hash-partitioned, and a cascade is built and applied for each partition in turn.
    """
    members = materialize(members.select("key").distinct())
    n_partitions = max(1, math.ceil(members.count() * _MAX_BYTES_PER_KEY / max_bytes))
    for partition_id in range(n_partitions):
        df = materialize(df) if partition_id else df
        in_partition = f"pmod(xxhash64(key), {n_partitions}) = {partition_id}"
        current_keys, other_keys = (
            expr(f"filter({quoted(column)}, key -> {predicate})")
            for predicate in (in_partition, f"NOT {in_partition}")
        )
        cascade = build_cascade(
            members.filter(in_partition), df.select(explode(current_keys).alias("key"))
        )
        df = df.withColumn(
            column,
            concat(
                _filter_keys_by_cascade(df.sparkSession, cascade, current_keys),
                other_keys,
            ),
        )
    return df
