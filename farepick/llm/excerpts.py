"""Prefilter a corpus to the candidate excerpts that could overlap a large benchmark.

A Bloom filter holds all benchmark seeds. Every overlap lies within one window of a seed that passes the filter, so only
the words around those seeds need to be searched. A saturated filter yields more candidates but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, inline

from farepick.llm.spaced_seeds import (
    OverlapRule,
    HashedWords,
    hash_words,
    mix_bits,
    hash_seeds,
)
from farepick.llm.tasks import apply_text_kernel, share, slice_by_bytes

# Each seed sets this many bits in a single 64-bit cell, so a lookup takes one memory access.
_BITS_PER_SEED = 6
_CELL_BYTES = _WORD_BYTES = 8


def _bloom_cells_and_bits(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bit mask for each seed hash."""
    mixed_hashes = mix_bits(hashes.copy()).view(np.int64)
    bit_masks = np.zeros(len(hashes), np.int64)
    for i in range(_BITS_PER_SEED):
        bit_masks |= 1 << ((mixed_hashes >> 6 * i) & 63)
    return (hashes % n_cells).astype(np.int64), bit_masks


def _build_seed_filter(items: DataFrame, rule: OverlapRule, n_cells: int) -> np.ndarray:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words = hash_words(batch["text"][chunk].to_pylist())
                hashes = np.concatenate(
                    [hash_seeds(words, mask)[0] for mask in rule.masks]
                )
                yield pa.record_batch(
                    list(_bloom_cells_and_bits(hashes, n_cells)), names=["cell", "bits"]
                )

    seed_bits = items.select("text").mapInArrow(hash_batches, "cell long, bits long")
    cell_bits = seed_bits.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bloom_filter


def _find_candidate_positions(
    words: HashedWords, mask: str, bloom_filter: np.ndarray
) -> np.ndarray:
    hashes, positions = hash_seeds(words, mask)
    cell_indices, bit_masks = _bloom_cells_and_bits(hashes, len(bloom_filter))
    return positions[bloom_filter[cell_indices] & bit_masks == bit_masks]


def _extract_excerpts(
    texts: list[bytes], rule: OverlapRule, bloom_filter: np.ndarray
) -> list[list[tuple[int, bytes]]]:
    words = hash_words(texts)
    bounds = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    positions = np.unique(
        np.concatenate(
            [
                _find_candidate_positions(words, mask, bloom_filter)
                for mask in rule.masks
            ]
        )
    )
    text_indices = words.owners[positions]
    starts = np.maximum(positions - rule.window + 1, bounds[text_indices])
    stops = np.minimum(positions + rule.window, bounds[text_indices + 1])
    is_start = starts >= np.append(0, stops)[:-1]

    excerpts = [[] for _ in texts]
    for text_index, start, stop in zip(
        text_indices[is_start], starts[is_start], stops[np.roll(is_start, -1)]
    ):
        excerpts[text_index].append(
            (start - bounds[text_index], words.hashes[start:stop].tobytes())
        )
    return excerpts


def extract_candidate_excerpts(
    df: DataFrame, items: DataFrame, rule: OverlapRule, filter_bytes: int
) -> DataFrame:
    """Explode each ``text`` into one row per excerpt that may overlap the binary ``text`` of a benchmark item.

    Each excerpt has its word hashes (``words``) and word offset (``before``). Excerpts of the same text never overlap.
    """
    bloom_filter = share(
        df.sparkSession,
        _build_seed_filter(items, rule, max(filter_bytes // _CELL_BYTES, 1)),
    )
    schema = "excerpts array<struct<before: long, words: binary>>"
    with_excerpts = apply_text_kernel(
        df,
        "text",
        lambda texts: zip(_extract_excerpts(texts, rule, bloom_filter.value)),
        schema,
    )
    return with_excerpts.select("*", inline("excerpts")).drop("text", "excerpts")


def excerpt_words(excerpts: Sequence[bytes]) -> HashedWords:
    """Deserialize and concatenate the excerpts' ``words``, treating each excerpt as a separate text."""
    lengths = [len(excerpt) // _WORD_BYTES for excerpt in excerpts]
    return HashedWords(
        np.frombuffer(b"".join(excerpts), np.uint64),
        np.repeat(np.arange(len(excerpts)), lengths),
    )
