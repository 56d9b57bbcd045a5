"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Split a fingerprint's bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring",
2018). Chains with an error budget under one bit must match exactly, so they serve as bucket keys, one per starting
segment. Within a bucket, progressively longer chains prune candidates before the full Hamming distance check.

A bucket that is too large for one task is split recursively, using a new ring over the bits outside its key. Buckets
are never truncated, so no edge is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farepick.functions.batches import rebatch_by_group
from farepick.functions.sql import array_expr, union_all
from farepick.llm.components import to_star_edges
from farepick.llm.joins import lookup_join
from farepick.sources.workspace import materialize

MAX_DISTANCE = 7


class SegmentRing(NamedTuple):
    """The low ``n_bits`` of an integer, split into segments whose widths differ by at most one bit."""

    n_bits: int
    max_distance: int

    @property
    def n_segments(self) -> int:
        """The smallest segment count that gives a two-segment chain a zero error budget, capped at ``n_bits``."""
        return min(2 * self.max_distance + 1, self.n_bits)

    @property
    def n_exact(self) -> int:
        """The length of the longest chain that must match exactly."""
        return (self.n_segments - 1) // self.max_distance

    def budget(self, chain_length: int) -> int:
        """Return the maximum number of bits that may differ in a chain."""
        return chain_length * self.max_distance // self.n_segments

    def edge(self, segment: int) -> int:
        """Return a segment's starting bit offset. Offsets keep increasing past the end of the ring."""
        return segment * self.n_bits // self.n_segments

    def chain_bits(self, start: int, chain_length: int) -> int:
        """Return the number of bits in a chain."""
        return self.edge(start + chain_length) - self.edge(start)

    def masks(self, chain_length: int) -> np.ndarray:
        """Return one bitmask per starting segment, selecting the chain's bits after the bucket key."""
        suffix_starts = range(self.n_exact, self.n_exact + self.n_segments)
        return np.array(
            [
                (1 << self.chain_bits(start, chain_length - self.n_exact)) - 1
                for start in suffix_starts
            ]
        )

    def inner(self) -> SegmentRing:
        """Return a ring wide enough for the bits that remain after removing any one bucket key."""
        return self._replace(n_bits=self.n_bits - self.chain_bits(0, self.n_exact))


def _low_bits_mask(n_bits: int) -> str:
    return f"shiftrightunsigned(-1L, {64 - n_bits})"


def _assign_buckets(members: DataFrame, ring: SegmentRing) -> DataFrame:
    """Assign each fingerprint to one bucket per starting segment, keeping the bits after the key in ``rest``."""

    def build_entry_expr(start: int) -> str:
        rotation = ring.edge(start)
        key_bits = ring.chain_bits(start, ring.n_exact)
        wrapped = (
            f"shiftleft(rest, {ring.n_bits - rotation}) & {_low_bits_mask(ring.n_bits)}"
        )
        rotated = f"(shiftrightunsigned(rest, {rotation}) | ({wrapped}))"
        key = f"concat(bucket, unhex(lpad(hex(({rotated} & {_low_bits_mask(key_bits)}) * 16 + {start}), 12, '0')))"
        return f"struct({key} AS bucket, {start} AS start, shiftrightunsigned({rotated}, {key_bits}) AS rest)"

    return members.selectExpr(
        "fingerprint",
        f"inline({array_expr(map(build_entry_expr, range(ring.n_segments)))})",
    )


def _find_close_pairs(batch: pa.RecordBatch, ring: SegmentRing) -> Iterator[np.ndarray]:
    """Yield matching pairs within each bucket, comparing one row offset at a time to keep memory usage linear."""
    buckets = batch["bucket"].dictionary_encode().indices.to_numpy()
    fingerprints, starts, suffixes = (
        batch[name].to_numpy() for name in ("fingerprint", "start", "rest")
    )
    chains = [
        (ring.budget(length), ring.masks(length))
        for length in range(ring.n_exact + 1, ring.n_segments)
    ]
    n_following = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    row_indices = np.arange(len(buckets))
    for offset in count(1):
        row_indices = candidates = row_indices[n_following[row_indices] >= offset]
        if not len(row_indices):
            return
        for budget, masks in chains:
            differences = (
                suffixes[candidates] ^ suffixes[candidates + offset]
            ) & masks[starts[candidates]]
            candidates = candidates[np.bitwise_count(differences) <= budget]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        yield pairs[
            :,
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            <= ring.max_distance,
        ]


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["bucket"]):
        if pairs := list(_find_close_pairs(batch, ring)):
            yield pa.record_batch(
                list(to_star_edges(*np.concatenate(pairs, axis=1))),
                names=["high", "low"],
            )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 512
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect distinct but similar ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each task reduces its pairs
    to star graphs, so a dense cluster produces about one edge per member. Buckets larger than ``bucket_limit`` are
    split until they fit or at most ``max_distance`` bits remain outside the key.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits")
    if max_distance == 0:
        return fingerprints.selectExpr(
            "fingerprint AS high", "fingerprint AS low"
        ).limit(0)

    distinct = fingerprints.select("fingerprint").distinct()
    members = distinct.selectExpr("fingerprint", "X'' AS bucket", "fingerprint AS rest")
    ring, edge_dfs = SegmentRing(64, max_distance), []
    while True:
        entries = _assign_buckets(materialize(members), ring)
        must_split = (col("count") > bucket_limit) & lit(
            ring.inner().n_bits > max_distance
        )
        oversized = materialize(entries.groupBy("bucket").count().filter(must_split))
        entries = lookup_join(entries, oversized, "bucket")
        leaf_entries = (
            entries.filter("count IS NULL")
            .drop("count")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        edge_dfs.append(
            leaf_entries.mapInArrow(
                partial(_build_star_edges, ring=ring), "high long, low long"
            )
        )
        if oversized.isEmpty():
            return union_all(edge_dfs)
        members = entries.filter("count IS NOT NULL")
        ring = ring.inner()
