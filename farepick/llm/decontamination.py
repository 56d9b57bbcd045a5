"""Detect training documents that contain benchmark items, allowing for a few word substitutions.

Both sides are hashed with the same spaced seeds. The benchmark hashes are broadcast and joined map-side to each
document's hashes, and every hit is verified word by word in the same task. The corpus is read once with no shuffle.
A benchmark too large for one broadcast is joined block by block against candidate excerpts only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sha2,
    size,
    xxhash64,
)

from farepick.functions.sql import union_all
from farepick.llm.excerpts import excerpt_words, extract_candidate_excerpts
from farepick.llm.joins import lookup_join
from farepick.llm.spaced_seeds import OverlapRule, HashedWords, hash_words, hash_seeds
from farepick.llm.tasks import (
    apply_text_kernel,
    packed,
    concat_ranges,
    share,
    temp_column_name,
    unpack_columns,
    to_utf8_bytes,
)
from farepick.sources.workspace import materialize

_HIT_BATCH_SIZE = 20_000
_SLOTS_PER_SEED = 16
# Gives the Bloom filter about eight bytes per seed for typical prose.
_FILTER_SIZE_RATIO = 3


def _get_context_words(
    words: HashedWords, positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes at ``offsets`` from each position, and a mask of those within the same text."""
    indices = positions[:, None] + offsets
    clipped = indices.clip(0, len(words.hashes) - 1)
    return words.hashes[clipped], (indices == clipped) & (
        words.owners[clipped] == words.owners[positions, None]
    )


class _BenchmarkIndex:
    """Build side of the join: the sorted seed hashes of benchmark items. Items must be passed in ID order."""

    def __init__(self, item_ids: list, texts: list[bytes], rule: OverlapRule):
        self.item_ids = item_ids
        self.rule = rule
        self.words = hash_words(texts)
        self.lengths = np.bincount(self.words.owners, minlength=len(texts))
        hashes, positions = map(
            np.concatenate, zip(*(hash_seeds(self.words, mask) for mask in rule.masks))
        )
        eligible = np.flatnonzero(
            self.lengths[self.words.owners[positions]] >= rule.min_item_words
        )
        eligible = eligible[np.argsort(hashes[eligible])]
        self.hashes = hashes[eligible]
        self.places = positions[eligible].astype(np.int32)
        # Almost all corpus seeds have no match, and this prefilter rejects most of them with one lookup.
        self.occupied = np.zeros(
            1 << (_SLOTS_PER_SEED * len(eligible)).bit_length(), bool
        )
        self.occupied[self._slots(self.hashes)] = True

    def overlaps(self, words: HashedWords, n_texts: int) -> Iterator[tuple]:
        """Yield the smallest overlapping item ID and the positions of all overlapping words for each text."""
        no_match = len(self.item_ids)
        is_matched = np.zeros(len(words.hashes), bool)
        first_item = np.full(n_texts, no_match)
        for positions, item_positions in self._hits(words):
            hit_indices, matched_positions = self._verify(
                words, positions, item_positions
            )
            is_matched[matched_positions] = True
            np.minimum.at(
                first_item,
                words.owners[matched_positions],
                self.words.owners[item_positions[hit_indices]],
            )
        bounds = np.searchsorted(words.owners, np.arange(n_texts + 1))
        for item, (start, stop) in zip(first_item, pairwise(bounds)):
            yield (
                (None, [])
                if item == no_match
                else (self.item_ids[item], np.flatnonzero(is_matched[start:stop]))
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)

    def _hits(self, words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching seeds, in bounded batches even for very frequent seeds."""
        for mask in self.rule.masks:
            hashes, positions = hash_seeds(words, mask)
            candidates = np.flatnonzero(self.occupied[self._slots(hashes)])
            hashes = hashes[candidates]
            positions = positions[candidates]
            starts = np.searchsorted(self.hashes, hashes, "left")
            counts = np.searchsorted(self.hashes, hashes, "right") - starts
            matched = np.flatnonzero(counts)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts[matched]) // _HIT_BATCH_SIZE))
                + 1
            )
            for batch in filter(len, np.split(matched, split_points)):
                yield np.repeat(positions[batch], counts[batch]), self.places[
                    concat_ranges(starts[batch], counts[batch])
                ]

    def _verify(
        self, words: HashedWords, positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit index and position of each matching word in the windows around hits that satisfy the rule."""
        window = self.rule.window
        offsets = np.arange(1 - window, window)
        text_words, in_text = _get_context_words(words, positions, offsets)
        item_words, in_item = _get_context_words(self.words, item_positions, offsets)
        in_bounds = in_text & in_item
        matches = in_bounds & (text_words == item_words)
        is_whole_item = (
            matches.sum(axis=1) == self.lengths[self.words.owners[item_positions]]
        )
        covered = matches & is_whole_item[:, None]
        for start in range(window):
            span = np.s_[:, start : start + window]
            is_overlap = in_bounds[span].all(axis=1) & (
                matches[span].sum(axis=1) >= window - self.rule.substitutions
            )
            covered[span] |= matches[span] & is_overlap[:, None]
        hit_indices, offset_indices = np.nonzero(covered)
        return hit_indices, positions[hit_indices] + offsets[offset_indices]


def _find_block_overlaps(
    df: DataFrame,
    column: str,
    tokenize: Callable[..., HashedWords],
    items: DataFrame,
    rule: OverlapRule,
    schema: str,
) -> DataFrame:
    """Broadcast one block of ``items`` and add each row's ``overlaps`` result as the two columns in ``schema``."""
    block = items.toArrow().sort_by("item_id")
    index = share(
        df.sparkSession,
        _BenchmarkIndex(block["item_id"].to_pylist(), block["text"].to_pylist(), rule),
    )
    return apply_text_kernel(
        df,
        column,
        lambda texts: index.value.overlaps(tokenize(texts), len(texts)),
        schema,
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 8 << 20,
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Flag each document as ``contaminated`` if it overlaps an item in ``benchmark`` (``item_id``, ``text``).

    Also adds ``item_id``, the smallest ID among the items overlapping under ``rule``; ``n_shared_words``, the number of
    document words that match an item within an overlap; and ``first_word`` and ``last_word``, the zero-based positions
    of the first and last of those words.

    The benchmark is measured and broadcast in blocks of about ``block_bytes`` of text. With multiple blocks, one pass
    over the documents materializes the excerpts around seeds that pass a Bloom filter of at most ``max_filter_bytes``.
    Each block is matched against only those excerpts, and the matches are joined back. Neither size affects the result.

    Null, empty and clean documents get false, 0 and nulls. Null, empty and duplicate items have no effect, and an item
    with a null ID is matched like any other. Texts are never truncated, and duplicate documents are each flagged.
    Output columns overwrite existing columns of the same name. An empty benchmark flags nothing.
    """
    items = materialize(
        benchmark.groupBy(to_utf8_bytes("text").alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    n_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    item_col = temp_column_name("item")
    positions_col = temp_column_name("shared")
    schema = f"{item_col} {dict(items.dtypes)['item_id']}, {positions_col} array<long>"

    if n_bytes <= block_bytes:
        with_overlaps = _find_block_overlaps(
            documents, "text", hash_words, items, rule, schema
        )
    else:
        digest_col = temp_column_name("digest")
        n_blocks = math.ceil(n_bytes / block_bytes)
        documents = documents.withColumn(digest_col, sha2(to_utf8_bytes("text"), 256))
        filter_bytes = min(_FILTER_SIZE_RATIO * n_bytes, max_filter_bytes)
        excerpts = materialize(
            extract_candidate_excerpts(
                documents.select(digest_col, "text"), items, rule, filter_bytes
            ).distinct()
        )
        blocks = (
            items.filter(pmod(xxhash64("text"), n_blocks) == block_id)
            for block_id in range(n_blocks)
        )
        block_results = (
            _find_block_overlaps(excerpts, "words", excerpt_words, block, rule, schema)
            for block in blocks
        )
        matches = union_all(
            materialize(df.filter(size(positions_col) > 0).drop("words"))
            for df in block_results
        )
        grouped = matches.withColumn(positions_col, explode(positions_col)).groupBy(
            digest_col
        )
        merged = grouped.agg(
            F.min(item_col).alias(item_col),
            collect_set(col("before") + col(positions_col)).alias(positions_col),
        )
        with_overlaps = lookup_join(documents, materialize(merged), digest_col).drop(
            digest_col
        )

    n_shared = coalesce(array_size(positions_col), lit(0)).cast("long")
    output_columns = {
        "contaminated": n_shared > 0,
        "item_id": col(item_col),
        "n_shared_words": n_shared,
        "first_word": array_min(positions_col),
        "last_word": array_max(positions_col),
    }
    return with_overlaps.withColumns(output_columns).drop(item_col, positions_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by ``flag_contamination``, preserving the input schema."""
    flagged = flag_contamination(packed(documents, text=col("text")), benchmark, rule)
    return unpack_columns(flagged.filter("NOT contaminated"))
