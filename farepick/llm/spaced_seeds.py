"""Word-level spaced seeds: hashes that skip fixed positions and therefore tolerate substitutions there."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from farepick.llm.characters import normalize_code_points

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words that match with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full, and one under ``min_item_words`` is too
    short to indicate contamination. A mask hashes the words at its "1" positions. The masks must be lossless: for any
    set of substituted positions, some mask must fit in the window while skipping all of them. This guarantees that
    candidate search has no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"No mask fits into an item of {self.min_item_words} words"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}"
                )


class HashedWords(NamedTuple):
    """The flattened words of a batch of texts: each word's 64-bit hash and the index of its source text."""

    hashes: np.ndarray
    owners: np.ndarray


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place."""
    for _ in range(2):
        values *= _HASH_MULTIPLIER
        values ^= values >> 29
    return values


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Hash each word (a run of letters, marks and digits), ignoring case, punctuation and spacing."""
    code_points, text_starts = normalize_code_points(texts, "LMN")
    positions = np.flatnonzero(code_points)
    word_chars = code_points[positions].astype(np.int64)
    is_cjk = (word_chars >= _CJK_CODE_POINTS.start) & (
        word_chars < _CJK_CODE_POINTS.stop
    )
    word_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | is_cjk | np.roll(is_cjk, 1)
    )
    offsets_in_word = np.arange(len(word_chars)) - np.repeat(
        word_starts, np.diff(word_starts, append=len(word_chars))
    )
    sums = np.add.reduceat(
        mix_bits((offsets_in_word << 21 | word_chars).view(np.uint64)), word_starts
    )
    text_indices = np.searchsorted(text_starts, positions[word_starts]) - 1
    return HashedWords(mix_bits(sums), text_indices.astype(np.int32))


def hash_seeds(words: HashedWords, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hashes and start positions for every placement of the mask that lies within a single text."""
    n_positions = max(len(words.hashes) - len(mask) + 1, 0)
    hashes = np.zeros(n_positions, np.uint64)
    for offset in _mask_offsets(mask):
        hashes += words.hashes[offset : offset + n_positions] * np.uint64(
            pow(_HASH_MULTIPLIER, offset + 1, 1 << 64)
        )
    positions = np.flatnonzero(
        words.owners[:n_positions] == words.owners[len(mask) - 1 :]
    )
    return hashes[positions], positions
