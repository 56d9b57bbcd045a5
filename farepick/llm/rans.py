"""Static range asymmetric numeral systems (rANS) for token ids (Duda, 2013), with interleaved lanes (Giesen, 2014).

Ids are encoded in independent blocks that share a frequency table. Each block distributes its ids round-robin across
several coders (lanes), which write to one stream of 32-bit words. Their final states form the block's checkpoint;
given that and the table, a block can be decoded independently. Each step is vectorized with NumPy across all lanes of
all blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SCALE_BITS, LANES = 20, 32

_SCALE = 1 << SCALE_BITS
# Coder states stay between this bound and 2 ** 63.
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


class Block(NamedTuple):
    """An independently decodable block of encoded token ids."""

    n_tokens: int
    checkpoint: bytes
    words: bytes
    crc32: int


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return id frequencies normalized to sum to 2 ** ``SCALE_BITS``. Every id that occurs gets at least 1."""
    counts = np.bincount(ids)
    n_free_slots = _SCALE - np.count_nonzero(counts)
    if n_free_slots < 0:
        raise ValueError(f"More than {_SCALE} different ids cannot share a table")
    frequencies = counts * n_free_slots // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += _SCALE - frequencies.sum()
    return frequencies.astype("<u4")


def encode(ids: np.ndarray, frequencies: np.ndarray, block_tokens: int) -> list[Block]:
    """Encode ids in blocks of ``block_tokens``, which must be a multiple of ``LANES``. The last may be shorter."""
    n_blocks = -(-len(ids) // block_tokens)
    n_steps = -(-min(block_tokens, len(ids)) // LANES)
    # Pad the last block with a symbol of probability 1, which leaves the states unchanged.
    freqs = np.append(frequencies, _SCALE).astype(np.uint64)
    cum_freqs = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
    symbols = np.full(n_blocks * n_steps * LANES, len(frequencies), np.int32)
    symbols[: len(ids)] = ids
    symbols = symbols.reshape(n_blocks, n_steps, LANES)

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    is_written = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        freq = freqs.take(symbol)
        needs_renorm = states >= freq << (63 - SCALE_BITS)
        words[:, step], is_written[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> (needs_renorm * np.uint64(32)), freq)
        states = (quotient << SCALE_BITS) + remainder + cum_freqs.take(symbol)

    chunks = np.split(ids, range(block_tokens, len(ids), block_tokens))
    return [
        Block(
            len(chunk),
            states[i].astype("<u8").tobytes(),
            words[i][is_written[i]].tobytes(),
            checksum(chunk),
        )
        for i, chunk in enumerate(chunks)
    ]


def decode(blocks: Sequence[Block], frequencies: np.ndarray) -> np.ndarray:
    """Decode and concatenate blocks that share a frequency table. Raise ``CorruptBlockError`` if any is corrupt."""
    is_malformed = any(
        len(block.checkpoint) != 8 * LANES or len(block.words) % 4 for block in blocks
    )
    if is_malformed or frequencies.sum() != _SCALE:
        raise CorruptBlockError("A table, checkpoint or word stream has the wrong size")
    freqs = frequencies.astype(np.int64)
    cum_freqs = np.cumsum(freqs) - freqs
    slot_to_symbol = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs)
    lengths, n_words = np.array(
        [(block.n_tokens, len(block.words) // 4) for block in blocks]
    ).T
    words = np.frombuffer(
        b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
    )
    states = (
        np.frombuffer(b"".join(block.checkpoint for block in blocks), "<i8")
        .astype(np.int64)
        .reshape(-1, LANES)
    )

    cursors = np.cumsum(n_words) - n_words
    n_steps = -(-lengths.max() // LANES)
    n_full_steps = lengths.min() // LANES
    ids = np.empty((len(blocks), n_steps, LANES), np.uint32)
    for step in range(n_steps):
        slots = states & (_SCALE - 1)
        symbol = slot_to_symbol.take(slots).astype(np.intp)
        ids[:, step] = symbol
        next_states = (
            freqs.take(symbol) * (states >> SCALE_BITS) + slots - cum_freqs.take(symbol)
        )
        if step >= n_full_steps:
            next_states = np.where(
                step * LANES + np.arange(LANES) < lengths[:, None], next_states, states
            )
        states = next_states
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        n_read = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        word_offsets = np.repeat(
            cursors - (np.cumsum(n_read) - n_read), n_read
        ) + np.arange(len(renorm_lanes))
        states.flat[renorm_lanes] = states.take(renorm_lanes) << 32 | words.take(
            word_offsets, mode="clip"
        )
        cursors += n_read

    chunks = [row.ravel()[:length] for row, length in zip(ids, lengths)]
    is_consumed = (states == _STATE_LOWER_BOUND).all(axis=1) & (
        cursors == np.cumsum(n_words)
    )
    for i, (block, chunk) in enumerate(zip(blocks, chunks)):
        if not is_consumed[i] or checksum(chunk) != block.crc32:
            raise CorruptBlockError(f"Block {i} fails its checksum")
    return np.concatenate(chunks)
