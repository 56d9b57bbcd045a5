"""Text tokenization using the tokenizers library, with a word-level cache.

Byte-level BPE never merges across a word boundary. Texts are therefore split at word boundaries, only uncached pieces
are encoded, and each text's ids are assembled from those of its pieces. This gives the same ids for a third of the work.
"""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farepick.llm.tasks import concat_ranges, slice_by_bytes

_MOST_REMEMBERED = 450_000
_PIECES_PER_CALL = 200
# In UTF-8, the second-to-last byte of any non-ASCII whitespace character is one of these.
_UNICODE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def _respects_word_boundaries(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and settings["model"]["type"] == "BPE"
        and not any(
            settings["model"][name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in settings["model"]["vocab"]) == 256
        and not any(
            token[name]
            for token in settings["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_word_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Flag byte pairs that always mark a word boundary: letter then non-letter ASCII, or visible then whitespace."""
    byte = np.arange(256)
    is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
    is_space = np.isin(byte, list(b" \t\n\r"))
    is_visible = (byte > 0x20) & (byte != 0x7F) & (byte < 0xC0)
    table = np.outer(is_letter, ~is_letter & (byte < 0x80)) | np.outer(
        is_visible, is_space
    )
    for prev_byte, next_byte in chain.from_iterable(map(pairwise, added_tokens)):
        table[prev_byte, next_byte] = False
    return table


def _get_bytes_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TextEncoder:
    """A tokenizer loaded from a JSON string. It does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _respects_word_boundaries(
            json.loads(self._tokenizer.to_str())
        )
        added = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {token_id: len(content) for token_id, content in added.items()}
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._word_ends = _build_word_boundary_table(list(added.values())).ravel()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize valid UTF-8 texts and return a flat array of token ids and the token count of each text."""
        texts = texts.cast(pa.large_binary())
        if not self._by_pieces:
            return self._encode_whole(texts)
        if len(self._pieces) > _MOST_REMEMBERED:
            self._forget()
        batches = [
            self._into_pieces(texts[row_slice]) for row_slice in slice_by_bytes(texts)
        ]
        dict_encoded = pa.chunked_array(
            [self._pieces, *(pieces for pieces, _ in batches)]
        ).dictionary_encode()
        indices = np.concatenate(
            [chunk.indices.to_numpy() for chunk in dict_encoded.chunks]
        )[len(self._pieces) :]
        self._remember(dict_encoded.chunks[-1].dictionary)
        pa.default_memory_pool().release_unused()

        ids, lengths = [], []
        for (_, bounds), batch_indices in zip(
            batches,
            np.split(indices, np.cumsum([len(pieces) for pieces, _ in batches])),
        ):
            starts = self._starts.take(batch_indices)
            n_ids = self._starts.take(batch_indices + 1) - starts
            ids.append(self._ids.take(concat_ranges(starts, n_ids)))
            lengths.append(np.diff(np.append(0, np.cumsum(n_ids))[bounds]))
        return np.concatenate(ids), np.concatenate(lengths)

    def _forget(self) -> None:
        self._pieces = pa.array([b""], pa.large_binary())
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for row_slice in slice_by_bytes(texts):
            strings = texts[row_slice].cast(pa.large_string()).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _ends_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        prev_bytes = data.take(positions - 1)
        is_boundary = self._word_ends.take(
            prev_bytes.astype(np.intp) << 8 | data.take(positions)
        )
        non_ascii = np.flatnonzero(prev_bytes >= 0x80)
        is_boundary[non_ascii] &= ~np.isin(
            data.take(positions[non_ascii] - 2), _UNICODE_WHITESPACE_BYTES
        )
        return is_boundary

    def _into_pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries. Return the pieces and each text's offset into them, plus the end offset."""
        data, offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.append((data < 0x80) & ((data | 0x20) - ord("a") >= 26), True)
        positions = np.flatnonzero(is_boundary[:-1])
        is_boundary[positions] = self._ends_word(data, positions)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)

    def _remember(self, pieces: pa.Array) -> None:
        """Encode and cache the pieces after the cached prefix. Pieces separated by a word boundary are batched."""
        data, offsets = _get_bytes_and_offsets(pieces[len(self._pieces) :])
        is_batch_start = np.arange(len(offsets)) % _PIECES_PER_CALL == 0
        is_batch_start[1:-1] |= ~self._ends_word(data, offsets[1:-1])
        is_batch_start[-1] = True
        ids, _ = self._encode_whole(_split_at_offsets(data, offsets[is_batch_start]))
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], "right"
        ) + len(self._ids)
        self._pieces, self._ids, self._starts = (
            pieces,
            np.append(self._ids, ids),
            np.append(self._starts, ends),
        )
