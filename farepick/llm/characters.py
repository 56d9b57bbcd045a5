"""Convert text in any script to arrays of case-folded Unicode code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np


def normalize_code_points(
    texts: Sequence[bytes], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of UTF-8 texts and the offset of the 0 separator before each text.

    Characters are kept if their Unicode category starts with a letter in ``categories``; all others become 0.
    A 0 separator also follows the last text.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    lengths = np.array([len(text) + 1 for text in decoded], dtype=np.int64)
    code_points = np.frombuffer(
        "\0".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points), np.cumsum(lengths) - lengths
