"""Detect license notices and SPDX tags to determine which texts can be used for training.

A single Aho-Corasick automaton matches all phrases in one pass over a text's words. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from farepick.llm.license_expressions import (
    RESTRICTIVENESS,
    UNKNOWN,
    evaluate_expression,
    tokenize_expression,
)
from farepick.llm.tasks import apply_text_kernel

# Common license notice phrases, mapped to their license family.
NOTICE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "public domain dedication": "public-domain",
    "released into the public domain": "public-domain",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "boost",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
}

_SPDX_TAG = "spdx license identifier"
# Texts are searched as Latin-1 (one character per byte), so every byte of a non-ASCII character is a word character.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*:?[ \t]*["']?""")
_SCAN_SCHEMA = """
    n_words long, notices array<struct<word: long, phrase: string, label: string>>, expressions array<string>,
    licenses array<string>, restriction double
"""


class _PhraseMatch(NamedTuple):
    start: int
    stop: int
    phrase: str
    label: str | None


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that phrases only match on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, _SPDX_TAG: None}.items():
        words = _tokenize(phrase.encode())
        if not words:
            raise ValueError(f"The phrase {phrase!r} has no words")
        automaton.add_word(_join_padded(words), (len(words), phrase, label))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[_PhraseMatch]:
    padded_text = _join_padded(words)
    prev_end = 0
    word_offset = 0
    for end, (n_words, phrase, label) in automaton.iter(padded_text):
        word_offset = word_offset + padded_text.count(" ", prev_end, end)
        prev_end = end
        yield _PhraseMatch(word_offset - n_words, word_offset, phrase, label)


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = _tokenize(text)
    matches = sorted(
        _find_matches(automaton, words), key=lambda match: (match.start, -match.stop)
    )
    spdx_text = (
        text.decode("latin-1")
        if any(match.phrase == _SPDX_TAG for match in matches)
        else ""
    )
    word_ends = [word.end() for word in _WORD_PATTERN.finditer(spdx_text)]

    notices = []
    expressions = []
    labels = set()
    restriction = 0.0
    scored_until = 0
    for match in matches:
        if match.phrase != _SPDX_TAG:
            notices.append((match.start, match.phrase, match.label))
            labels.add(match.label)
        if match.stop <= scored_until:
            continue
        scored_until = match.stop
        if match.phrase == _SPDX_TAG:
            tokens = tokenize_expression(
                spdx_text,
                _TAG_SEPARATOR_PATTERN.match(
                    spdx_text, word_ends[match.stop - 1]
                ).end(),
            )
            terms = evaluate_expression(tokens)
            expressions.append(" ".join(tokens))
            labels |= terms.families
            scored_until += len(_WORD_PATTERN.findall(expressions[-1]))
            restriction = max(restriction, terms.restriction)
        else:
            restriction = max(
                restriction, RESTRICTIVENESS.get(match.label, RESTRICTIVENESS[UNKNOWN])
            )
    return len(words), notices, expressions, sorted(labels), restriction


def scan_licenses(
    df: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES, text_col: str = "text"
) -> DataFrame:
    """Scan each text for license notices and SPDX tags, and add the results as columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A phrase matches wherever its
    words appear consecutively, regardless of separators. The new columns are:

    - ``n_words``: the word count.
    - ``notices``: every phrase match in text order, with its starting ``word`` (0-based), ``phrase`` and ``label``.
    - ``expressions``: the expression following each ``SPDX-License-Identifier`` tag.
    - ``licenses``: the distinct, sorted labels from both. Unrecognized identifiers and malformed tags are ``unknown``.
    - ``restriction``: the highest restrictiveness of any notice or expression, from 0 to 1. Phrases nested in a longer
      phrase or an expression are not scored, so ``MIT OR CC-BY-NC-4.0`` scores the same as MIT.

    Texts that are null, empty or have no matches get empty lists and restriction 0. Rows are scanned independently,
    regardless of length or duplicates. Existing columns with the same names are overwritten. Empty input produces
    empty output.
    """
    automaton = _build_automaton(phrases)
    return apply_text_kernel(
        df,
        text_col,
        lambda texts: (_scan_text(automaton, text) for text in texts),
        _SCAN_SCHEMA,
    )
