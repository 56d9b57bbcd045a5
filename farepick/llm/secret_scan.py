"""Detect credentials in text to keep them out of model training data.

Matches of three simple patterns are reported without validation. Encoded data is reported only if it decodes and parses
as a private key or signed token, which avoids flagging images, digests and certificates. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farepick.functions.sql import quoted
from farepick.llm.key_formats import from_base64, is_signed_jwt, detect_private_key_kind
from farepick.llm.tasks import apply_text_kernel

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN_PATTERN = re.compile(r"[0-9a-f]{24,}")

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_ARMOURED_BLOCK_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]++|-(?!----))*+)-----END [A-Z0-9 ]+-----"
)
_ARMOUR_NON_PAYLOAD_PATTERN = re.compile(
    r"""^[^\n:]*:.*$|^\s*=[A-Za-z0-9+/]{4}\s*$|[\s"',\\]+""", re.MULTILINE
)
_ENCRYPTION_HEADER_PATTERN = re.compile(
    r"DEK-Info: *[A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})"
)
# A base64-encoded JSON object starts with "ey" or "ew".
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(e[yw][\w-]{10,}+)\.([\w-]++)\.([\w-]{43,}+)", re.ASCII
)
_ENCODED_LINE_PATTERN = re.compile(rf"{_BASE64_CHAR}{{48,}}+={{0,2}}")
_ENCODED_BLOCK_PATTERN = re.compile(
    rf"({_BASE64_CHAR}{{48,}}+(?:\r?\n{_BASE64_CHAR}{{48,}}+)*+={{0,2}})(?:\r?\n{_BASE64_CHAR}++={{0,2}})?"
)
_HEX_BYTES_PATTERN = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")
# Matches whenever a detection pattern above does. It runs as a finite automaton and lets most texts skip the full scan.
_PREFILTER_PATTERN = rf"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{{24}}|-----BEGIN |{_BASE64_CHAR}{{43}}"

_MAX_DECODE_DEPTH = 3


class SecretSpan(NamedTuple):
    """A secret's kind and location, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def _classify_encoded(encoded: str, max_depth: int) -> str | None:
    """Decode hex or base64 data and return the kind of key or nested encoded secret it contains, if any."""
    payload = "".join(encoded.split())
    hex_match = _HEX_BYTES_PATTERN.fullmatch(payload)
    data = bytes.fromhex(hex_match[1]) if hex_match else from_base64(payload)
    kind = detect_private_key_kind(data)
    if kind or max_depth == 1 or not data.isascii():
        return kind
    return next(
        (
            secret.kind
            for secret in _find_validated_secrets(data.decode(), max_depth - 1)
        ),
        None,
    )


def _classify_armoured(body: str, max_depth: int) -> str | None:
    unescaped = body.replace("\\r", "").replace("\\n", "\n")
    payload = _ARMOUR_NON_PAYLOAD_PATTERN.sub(
        "", "\n".join(filter(None, map(str.strip, unescaped.split("\n"))))
    )
    if encryption_header := _ENCRYPTION_HEADER_PATTERN.search(unescaped):
        n_bytes = len(from_base64(payload))
        block_size = len(encryption_header[1]) // 2
        return "encrypted_key" if n_bytes and n_bytes % block_size == 0 else None
    return _classify_encoded(payload, max_depth)


def _find_unarmoured_secrets(
    text: str, start: int, stop: int, max_depth: int
) -> Iterator[SecretSpan]:
    """Yield secrets without ASCII armour, trying each block with and without its short last line, then line by line."""
    for block in _ENCODED_BLOCK_PATTERN.finditer(text, start, stop):
        line_spans = [
            line.span() for line in _ENCODED_LINE_PATTERN.finditer(text, *block.span())
        ]
        last_end = block.start()
        for span_start, span_end in dict.fromkeys(
            [block.span(), block.span(1), *line_spans]
        ):
            if span_start >= last_end and (
                kind := _classify_encoded(text[span_start:span_end], max_depth)
            ):
                yield SecretSpan(kind, span_start, span_end)
                last_end = span_end


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[SecretSpan]:
    for token in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(token.groups()):
            yield SecretSpan("signed_token", *token.span())
    position = 0
    for block in _ARMOURED_BLOCK_PATTERN.finditer(text):
        if kind := _classify_armoured(block[1], max_depth):
            yield from _find_unarmoured_secrets(
                text, position, block.start(), max_depth
            )
            yield SecretSpan(kind, *block.span())
            position = block.end()
    yield from _find_unarmoured_secrets(text, position, len(text), max_depth)


def find_secrets_in_text(text: str) -> list[SecretSpan]:
    """Return a text's secrets sorted by start offset. Ties list ``PATTERN_KINDS`` first, then validated secrets."""
    secrets = [
        *(
            SecretSpan("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_VALUE_LENGTH
        ),
        *(
            SecretSpan("access", *match.span())
            for match in _ACCESS_KEY_PATTERN.finditer(text)
        ),
        *(
            SecretSpan("hex", *match.span())
            for match in _HEX_RUN_PATTERN.finditer(text)
        ),
        *_find_validated_secrets(text, _MAX_DECODE_DEPTH),
    ]
    return sorted(secrets, key=lambda secret: secret.start)


def _scan_texts(texts: list[bytes]) -> Iterator[list[SecretSpan]]:
    has_candidate = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()
    return (
        find_secrets_in_text(text.decode(errors="replace")) if needs_scan else []
        for text, needs_scan in zip(texts, has_candidate)
    )


def _redact_text(text: str, secrets: list[SecretSpan], mask: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], mask]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans in code points, ordered by start and then kind.

    - ``assign``: a password, secret, token or API key that is assigned a value of six or more characters.
    - ``access``: a cloud access key id. ``hex``: 24 or more lowercase hex digits.
    - ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``key_store``, ``openssh_key``,
      ``openpgp_key``, ``web_key`` and ``signed_token``: validated by parsing, through up to three layers of encoding.

    Spans of different kinds may overlap. Null and empty texts get an empty array. Each row is scanned independently,
    regardless of length or duplicates. An existing ``secrets`` column is replaced. Empty input gives empty output.
    """
    output_ddl = "secrets array<struct<kind: string, start: long, end: long>>"
    return apply_text_kernel(
        documents, text_col, lambda texts: zip(_scan_texts(texts)), output_ddl
    )


def redact_secrets(
    documents: DataFrame, text_col: str = "text", mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``, merging overlaps. Null texts become empty."""

    def redact(texts: list[bytes]) -> Iterator[tuple[str]]:
        return (
            (_redact_text(text.decode(errors="replace"), spans, mask),)
            for text, spans in zip(texts, _scan_texts(texts))
        )

    return apply_text_kernel(documents, text_col, redact, f"{quoted(text_col)} string")
