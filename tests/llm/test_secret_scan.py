"""Tests for secret scanning. All keys, tokens and passwords are synthetic test data, not real credentials."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farepick.llm.key_formats import detect_private_key_kind
from farepick.llm.queries import secret_report
from farepick.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secrets_in_text,
)
from tests.llm.corpora import by_id, documents, table, with_conflicting_columns

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, headers: str = "") -> str:
    return f"-----BEGIN SAMPLE-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END SAMPLE-----"


def build_jwt(header: dict, signature: bytes) -> str:
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_algorithm_id(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_id("2b6570"),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_id("2a864886f70d01050d"),
        encode_der(4, random_bytes(160)),
    ),
    "key_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_algorithm_id("2a864886f70d010701"),
        encode_der(0x30, random_bytes(40)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), b"abcd" * 30),
    "openpgp_key": b"\x94\x58"
    + random_bytes(0x58)
    + b"\xcd\x06nobody"
    + b"\xc2\xc0\x08"
    + random_bytes(200),
    "web_key": json.dumps({"kty": "oct", "k": b64(random_bytes(24))}).encode(),
}


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets_in_text(text)
        if kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_all_encodings(spark, kind):
    key = KEYS[kind]
    encodings = [
        encode_pem(key),
        b64(key),
        key.hex().upper(),
        textwrap.fill(b64(key), 76),
        b64(encode_pem(key).encode()),
    ]
    encodings += [
        encode_pem(key).replace("\n", "\\n"),
        textwrap.indent(encode_pem(key), "  ").strip().replace("\n", "\r\n"),
    ]
    for row, encoded in zip(
        by_id(
            find_secrets(
                documents(spark, [f"é😀 {encoded} end" for encoded in encodings])
            )
        ),
        encodings,
    ):
        assert [secret for secret in row["secrets"] if secret["kind"] != "hex"] == [
            {"kind": kind, "start": 3, "end": 3 + len(encoded)}
        ]


@pytest.mark.parametrize("kind", KEYS)
def test_rejects_keys_with_invalid_length(kind):
    assert detect_private_key_kind(KEYS[kind][:-1]) is None
    assert detect_private_key_kind(KEYS[kind] + b"\1") is None


def test_ignores_public_keys_and_random_data():
    public_key = encode_der(
        0x30,
        encode_algorithm_id("2a864886f70d010101"),
        encode_der(3, random_bytes(270)),
    )
    assert (
        find_validated_secrets(
            f"{encode_pem(public_key)} {encode_pem(random_bytes(300))} {b64(random_bytes(3_000))} {random_bytes(64).hex()}"
        )
        == []
    )


def test_detects_keys_on_adjacent_lines_and_encrypted_pem():
    short_key = b64(KEYS["pkcs8_key"])
    assert (
        find_validated_secrets(f"{short_key}\n{short_key}\nword")
        == [("pkcs8_key", short_key)] * 2
    )
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "AB" * 16 + "\n\n"
    assert [
        kind
        for kind, _ in find_validated_secrets(encode_pem(random_bytes(160), headers))
    ] == ["encrypted_key"]
    assert find_validated_secrets(encode_pem(random_bytes(161), headers)) == []


def test_jwt_signature_length_must_match_algorithm():
    valid_jwt = build_jwt({"alg": "HS256"}, random_bytes(32))
    invalid_jwts = [
        build_jwt({"alg": "HS512"}, random_bytes(32)),
        build_jwt({"typ": "JWT"}, random_bytes(32)),
        build_jwt({"alg": ["x"]}, random_bytes(32)),
    ]
    assert find_validated_secrets(" ".join([*invalid_jwts, valid_jwt]) + ".") == [
        ("signed_token", valid_jwt)
    ]


@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 40),
    st.binary(max_size=8),
    st.integers(0, 600),
)
def test_parsers_do_not_raise_on_corrupt_keys(key, offset, patch, length):
    assert detect_private_key_kind(
        (key[:offset] + patch + key[offset + len(patch) :])[:length]
    ) in (None, *KEYS)


def test_secret_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "token",
        "toKen",
        "api_key",
        "apikey",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "ABCDEFGH12",
        "é",
    ]
    fragments += ["0123456789ab", " ", "\n", "😀"]
    texts = [None, "", *("".join(rng.choices(fragments, k=80)) for _ in range(300))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        (assignment_pattern, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    for row, text in zip(
        by_id(secret_report(spark, str(tmp_path))), texts, strict=True
    ):
        spans = sorted(
            (match.start(), kind_index, match.end())
            for kind_index, (pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = ",".join(
            f"{PATTERN_KINDS[kind_index]}:{start}:{end}"
            for start, kind_index, end in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            expected_spans.count(kind) for kind in PATTERN_KINDS
        ]


def test_scan_and_redaction_handle_edge_cases(spark):
    filler = "-----BEGIN X-----" * 20_000 + "eyJ" * 100_000 + " token" + " " * 100_000
    long_text = f"{filler}, token = '{'ab' * 20}' ok"
    df = table(
        spark,
        [(None, None), (1, ""), (2, long_text), (2, long_text)],
        "doc_id long, text string",
    )
    actual = by_id(find_secrets(with_conflicting_columns(df, "secrets")))
    assert [[secret["kind"] for secret in row["secrets"]] for row in actual] == [
        [],
        ["assign", "hex"],
        ["assign", "hex"],
        [],
    ]
    assert [row["text"] for row in by_id(redact_secrets(df))] == [
        "",
        *[f"{filler}, <SECRET>' ok"] * 2,
        "",
    ]
    assert find_secrets(df.limit(0)).collect() == []
