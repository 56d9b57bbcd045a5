"""Detect private keys and signed tokens by parsing their structure, to distinguish them from other high-entropy data."""

from __future__ import annotations

import binascii
import json
from collections.abc import Sequence

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# DER-encoded OID prefixes for PKCS #5, #7 and #12.
_PKCS5, _PKCS7, _PKCS12 = (
    bytes.fromhex("2a864886f70d01") + bytes([number]) for number in (5, 7, 12)
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENPGP_SECRET_KEY_TAG = 5

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_RSA_SIGNATURE_LENGTHS = range(128, 2049)
_SIGNATURE_LENGTHS = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    "RS256": _RSA_SIGNATURE_LENGTHS,
    "RS384": _RSA_SIGNATURE_LENGTHS,
    "RS512": _RSA_SIGNATURE_LENGTHS,
    "PS256": _RSA_SIGNATURE_LENGTHS,
    "PS384": _RSA_SIGNATURE_LENGTHS,
    "PS512": _RSA_SIGNATURE_LENGTHS,
}

_URL_SAFE_TO_STANDARD_BASE64 = str.maketrans("-_", "+/")


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=").translate(_URL_SAFE_TO_STANDARD_BASE64)
    try:
        return binascii.a2b_base64(
            unpadded + "=" * (-len(unpadded) % 4), strict_mode=True
        )
    except ValueError:
        return b""


def _parse_json_object(data: bytes) -> dict:
    try:
        parsed = json.loads(data)
    except (ValueError, RecursionError):
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _parse_der_elements(data: bytes) -> tuple[list[int], list[bytes]]:
    """Return the tags and contents of consecutive DER elements, or empty lists unless they span ``data`` exactly."""
    tags, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tags.append(data[offset])
        length, offset = data[offset + 1], offset + 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            if not 1 <= n_length_bytes <= 4:
                return [], []
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        contents.append(data[offset : offset + length])
        offset += length
    return (tags, contents) if offset == len(data) else ([], [])


def _parse_algorithm_oid(sequence: bytes) -> bytes:
    tags, contents = _parse_der_elements(sequence)
    return contents[0] if tags[:1] == [_OBJECT_ID] else b""


def _detect_der_key(data: bytes) -> str | None:
    outer_tags, outer_contents = _parse_der_elements(data)
    if outer_tags != [_SEQUENCE]:
        return None
    tags, fields = _parse_der_elements(outer_contents[0])
    version = fields[0] if tags[:1] == [_INTEGER] else None
    if tags[:9] == [_INTEGER] * 9 and version in (b"\0", b"\1"):
        return "rsa_key"
    if tags == [_INTEGER] * 6 and version == b"\0":
        return "dsa_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and version == b"\1"
        and 20 <= len(fields[1]) <= 72
    ):
        return "ec_key"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and version in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(fields[1])
            and len(_parse_der_elements(fields[2])[0]) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(fields[0]).startswith(
        (_PKCS5, _PKCS12)
    ):
        return "encrypted_key"
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and version == b"\3"
        and _parse_algorithm_oid(fields[1]).startswith(_PKCS7)
    ):
        return "key_store"
    return None


def _skip_ssh_strings(data: bytes, offset: int, count: int) -> tuple[bytes, int]:
    """Skip ``count`` length-prefixed strings and return the last one with its end offset.

    The offset exceeds ``len(data)`` if the data is truncated.
    """
    content = b""
    for _ in range(count):
        if offset > len(data):
            break
        start = offset + 4
        offset = start + int.from_bytes(data[offset:start])
        content = data[start:offset]
    return content, offset


def _detect_openssh_key(data: bytes) -> str | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    cipher, offset = _skip_ssh_strings(data, len(_OPENSSH_MAGIC), 1)
    _, offset = _skip_ssh_strings(data, offset, 2)
    n_public_keys = int.from_bytes(data[offset : offset + 4])
    private_section, offset = _skip_ssh_strings(data, offset + 4, n_public_keys + 1)
    # The private section starts with two identical check integers, which can only be compared when unencrypted.
    is_valid = len(private_section) > 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return "openssh_key" if is_valid and offset == len(data) else None


def _parse_openpgp_packet(data: bytes, offset: int) -> tuple[int, int]:
    """Return the tag and end offset of the packet at ``offset``."""
    header = data[offset]
    length_byte = data[offset + 1]
    if not header & 0x40:
        body_start = offset + 1 + (1 << (header & 3))
        return (header >> 2) & 0x0F, body_start + int.from_bytes(
            data[offset + 1 : body_start]
        )
    if length_byte < 192:
        return header & 0x3F, offset + 2 + length_byte
    if length_byte < 224:
        return (
            header & 0x3F,
            offset + 3 + ((length_byte - 192) << 8) + data[offset + 2] + 192,
        )
    return header & 0x3F, offset + 6 + int.from_bytes(data[offset + 2 : offset + 6])


def _detect_openpgp_key(data: bytes) -> str | None:
    tags, offset = [], 0
    while offset + 3 <= len(data) and data[offset] & 0x80:
        tag, offset = _parse_openpgp_packet(data, offset)
        tags.append(tag)
    return (
        "openpgp_key"
        if offset == len(data) and len(tags) > 1 and tags[0] == _OPENPGP_SECRET_KEY_TAG
        else None
    )


def _detect_jwk(data: bytes) -> str | None:
    key = _parse_json_object(data) if data.startswith(b"{") else {}
    return "web_key" if "kty" in key and ("d" in key or "k" in key) else None


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of ``data`` is a private key, else None (as for public keys and certificates)."""
    return (
        _detect_der_key(data)
        or _detect_openssh_key(data)
        or _detect_openpgp_key(data)
        or _detect_jwk(data)
    )


def is_signed_jwt(parts: Sequence[str]) -> bool:
    """Check that the header, payload and signature decode and the signature length matches the header's algorithm."""
    header, payload, signature = map(from_base64, parts)
    valid_lengths = _SIGNATURE_LENGTHS.get(
        str(_parse_json_object(header).get("alg")), []
    )
    return bool(payload) and len(signature) in valid_lengths
