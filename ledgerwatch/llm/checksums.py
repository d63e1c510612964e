"""Checksum and format validators that distinguish real credentials from false positives."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(symbol for symbol in _BASE62 if symbol not in "0OIl")

# Bech32 alphabet and generator coefficients, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that `prefix_body` ends in the six-digit Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def is_base58check(token: str) -> bool:
    """Validate a Base58Check (double SHA-256) checksum, assuming no leading zero byte."""
    number = _decode_base_n(token, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Validate the Bech32 checksum over a token's human-readable part (HRP) and data."""
    hrp, _, data = token.lower().rpartition("1")
    expanded_hrp = [ord(c) >> 5 for c in hrp] + [0] + [ord(c) & 31 for c in hrp]
    remainder = 1
    for value in (*expanded_hrp, *map(_BECH32.index, data)):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_jose_header(token: str) -> bool:
    """Check that the first segment of a JWT decodes to a JSON object with an `alg` key."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
