"""Fernet tokens as Spark column expressions.

A Fernet key is 32 bytes written as url-safe base64: the first 16 bytes sign,
the last 16 encrypt. A token is url-safe base64 of

    0x80 | 8-byte big-endian seconds | 16-byte IV | AES-128-CBC(PKCS7) text | HMAC-SHA256

where the HMAC signs everything before it with the signing key. Spark's
``aes_encrypt(..., 'CBC', 'PKCS')`` already returns ``IV | ciphertext`` with a
fresh random IV per value, and HMAC-SHA256 is two ``sha2`` passes over the
padded key, so the whole codec runs inside the JVM on built-in expressions.

The expressions read the key material from columns (``ENC``, ``IPAD``,
``OPAD``) rather than literals, so no key byte is ever part of a plan.
"""

from __future__ import annotations

import base64
import binascii

from pyspark.sql import Column
from pyspark.sql import functions as F

ENC = "_fernet_enc"
IPAD = "_fernet_ipad"
OPAD = "_fernet_opad"
KEY_COLUMNS = (ENC, IPAD, OPAD)

VERSION = b"\x80"
BLOCK = 64
HMAC_BYTES = 32
HEADER_BYTES = 1 + 8


class InvalidKey(ValueError):
    """The key is missing or not 32 url-safe base64-encoded bytes."""


def parse_key(key: str | bytes | None) -> bytes:
    """Decode and check a Fernet key on the driver, before any job runs."""
    if key is None or (isinstance(key, (str, bytes)) and len(key) == 0):
        raise InvalidKey("missing key: pass 32 url-safe base64-encoded bytes")
    try:
        raw = base64.urlsafe_b64decode(key if isinstance(key, bytes) else key.encode("ascii"))
    except (binascii.Error, UnicodeEncodeError, ValueError) as exc:
        raise InvalidKey("the key is not url-safe base64 text") from exc
    if len(raw) != 32:
        raise InvalidKey(f"the key must decode to 32 bytes, not {len(raw)}")
    return raw


def key_material(raw: bytes) -> tuple[bytes, bytes, bytes]:
    """``(encryption key, signing key ^ ipad, signing key ^ opad)`` for HMAC-SHA256."""
    signing = raw[:16].ljust(BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in signing)
    opad = bytes(b ^ 0x5C for b in signing)
    return raw[16:], ipad, opad


def _hmac(message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(F.col(IPAD), message), 256))
    return F.unhex(F.sha2(F.concat(F.col(OPAD), inner), 256))


def encrypt_body(plain: Column) -> Column:
    """Unsigned token body ``0x80 | time | IV | ciphertext``; NULL stays NULL.

    The IV is random per value, so the body must be computed once and then
    signed with ``seal``; never inline this expression twice.
    """
    stamp = F.unhex(F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 16, "0"))
    cipher = F.aes_encrypt(F.encode(plain, "UTF-8"), F.col(ENC), F.lit("CBC"), F.lit("PKCS"))
    return F.concat(F.lit(VERSION), stamp, cipher)


def seal(body: Column) -> Column:
    """Sign a token body and encode it as single-line url-safe base64 text."""
    token = F.base64(F.concat(body, _hmac(body)))
    # base64 output is chunked with CRLF; tokens are url-safe and single-line.
    return F.translate(token, "+/\r\n", "-_")


def decrypt(token: Column) -> Column:
    """Plain text of a Fernet token column; a forged or damaged token fails the job."""
    raw = F.unbase64(F.translate(token, "-_", "+/"))
    size = F.length(raw)
    body = F.substring(raw, 1, size - HMAC_BYTES)
    mac = F.substring(raw, size - HMAC_BYTES + 1, HMAC_BYTES)
    valid = (
        (size >= HEADER_BYTES + 16 + 16 + HMAC_BYTES)
        & (F.substring(raw, 1, 1) == F.lit(VERSION))
        & (mac == _hmac(body))
    )
    cipher = F.substring(raw, HEADER_BYTES + 1, size - HEADER_BYTES - HMAC_BYTES)
    plain = F.decode(F.aes_decrypt(cipher, F.col(ENC), F.lit("CBC"), F.lit("PKCS")), "UTF-8")
    return (
        F.when(token.isNull(), F.lit(None).cast("string"))
        .when(F.coalesce(valid, F.lit(False)), plain)
        .otherwise(F.raise_error(F.lit("invalid token: wrong key or damaged value")).cast("string"))
    )
