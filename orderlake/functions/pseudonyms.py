"""Tokens that stand for an id and cannot be worked out without a secret."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes of a SHA-256 block


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the text ``value`` under ``secret``, as lower-case hex; null stays null.

    Equal ids have equal tokens as long as the secret is the same.
    """
    if not 0 < len(secret) <= BLOCK:
        raise ValueError(f"the secret has to have 1 to {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)
