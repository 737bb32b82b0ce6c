"""Keys that stand for personal values without revealing them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column, secret: str, kind: str) -> Column:
    """HMAC-SHA256 of a text, in hexadecimal; NULL stays NULL.

    Phones and device addresses are few enough to try them all against a plain
    hash; without the secret, that finds nothing here.  ``kind`` keeps equal
    texts of different columns apart.  Query plans contain the derived key, so
    logs of the job are as private as the secret.
    """
    key = hashlib.sha256(f"{kind}\0{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
