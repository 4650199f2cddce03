"""Hash functions for deterministic sampling and keyed pseudonymisation."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hash_to_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a deterministic uniform value in [0, 1).

    Unlike ``F.rand``, the result is stable across repartitioning and task retries. Different salts
    produce independent values.
    """
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def hmac_sha256(message: ColumnOrName, secret: str) -> Column:
    """Return the HMAC-SHA256 of a string as 64 hex digits, or null for null input."""
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")

    def hash_with_padded_key(pad: int, payload: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), payload), 256)

    inner_digest = hash_with_padded_key(_INNER_PAD, as_column(message).cast("binary"))
    return hash_with_padded_key(_OUTER_PAD, F.unhex(inner_digest))
