"""Row hashes, deterministic ids and HMAC signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike

# Block size of SHA-256, and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def row_hash(columns: Sequence[str]) -> Column:
    """Return a deterministic 128-bit hash of the columns as 32 hex digits.

    Null positions are hashed too: ``xxhash64`` skips nulls, so ``('a', null)`` and ``(null, 'a')``
    would otherwise collide.
    """
    row = F.struct(*columns, *[F.isnull(column) for column in columns])
    return F.concat(
        *[F.lpad(F.hex(F.xxhash64(F.lit(seed), row)), 16, "0") for seed in (1, 2)]
    )


def uuid_from(name: Column) -> Column:
    """Derive a deterministic UUID-formatted id from ``name``, so retries produce the same id."""
    uuid_groups_pattern = r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    return F.regexp_replace(F.sha2(name, 256), uuid_groups_pattern, "$1-$2-$3-$4-$5")


def hmac_key_blocks(secret: str) -> list[bytes]:
    """Derive the inner and outer HMAC-SHA256 key blocks from a secret."""
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")
    return [
        bytes(byte ^ pad for byte in padded_key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]


def hmac_sha256(spark: SparkSession, secret: str, message: ColumnLike) -> Column:
    """Compute the lowercase hex HMAC-SHA256 of a binary column using built-in functions.

    The key is passed as a scalar subquery because a literal would leak into query plans and
    event logs.
    """
    inner_key, outer_key = (
        spark.createDataFrame(pa.table({"key": [key_block]})).scalar()
        for key_block in hmac_key_blocks(secret)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
