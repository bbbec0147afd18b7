"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS_PER_KEY = 100_000

_BUCKETS = 4096


def hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    max_rows: int = MAX_ROWS_PER_KEY,
    weight: str | None = None,
) -> Column | None:
    """Return a predicate for keys with well over ``max_rows`` rows, or ``None`` if there are none.

    Keys are counted in a fixed number of hash buckets, so this takes one pass and a minimal
    shuffle. The predicate also matches any key that shares a bucket with a hot key.
    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    bucket = F.pmod(F.xxhash64(*key), _BUCKETS)
    bucket_sizes = dict(rows.groupBy(bucket).agg(F.sum(weight or F.lit(1))).collect())
    threshold = sum(bucket_sizes.values()) / _BUCKETS + max_rows
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None
