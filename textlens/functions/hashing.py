"""Seeded draws that depend on a row's key alone, not on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

N_BUCKETS = 10_000


def seeded_md5(key: Column, seed: int) -> Column:
    """The hex MD5 of `<seed>:<key>`, which any other tool can work out too."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def bucket(key: Column, seed: int) -> Column:
    """A number from 0 to 9,999, taken from the first eight digits of the key's digest."""
    return conv(substring(seeded_md5(key, seed), 1, 8), 16, 10).cast("long") % N_BUCKETS


def bucket_threshold(fraction: float) -> int:
    """The bucket below which `fraction` of all keys fall."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie from 0 to 1, not {fraction}")
    return round(fraction * N_BUCKETS)
