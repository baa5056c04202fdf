"""Deterministic pseudorandom values derived from a key and a seed.

Unlike ``rand()``, they are stable across file layouts, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def percent_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash a key to a bucket from 0 to 99, preserving nulls. MD5 lets other tools reproduce it."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def seeded_hash(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent values.

    The hash is injective on ``bigint`` keys, so distinct keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform_draw(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, salt, seed), 11) / float(2**53)
