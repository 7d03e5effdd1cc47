"""Deterministic pseudo-random values derived by hashing the row key.

Unlike ``rand()``, a hash does not depend on row order or partitioning, so it is also stable when
Spark recomputes a lost task. Values generated with different salts are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer per key."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) per key."""
    return shiftrightunsigned(random_long(salt, seed, *key_cols), 11) / float(2**53)
