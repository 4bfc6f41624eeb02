"""Deterministic pseudo-random values that are stable across partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_by_key(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a uniform value in [0, 1); different salts give independent values."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt} {seed}"), key_col), 11
    ) / float(1 << 53)
