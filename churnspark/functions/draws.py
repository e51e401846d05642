"""Deterministic pseudorandom values derived by hashing a row's ID.

Unlike ``rand``, they do not depend on partitioning and are stable across task retries.
Values generated with different salts are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(id_col: str, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit integer."""
    return F.xxhash64(F.lit(seed), F.lit(salt), id_col)


def random_index(id_col: str, seed: int, salt: str, size: int) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(random_bits(id_col, seed, salt), F.lit(size))


def random_fraction(id_col: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(id_col, seed, salt), 11) / float(2**53)
