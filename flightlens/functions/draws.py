"""Deterministic pseudorandom numbers derived by hashing a row's key.

Unlike ``rand``, they don't depend on row order or partitioning, so reruns and task retries produce
the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName


def seeded_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash a key to a uniformly distributed 64-bit integer. Distinct 64-bit ids never collide."""
    return F.xxhash64(F.lit(seed), *key_cols)


def seeded_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash a key to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(2**53)
