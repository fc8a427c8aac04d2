"""Deterministic pseudorandom numbers derived from a row's key.

`rand(seed)` depends on a row's partition and position, so it changes when the input is repartitioned
or a failed task is retried. A hash of the key is stable in both cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName

DOUBLE_BITS = 53


def random_bits(seed: int, *keys: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(seed), *keys)


def random_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, *keys), 64 - DOUBLE_BITS) / float(
        2**DOUBLE_BITS
    )
