"""Seeded, partition-independent pseudo-random numbers from row keys.

``rand()`` depends on how rows fall into partitions, so re-running a job after a lost executor
or on another cluster could pick different rows. A hash of (seed, salt, key) gives every row the
same draw wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """A 64-bit hash of the seed, a salt naming the purpose, and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from the seeded hash (53 bits of it)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11).cast("double") / F.lit(_TWO_POW_53)
