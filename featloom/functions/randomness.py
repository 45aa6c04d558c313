"""Deterministic pseudo-random values derived from a seed and a row's key.

``rand()`` changes with the partitioning and with task retries. These values do not, so splits, samples
and augmentations are reproducible regardless of data layout or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random BIGINT per key. For a single BIGINT key it is a permutation, so ids never collide."""
    return xxhash64(lit(seed).cast("long"), *keys)


def seeded_uniform(low: float, high: float, seed: int, *keys: Column | str) -> Column:
    """Sample a value uniformly from ``[low, high)`` per key."""
    unit_uniform = shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
    return low + (high - low) * unit_uniform


def seeded_choice(num_choices: int, seed: int, *keys: Column | str) -> Column:
    """Sample an integer uniformly from ``0..num_choices - 1`` per key."""
    return pmod(seeded_hash(seed, *keys), lit(num_choices)).cast("int")
