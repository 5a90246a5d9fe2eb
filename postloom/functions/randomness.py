"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed and a row key. Unlike ``rand()``, results are independent of row
order and file layout, and are stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int | str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def random_below(
    bound: Column | int, seed: int | str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return F.pmod(random_bits(seed, *key_cols), F.lit(bound))


def random_fraction(seed: int | str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, *key_cols), 11) / float(2**53)


def sample_distinct_below(
    bound: Column, count: int, seed: int, *key_cols: Column | str
) -> Column:
    """Sample ``count`` integers uniformly from ``[0, bound)`` without replacement.

    Returns the whole range if it has fewer than ``count`` values. ``bound`` must be positive.
    Uses Floyd's algorithm (Bentley and Floyd, 1987), which takes ``count`` steps regardless of
    how large the bound is.
    """

    def draw_next(acc: Column, upper: Column) -> Column:
        draw = random_below(upper + 1, seed, *key_cols, upper)
        return F.array_append(
            acc, F.when(F.array_contains(acc, draw), upper).otherwise(draw)
        )

    upper_bounds = F.sequence(F.greatest(bound - count, F.lit(0)), bound - 1)
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), draw_next)
