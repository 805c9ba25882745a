"""Seeded, partition-independent pseudo-random values from hashes of keys."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform01(*cols: Column) -> Column:
    """A value in (0, 1] fixed by the key columns: the top 53 bits of xxhash64."""
    h = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return (h.cast("double") + F.lit(1.0)) / F.lit(_TWO_53)


def standard_normal(*cols: Column) -> Column:
    """A N(0, 1) draw fixed by the key columns (Box-Muller over two hashes)."""
    u0 = uniform01(*cols, F.lit(0))
    u1 = uniform01(*cols, F.lit(1))
    return F.sqrt(F.lit(-2.0) * F.log(u0)) * F.cos(F.lit(2.0 * math.pi) * u1)


def hash_order(*cols: Column) -> Column:
    """A 64-bit shuffle key fixed by the key columns."""
    return F.xxhash64(*cols)
