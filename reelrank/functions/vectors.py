"""Fixed-length factor arithmetic unrolled over the rank k.

Unrolled element expressions stay inside whole-stage code generation, unlike
higher-order array functions, which are interpreted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(arr: Column, j: int) -> Column:
    """Element j (0-based) of a factor array, 0 when the array or the element is missing."""
    return F.coalesce(F.try_element_at(arr, F.lit(j + 1)), F.lit(0.0))


def dot(a: Column, b: Column, k: int) -> Column:
    return reduce(lambda x, y: x + y, [element(a, j) * element(b, j) for j in range(k)])


def squared_norm(a: Column, k: int) -> Column:
    return reduce(lambda x, y: x + y, [element(a, j) * element(a, j) for j in range(k)])


def zeros(k: int) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(k)])
