"""Fixed-size tables of bit masks, built by Spark and looked up with NumPy inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mask_table(rows: DataFrame, slots: int) -> np.ndarray:
    """OR together the ``mask`` values of each ``slot`` below ``slots``.

    At most ``slots`` rows reach the driver, however many go in.
    """
    merged = rows.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(slots, dtype=np.int64)
    table[merged.column("slot").to_numpy()] = merged.column("mask").to_numpy()
    return table
