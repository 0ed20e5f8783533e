"""Bitmaps of fixed size that tell a scan which rows a later join can use.

A bitmap holds one bit for each value's remainder. It never misses a value that
was put in; others may pass as well and are dropped by the join. Its size does
not depend on the data, so it can go to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_CHUNK = 1 << 15  # bits of one of Spark's bitmaps


def bitmap(values: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """The bitmap of the bigint ``column``, for ``contains`` in Arrow functions."""
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    rows = values.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in rows:
        start = (row.chunk - 1) * _CHUNK // 8
        out[start:start + _CHUNK // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return values.sparkSession.sparkContext.broadcast(out)


def contains(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values may have been put in."""
    place = values.view(np.uint64) & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
