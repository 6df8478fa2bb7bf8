"""Tells apart, without moving them, the rows whose key is certainly not among given ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits per expected key, and the most that a filter has: 64 MB in each task. Beyond, it lets more rows through.
BITS_PER_KEY, MOST_BITS = 32, 1 << 29


def key_filter(keys: DataFrame, expected: int) -> Callable[[F.Column], F.Column]:
    """A condition on a hashed bigint: false only where it is not in ``keys``, a frame of one such column ``a``.

    It is true for a few other values as well, so an exact comparison has to follow.
    """
    size = min(MOST_BITS, max(1 << 15, 1 << (BITS_PER_KEY * expected).bit_length()))
    place = F.col("a").bitwiseAND(size - 1) + 1
    maps = keys.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
    )
    table = np.zeros(size // 8, np.uint8)
    for row in maps.collect():
        begin = (row.n - 1) * len(row.bits)
        table[begin : begin + len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    @F.arrow_udf("boolean")
    def listed(values: pa.Array) -> pa.Array:
        at = values.to_numpy(zero_copy_only=False) & (size - 1)
        return pa.array((table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return listed
