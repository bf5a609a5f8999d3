"""A filter of fixed size that keeps all rows with wanted keys and few others."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Bits for each key, and at most.  Beyond that the filter lets more rows through.
BITS_PER_KEY = 32
MOST_BITS = 1 << 29
_BLOCK = 1 << 15  # the bits of a bitmap that Spark aggregates


def likely_in(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test for values of a hash column: true for all keys, false for most others.

    Use it before a join that would otherwise move every row to find a few.
    """
    bits = min(MOST_BITS, max(_BLOCK, 1 << (BITS_PER_KEY * keys.count() - 1).bit_length()))
    place = F.pmod(F.col(column), F.lit(bits))
    blocks = keys.groupBy(F.floor(place / _BLOCK).alias("block")).agg(F.bitmap_construct_agg(place % _BLOCK).alias("bits"))
    table = np.zeros((bits // _BLOCK, _BLOCK // 8), np.uint8)
    for block, found in blocks.collect():
        table[block] = np.frombuffer(found, np.uint8)
    table = table.reshape(-1)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        places = values.to_numpy(np.int64) & (bits - 1)
        return pd.Series(table[places >> 3] >> (places & 7) & 1 > 0)

    return test
