"""A filter of fixed size for the rows that a later join will look for.

Sets one bit for each wanted 64-bit value, by its low bits. Rows whose bit is
clear can't match and needn't be shuffled; the join removes the few that pass
by chance. The filter never takes more than 2 ** bits / 8 bytes, so it may be
gathered and shared however large the input is. Once most bits are set it
removes little, and the join does the work alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = 1 << 15  # bits of one row of bitmap_construct_agg


def bitmap_of(df: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """The filter for the values of a bigint column."""
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    parts = (
        df.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(_PART - 1)).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"] * _PART // 8 : (row["part"] + 1) * _PART // 8] = np.frombuffer(row["bitmap"], np.uint8)
    return out


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value isn't among those the filter was made of."""
    place = values.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
