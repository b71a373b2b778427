"""A bitmap of repeated keys, which lets tasks drop most keys that occur once before a shuffle.

Its size is fixed: 16 MB on every executor, whatever the corpus. With very many repeated keys it
lets more keys through that do not repeat, which later steps then sort out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import stored

#: Bits of the map, a power of two.
SIZE = 1 << 27


def bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of the 64-bit keys in ``keys(key)``."""
    word = F.shiftright(F.col("key").bitwiseAND(F.lit(SIZE - 1)), 6)
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(SIZE // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def repeated(keys: DataFrame) -> tuple[np.ndarray, int]:
    """The bitmap of 64-bit keys that ``keys(key)`` holds more than once, and the rows they have."""
    again = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated-keys")
    return bitmap(again), again.agg(F.sum("n")).first()[0] or 0


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` may be repeated."""
    slot = keys & np.uint64(SIZE - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
