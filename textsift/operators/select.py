"""Exact values at ranks of a column of any size, with bounded memory.

A number is read digit by digit, the highest first.  Each round counts the rows by their next digit, among
those that share the digits found so far, and so finds one more digit of each value sought.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a digit: a round brings at most 2 to this power counts for each value sought to the driver.
DIGIT_BITS = 13
_LOWEST = -(1 << 63)


def _bits(values: pd.Series) -> pd.Series:
    numbers = np.where(np.isnan(values), np.nan, values + 0.0)
    bits = numbers.view(np.int64)
    return pd.Series(np.where(bits < 0, bits ^ np.int64(2 ** 63 - 1), bits))


def ordered_bits(column: F.Column) -> F.Column:
    """Doubles as integers of the same order; -0 equals 0, and what is no number comes last."""
    known = F.pandas_udf(_bits, "long")(F.coalesce(column, F.lit(0.0)))
    return F.when(column.isNotNull(), known)


def from_ordered_bits(bits: int) -> float:
    """The double that ``ordered_bits`` made an integer of."""
    return struct.unpack("<d", struct.pack("<q", bits if bits >= 0 else bits ^ (2 ** 63 - 1)))[0]


def values_at_ranks(df: DataFrame, key: F.Column, ranks: list[int]) -> dict[int, int]:
    """The values at 0-based ranks among the sorted non-null values of a long column."""
    rows = df.select(key.cast("long").alias("key")).where(F.col("key").isNotNull())
    least, most = rows.agg(F.min("key"), F.max("key")).first()
    if least is None or not ranks:
        return {}
    # Values are read as unsigned numbers from here on; leading bits that all of them share are known.
    least, most = least - _LOWEST, most - _LOWEST
    left = (least ^ most).bit_length()
    found = {rank: (least >> left, rank) for rank in ranks}  # the bits known and the rank among rows that share them
    unsigned = F.col("key").bitwiseXOR(F.lit(_LOWEST))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    while left:
        step = min(DIGIT_BITS, left)
        left -= step
        known = F.shiftrightunsigned(F.shiftrightunsigned(unsigned, left), step) if left + step < 64 else F.lit(0).cast("long")
        digit = F.shiftrightunsigned(unsigned, left).bitwiseAND(F.lit((1 << step) - 1))
        counts: dict[int, list] = {}
        for row in (rows.select(known.alias("known"), digit.alias("digit"))
                    .where(F.col("known").isin([signed(k) for k in {k for k, _ in found.values()}]))
                    .groupBy("known", "digit").count().orderBy("digit").collect()):
            counts.setdefault(row["known"] % (1 << 64), []).append((row["digit"], row["count"]))
        for rank, (known_bits, at) in found.items():
            for value, n in counts[known_bits]:
                if at < n:
                    break
                at -= n
            found[rank] = known_bits << step | value, at
    return {rank: bits + _LOWEST for rank, (bits, _) in found.items()}
