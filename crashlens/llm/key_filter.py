"""A filter of fixed size that tells which 64-bit keys may be in a set.

Rescanning a corpus for a set of keys of unknown size would need either a
shuffle of every row or a broadcast that grows with the data. The filter has
the same size for any set: rows that it lets through by mistake are dropped by
the exact join that follows, and rows that it holds back are not in the set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24
#: A key sets two bits, found by its low bits and by those after them.
_PROBES = (0, 24)


class KeyFilter:
    """Bits of a fixed-size table, two per key."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: DataFrame, bits: int = FILTER_BITS) -> KeyFilter:
        """Build from a one-column DataFrame of longs; at most ``bits / 64`` rows reach the driver."""
        key = F.col(keys.columns[0])
        rows = (
            keys.where(key.isNotNull())
            .select(F.explode(F.array(*[F.shiftright(key, by).bitwiseAND(F.lit(bits - 1)) for by in _PROBES])).alias("slot"))
            .groupBy(F.expr("shiftright(slot, 6)").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits"))
            .toArrow()
        )
        table = np.zeros(bits // 64, np.uint64)
        table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(table)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may be in the set."""
        held = np.ones(len(keys), bool)
        for by in _PROBES:
            slot = (keys.view(np.uint64) >> np.uint64(by)) & np.uint64(len(self.table) * 64 - 1)
            held &= (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
        return held
