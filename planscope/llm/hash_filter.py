"""A filter of fixed size for 64-bit hashes: it passes all known ones and, as it fills up, ever more others.

Each value sets two bits. Workers use it to leave out rows before a join that finds the true matches, so
a fuller filter costs time but never changes a result.
"""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 25


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """The filter for the values of a long column; 4 MB, whatever the number of rows."""
    first = F.shiftrightunsigned(F.col(column), 64 - _BITS)
    second = F.shiftrightunsigned(F.col(column), 64 - 2 * _BITS).bitwiseAND((1 << _BITS) - 1)
    bits = rows.select(F.explode(F.array(first, second)).alias("bit"))
    filled = bits.groupBy(F.shiftright("bit", 3).cast("int").alias("at")).agg(F.bit_or(F.pow(F.lit(2.0), F.col("bit") % 8).cast("int")).alias("bits")).toArrow()
    known = np.zeros(1 << (_BITS - 3), dtype=np.uint8)
    known[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return known


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have both their bits set."""
    found = np.ones(len(hashes), bool)
    for skipped in (0, _BITS):
        bit = (hashes.view(np.uint64) << np.uint64(skipped)) >> np.uint64(64 - _BITS)
        found &= (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found
