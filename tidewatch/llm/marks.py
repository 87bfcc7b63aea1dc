"""Sets of hashes as bits that every task can hold, whatever the size of the set.

A bit stands for all hashes with the same last MARK_BITS bits.  So a value without its bit
is surely not in the set, and rows that have it can be joined or counted exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

MARK_BITS = 26


def marked(hashes: DataFrame) -> np.ndarray:
    """The bits for the column ``hash``, in words of 64."""
    place = F.col("hash").bitwiseAND((1 << MARK_BITS) - 1)
    bits = hashes.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # never more than 2 ** (MARK_BITS - 6) rows
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def have_marks(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the set."""
    place = hashes.view(np.uint64) & np.uint64((1 << MARK_BITS) - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
