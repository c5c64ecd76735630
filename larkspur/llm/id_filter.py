"""Leaving out most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has this many bits, 8 MB, however many ids there are.  Beyond some
# ten million ids it lets more and more other rows pass, which the join then drops.
BITS = 1 << 26


def set_bits(slots: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits, 64 to a number, with those in the one column of ``slots`` (0 to ``BITS`` - 1) set."""
    slot = F.col(slots.columns[0]).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    # Arrow columns keep a full table at 16 MB here; a million rows would take hundreds.
    rows = slots.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(BITS // 64, dtype=np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def keep_likely(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` with all rows whose ``column`` is in the one column of ``ids``, and few others; nulls go.

    It is for large rows of which a join keeps few: the join decides, and this
    filter spares the shuffle of the rest.
    """

    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BITS))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (slot(value) % 64).cast("int"))

    words = set_bits(ids.select(slot(F.col(ids.columns[0])).alias("slot")))
    # One row of fixed size that every task gets.
    table = df.sparkSession.createDataFrame(pa.table({"_filter": pa.array([words]), "_key": pa.array([1], pa.int32())}))
    value = F.col(column)
    held = F.get("_filter", F.shiftright(slot(value), 6).cast("int")).bitwiseAND(bit(value)) != 0
    return df.withColumn("_key", F.lit(1)).join(F.broadcast(table), "_key").filter(value.isNotNull() & held).select(*df.columns)
