"""The filter of likely ids stays small where it is put together."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from larkspur.llm.id_filter import BITS, set_bits


def test_bits_are_fetched_in_little_memory(spark):
    slots = spark.range(400_000).select((F.col("id") * 160 + 3).alias("slot"))
    tracemalloc.start()
    words = set_bits(slots)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.zeros(BITS // 64, dtype=np.uint64)
    at = np.arange(400_000, dtype=np.uint64) * np.uint64(160) + np.uint64(3)
    np.bitwise_or.at(expected, (at // np.uint64(64)).astype(np.int64), np.uint64(1) << (at % np.uint64(64)))
    assert (words.view(np.uint64) == expected).all()
    assert peak < 40_000_000
