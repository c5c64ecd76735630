"""Comparing the members of groups of any size, and uniting what is linked.

Near-duplicate operators find groups whose members may be alike and then
compare them exactly.  A group can hold a large share of all rows, so no
group is handed to one task: it is cut into blocks of bounded size, and each
pair of its blocks is a cell that some task compares.  Small groups share a
task.  What comes back are links that keep the members of a cell connected,
never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = "src long, dst long"
# One call of the comparing function gets cells of about this many blocks.
_BLOCKS_PER_CALL = 8

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_in_cells(
    rows: DataFrame,
    group: str,
    member: str,
    size: str,
    block_size: int,
    compare: Callable[[pd.DataFrame, Pairs], pd.DataFrame],
    schema: str = EDGES,
) -> DataFrame:
    """Run ``compare`` on all pairs of members of each group, cell by cell.

    ``rows`` has one row for each ``member`` (a long) of each ``group`` (a
    long); ``size`` names a column with the row's size in the unit of
    ``block_size``.  ``compare`` gets the rows of some cells and, as index
    arrays, the pairs of rows to compare; every pair of members of a group is
    in exactly one call.  ``rows`` is read twice, so it should be cheap to
    read, such as a written table.
    """
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_members"), F.sum(size).alias("_size")).filter("_members > 1").drop("_members")
    return compare_sized_groups(rows.join(totals, group), group, member, totals, "_size", block_size, compare, schema)


def compare_sized_groups(
    rows: DataFrame,
    group: str,
    member: str,
    totals: DataFrame,
    total: str,
    block_size: int,
    compare: Callable[[pd.DataFrame, Pairs], pd.DataFrame],
    schema: str = EDGES,
) -> DataFrame:
    """``compare_in_cells`` for groups whose sizes are known.

    ``total`` names a column of ``rows`` with the size of the row's whole
    group.  ``totals`` has the same column, in one row for each group.
    """
    blocks = F.greatest(F.ceil(F.col(total) / block_size), F.lit(1))
    work = totals.agg(F.sum(F.col(total) * blocks)).first()[0] or 0
    calls = 1 + int(work) // (_BLOCKS_PER_CALL * block_size)
    dealt = (
        rows.withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("_cell", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other")))
        .withColumn("_within", F.col("_block") == F.col("_other"))
        .withColumn("_call", F.pmod("_cell", F.lit(calls)))
        .drop(total, "_blocks", "_other")
    )

    def compare_call(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_cell", group, member], ignore_index=True)
        return compare(frame, _pairs_in_cells(frame, group))

    return dealt.groupBy("_call").applyInPandas(compare_call, schema)


def _pairs_in_cells(frame: pd.DataFrame, group: str) -> Pairs:
    """Index pairs (i < j) to compare: rows of one cell, of two blocks unless the cell is one block."""
    cell, groups = frame["_cell"].to_numpy(), frame[group].to_numpy()
    block, within = frame["_block"].to_numpy(), frame["_within"].to_numpy()
    i, gap = np.arange(len(frame)), 1
    while True:
        i = i[i < len(frame) - gap]
        i = i[(cell[i] == cell[i + gap]) & (groups[i] == groups[i + gap])]
        if not len(i):
            return
        wanted = i[within[i] | (block[i] != block[i + gap])]
        if len(wanted):
            yield wanted, wanted + gap
        gap += 1


def roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` items reaches over the links (i, j)."""
    low = np.arange(count)
    while len(i):
        least = np.minimum(low[i], low[j])
        np.minimum.at(low, low[i], least)
        np.minimum.at(low, low[j], least)
        low = low[low]
        apart = low[i] != low[j]
        i, j = i[apart], j[apart]
    while (low != low[low]).any():
        low = low[low]
    return low


def root_edges(members: np.ndarray, low: np.ndarray) -> pd.DataFrame:
    """One link from each member of a call to the root that ``low`` gives it, if that is another member."""
    linked = np.flatnonzero(members != members[low])
    return pd.DataFrame({"src": members[linked], "dst": members[low[linked]]})


class Union:
    """Connected items, united one link at a time; for links that are costly to test."""

    def __init__(self, count: int):
        self.low = list(range(count))

    def find(self, item: int) -> int:
        while self.low[item] != item:
            self.low[item] = item = self.low[self.low[item]]
        return item

    def unite(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.low[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.find(item) for item in range(len(self.low))], dtype=np.int64)
