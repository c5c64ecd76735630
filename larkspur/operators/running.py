"""Running values over ordered rows, with a hot key split over many tasks.

A window over one key sorts all rows of that key in one task.  Here the rows
are cut into slices by range partitioning on the key and the order, so a busy
key spans many slices.  Windows run inside (slice, key), and one small row for
each of these pairs carries the value on into the key's later slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.common import materialize

# monotonically_increasing_id() keeps the partition index above the row position.
_POSITION_BITS = 33


def _slices(df: DataFrame, key: str, order: list[str], job: str) -> DataFrame:
    """``df`` written in the order of ``key`` and ``order``, each row with the number of its slice."""
    ranged = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    return materialize(ranged.withColumn("_slice", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS)), f"{job}-slices")


def _carried(rows: DataFrame, key: str, order: list[str], within: Column, per_slice: Column, before: Column) -> DataFrame:
    """Adds ``_within``, the value inside the slice, and ``_before``, the one carried in from earlier slices."""
    upto = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_slice").agg(per_slice.alias("_all")).select(key, "_slice", before.over(earlier).alias("_before"))
    return rows.withColumn("_within", within.over(upto)).join(carried, [key, "_slice"])


def running_sum(df: DataFrame, key: str, order: list[str], value: str, name: str, job: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``key`` up to this one.

    Keys are not null, and ``order`` puts the rows of a key in one clear order.
    """
    rows = _carried(_slices(df, key, order, job), key, order, F.sum(value), F.sum(value), F.sum("_all"))
    return rows.withColumn(name, F.col("_within") + F.coalesce("_before", F.lit(0))).drop("_slice", "_within", "_before")


def latest_value(df: DataFrame, key: str, order: list[str], value: str, name: str, job: str) -> DataFrame:
    """``df`` with ``name``: the last ``value`` that is not null among the rows of the same ``key`` up to this one.

    Rows with a value are events, rows without one ask for the value that
    holds at their place; so this joins each row to the state at its own time.
    """
    rank = F.when(F.col(value).isNotNull(), F.struct(*order))
    rows = _carried(
        _slices(df, key, order, job), key, order,
        F.last(value, ignorenulls=True), F.max_by(value, rank), F.last("_all", ignorenulls=True),
    )
    return rows.withColumn(name, F.coalesce("_within", "_before")).drop("_slice", "_within", "_before")


def next_value(df: DataFrame, key: str, order: list[str], value: str, name: str, job: str) -> DataFrame:
    """``df`` with ``name``: the ``value`` of the next row of the same ``key``, NULL for its last row.

    ``value`` is not null.
    """
    rows = _slices(df, key, order, job)
    following = F.lead(value).over(Window.partitionBy("_slice", key).orderBy(*order))
    later = Window.partitionBy(key).orderBy("_slice")
    firsts = rows.groupBy(key, "_slice").agg(F.min_by(value, F.struct(*order)).alias("_first"))
    after = firsts.select(key, "_slice", F.lead("_first").over(later).alias("_after"))
    return rows.withColumn("_within", following).join(after, [key, "_slice"]).withColumn(name, F.coalesce("_within", "_after")).drop("_slice", "_within", "_after")
