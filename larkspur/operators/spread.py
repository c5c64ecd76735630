"""What reaches what over steps that each work at one moment only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.common import materialize


def earliest_arrivals(sources: DataFrame, steps: DataFrame, job: str) -> DataFrame:
    """(node, reached_at): when each node is first reached from ``sources`` (node), which are not listed themselves.

    ``steps`` has src, dst and ``at``.  A step carries on what its source has
    at that moment, also what arrives at the same instant; sources have it from
    the beginning.  So a chain counts only if its steps follow in time, and a
    cycle brings nothing new.

    Every round takes one more step from the nodes whose time has just become
    earlier.  Their table has one row for each node, however many steps there
    are, and is written after each round; steps that come too late for their
    target are dropped in the join and never shuffled.
    """
    sources = sources.select("node").distinct()
    onward = steps.select("src", "dst", "at").distinct().join(sources, F.col("dst") == F.col("node"), "left_anti")
    onward = materialize(onward, f"{job}-steps")
    first = onward.join(sources, F.col("src") == F.col("node"), "left_semi").groupBy(F.col("dst").alias("node"))
    reached = materialize(first.agg(F.min("at").alias("reached_at")).withColumn("earlier", F.lit(True)), f"{job}-reached")
    while not reached.filter("earlier").isEmpty():
        latest = reached.filter("earlier").select(F.col("node").alias("src"), "reached_at")
        found = onward.join(latest, "src").filter("at >= reached_at").groupBy(F.col("dst").alias("node")).agg(F.min("at").alias("found"))
        known = reached.select("node", F.col("reached_at").alias("known"))
        merged = known.join(found, "node", "full")
        reached = materialize(
            merged.select(
                "node",
                F.least("known", "found").alias("reached_at"),
                F.coalesce(F.col("found") < F.col("known"), F.col("known").isNull()).alias("earlier"),
            ),
            f"{job}-reached",
        )
    return reached.select("node", "reached_at")
