"""Connected components of a graph held as DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  Each round is a couple
of aggregations and joins on the edge list; the edge list is written after
every round so lineage stays short and a lost executor only repeats one
round, and convergence (a star forest) is one aggregation per round.
Nodes are compared by their natural order (text order for names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.common import materialize

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.least("m", "u").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).filter(F.col("u") != F.col("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("m"))
    leaves = directed.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centres = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return leaves.unionByName(centres).filter(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one outgoing edge and no target has one.

    Edges point from a larger node to a smaller one, so such a graph is a set
    of stars, each centred on the smallest node of its component: the
    converged state.  One aggregation over the edge list decides it.
    """
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    per_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
    return per_node.filter((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, job: str) -> DataFrame:
    """(node, component) with component the smallest node of each connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Isolated
    nodes are their own component.
    """
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = materialize(oriented.filter(F.col("src") != F.col("dst")).distinct(), f"{job}-edges")
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            break
        current = materialize(_small_star(_large_star(current)), f"{job}-edges")
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    both = current.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("src").alias("other"))
    )
    low = both.groupBy("node").agg(F.min("other").alias("m"))
    return nodes.join(low, "node", "left").select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("component"))
