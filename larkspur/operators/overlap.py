"""The area that two sets of polygons have in common.

Both sets are cut into horizontal slabs at every corner and crossing.  No edge
begins, ends or crosses inside a slab, so the covered width at half height
times the height is the exact area.  Widths are first measured with floating
point.  Where that can't tell a thin strip from a shared border, the same
steps run again with fractions, which do not round.

Coordinates are whole numbers, such as billionths of a degree.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 1_000_000_000
# Pairs with more edges are cut into horizontal slices, which separate tasks can measure.
SLICE_EDGES = 500
# A part of the box below this share could as well be a rounding error.
_SURE = 1e-4


def _overlap_measure() -> Callable:
    """The measuring function of one slice, built here so that it ships to workers by value."""

    sure = _SURE

    def areas(edges: list, low, high) -> tuple:
        """(area of the first set, area in common) between two heights; edges are (side, ring, x1, y1, x2, y2) with y1 < y2."""
        heights = {low, high} | {y for edge in edges for y in (edge[3], edge[5]) if low < y < high}
        slopes = [(e[4] - e[2]) / (e[5] - e[3]) for e in edges]
        for k, (_, _, x1, y1, _, y2) in enumerate(edges):
            for m in range(k):
                _, _, u1, v1, _, v2 = edges[m]
                bottom, top = max(y1, v1, low), min(y2, v2, high)
                if bottom < top:
                    before = x1 + (bottom - y1) * slopes[k] - u1 - (bottom - v1) * slopes[m]
                    after = x1 + (top - y1) * slopes[k] - u1 - (top - v1) * slopes[m]
                    if before * after < 0:
                        heights.add(bottom + (top - bottom) * before / (before - after))
        own = common = low - low
        for bottom, top in pairwise(sorted(heights)):
            middle = (bottom + top) / 2
            crossed = sorted(
                (x1 + (middle - y1) * slopes[k], side, ring) for k, (side, ring, x1, y1, _, y2) in enumerate(edges) if y1 <= middle < y2
            )
            inside: list[set] = [set(), set()]
            for (x, side, ring), (following, _, _) in pairwise(crossed):
                inside[side] ^= {ring}
                if inside[0]:
                    own += (following - x) * (top - bottom)
                    if inside[1]:
                        common += (following - x) * (top - bottom)
        return own, common

    def turn(ax, ay, bx, by, px, py):
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    def covers(edges: list, px, py) -> bool:
        """Whether a ring of ``edges`` covers a point: on its line, or left of it an odd number of times."""
        odd = set()
        for _, ring, x1, y1, x2, y2 in edges:
            side = turn(x1, y1, x2, y2, px, py)
            if side == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and (side < 0) == (y2 > y1):
                odd ^= {ring}
        return bool(odd)

    def covers_line(edges: list, line: list, low: int, high: int) -> bool:
        """Whether the rings of ``edges`` cover the part of a line between two heights."""
        _, _, x1, y1, x2, y2 = line
        cuts = {Fraction(0), Fraction(1)}
        for _, _, u1, v1, u2, v2 in edges:
            start, end = turn(u1, v1, u2, v2, x1, y1), turn(u1, v1, u2, v2, x2, y2)
            if start != end:
                cuts.add(Fraction(start, start - end))
            elif start == 0:
                length = (x2 - x1) ** 2 + (y2 - y1) ** 2
                cuts |= {Fraction((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), length) for x, y in ((u1, v1), (u2, v2)) if length}
        if y1 != y2:
            cuts |= {Fraction(y - y1, y2 - y1) for y in (low, high)}
        for before, after in pairwise(sorted(cut for cut in cuts if 0 <= cut <= 1)):
            at = (before + after) / 2
            x, y = x1 + at * (x2 - x1), y1 + at * (y2 - y1)
            if low <= y <= high and not covers(edges, x, y):
                return False
        return True

    def measure(edges: list, low: int, high: int) -> dict:
        first, second = [e for e in edges if e[0] == 0], [e for e in edges if e[0] == 1]
        left, right = min(min(e[2], e[4]) for e in first), max(max(e[2], e[4]) for e in first)
        crossed = any(max(e[2], e[4]) >= left and min(e[2], e[4]) <= right and max(e[3], e[5]) >= low and min(e[3], e[5]) <= high for e in second)
        # Where no border of the second set comes near, it covers all or nothing of the slice.
        covered = not crossed and covers(second, left, low)

        def upright(number: Callable) -> list:
            kept = [e for e in (first + second if crossed else first) if e[3] != e[5]]
            ordered = [e if e[3] < e[5] else [*e[:2], *e[4:], *e[2:4]] for e in kept]
            return [(*e[:2], number(e[2] - left), number(e[3] - low), number(e[4] - left), number(e[5] - low)) for e in ordered]

        own, common = areas(upright(float), 0.0, float(high - low))
        unsure = sure * (right - left) * (high - low)
        if own <= unsure or crossed and not unsure < common < own - unsure:
            own, common = areas(upright(Fraction), Fraction(0), Fraction(high - low))
        if crossed:
            leaves = own > common or not all(covers_line(second, line, low, high) for line in first)
        else:
            common, leaves = own if covered else 0.0, not covered
        return {"own": float(own), "common": float(common), "shares": common > 0, "leaves": leaves}

    return measure


def _whole(value: str) -> Column:
    return (F.col(value) * F.lit(UNITS)).cast("long")


def overlap_shares(pairs: DataFrame, first: tuple[DataFrame, DataFrame], second: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(first, second, relation, overlap_share) for ``pairs`` (first, second) of names that have a common point.

    Polygons are (summaries, edges) as ``polygons_from_points`` makes them; all
    valid rings of one name belong together, and what several of them cover
    counts once.  ``relation`` is ``inside`` if the second covers all of the
    first, ``touches`` if they have no area in common, else ``crosses``.
    ``overlap_share`` is the common area over that of the first, NULL if that is zero.
    """
    measure = _overlap_measure()

    @F.arrow_udf("struct<own: double, common: double, shares: boolean, leaves: boolean>")
    def measured(edges: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        rows = [measure(*row) for row in zip(edges.to_pylist(), low.to_pylist(), high.to_pylist())]
        return pa.array(rows, pa.struct([("own", pa.float64()), ("common", pa.float64()), ("shares", pa.bool_()), ("leaves", pa.bool_())]))

    def edges_of(polygons: tuple[DataFrame, DataFrame], side: int, name: str) -> DataFrame:
        summaries, edges = polygons
        valid = edges.join(summaries.filter("valid").select("pid"), "pid", "left_semi")
        ends = [_whole(end) for end in ("x1", "y1", "x2", "y2")]
        row = F.array(F.lit(side).cast("long"), F.col("pid.part"), *ends)
        return valid.select(
            F.col("pid.name").alias(name), row.alias("edge"),
            F.least(ends[0], ends[2]).alias("x0"), F.greatest(ends[0], ends[2]).alias("x9"),
            F.least(ends[1], ends[3]).alias("y0"), F.greatest(ends[1], ends[3]).alias("y9"),
        )

    own, other = edges_of(first, 0, "first"), edges_of(second, 1, "second")
    boxes = own.groupBy("first").agg(F.min("y0").alias("low"), F.max("y9").alias("high"), F.max("x9").alias("right"))
    boxed = pairs.join(boxes, "first")
    # What lies right of the first set decides nothing: points are judged by what is left of them.
    near = boxed.join(other, "second").filter("y0 <= high and y9 >= low and x0 <= right").select("first", "second", "low", "high", "edge", "y0", "y9")
    together = boxed.join(own, "first").select(*near.columns).unionByName(near)
    counts = together.groupBy("first", "second").agg(F.ceil(F.count(F.lit(1)) / SLICE_EDGES).alias("slices"))
    span = F.greatest(F.col("high") - F.col("low"), F.lit(1))

    def slice_at(height: str) -> Column:
        return F.least(F.greatest(F.floor((F.col(height) - F.col("low")) * F.col("slices") / span), F.lit(0)), F.col("slices") - 1)

    def height_of(number: Column) -> Column:
        return F.col("low") + F.floor(number * (F.col("high") - F.col("low")) / F.col("slices"))

    # An edge that ends where a slice begins belongs to both neighbours, so every slice has all edges that it needs.
    placed = together.join(counts, ["first", "second"]).withColumn(
        "slice", F.explode(F.sequence(F.greatest(slice_at("y0") - 1, F.lit(0)), F.least(slice_at("y9") + 1, F.col("slices") - 1)))
    )
    grouped = placed.groupBy("first", "second", "slice", height_of(F.col("slice")).alias("bottom"), height_of(F.col("slice") + 1).alias("top"))
    results = grouped.agg(F.collect_list("edge").alias("edges")).select("first", "second", measured("edges", "bottom", "top").alias("m"))
    total = results.groupBy("first", "second").agg(
        F.sum("m.own").alias("own"), F.sum("m.common").alias("common"), F.bool_or("m.shares").alias("shares"), F.bool_or("m.leaves").alias("leaves")
    )
    relation = F.when(~F.col("leaves"), "inside").when(~F.col("shares"), "touches").otherwise("crosses")
    return total.select("first", "second", relation.alias("relation"), F.when(F.col("own") > 0, F.col("common") / F.col("own")).alias("overlap_share"))
