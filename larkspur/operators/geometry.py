"""Polygons from boundary points and an exact planar intersection join.

Geometry is planar with longitude as x and latitude as y.  Two polygons
intersect when they share at least one point: crossing edges, touching and
containment all count.

The join never compares every pair of polygons or every pair of edges:

1. Candidate polygon pairs come from an equi-join on grid cells covering each
   polygon's bounding box; a pair whose boxes overlap is kept only in the cell
   holding the lower-left corner of the overlap, so it appears once without a
   further shuffle.
2. Boundary contact comes from the same trick one level down: edges are
   exploded into the cells their boxes cover, equi-joined on the cell, and
   tested exactly.
3. A candidate pair without boundary contact intersects only when one polygon
   lies inside the other; one vertex of each is tested by ray casting against
   the other polygon's edges, joined on horizontal bands so a test only meets
   the edges at its own height.

Coordinates enter the exact tests as ``decimal(12,9)``: every orientation
product is computed without rounding, so touching and collinear cases are
decided exactly.  Grid cells use the double values, which only decide where
work happens, never the answer.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isfinite

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.common import global_row_number, materialize
from larkspur.operators.components import connected_components

EXACT = "decimal(12,9)"
# Grid cell sizes, in degrees, for polygon boxes, for edges and for ray-casting bands.
POLYGON_CELL = 0.5
EDGE_CELL = 0.1
BAND = 0.1
# So many edges at a time are compared with the other edges of a cell.
_EDGES_AT_ONCE = 64


# ---------------------------------------------------------------- rings and polygons

def point_sequences(points: DataFrame, name: str) -> DataFrame:
    """(name, part, points, n_points): each part's points in sequence order, as stored."""
    grouped = points.groupBy(name, "part").agg(
        F.array_sort(F.collect_list(F.struct("sequence_num", "longitude", "latitude"))).alias("_pts")
    )
    pts = F.transform("_pts", lambda p: F.struct(p["longitude"].alias("lon"), p["latitude"].alias("lat")))
    return grouped.select(name, "part", pts.alias("points")).withColumn("n_points", F.size("points"))


def close_rings(sequences: DataFrame) -> DataFrame:
    """Adds ring (closed), was_open, valid (at least 3 distinct points) and the bounding box."""
    first = F.col("points")[0]
    last = F.element_at("points", -1)
    was_open = (first.lon != last.lon) | (first.lat != last.lat)
    ring = F.when(was_open, F.concat("points", F.array(first))).otherwise(F.col("points"))
    out = sequences.withColumn("was_open", was_open).withColumn("ring", ring).withColumn(
        "valid", F.size(F.array_distinct("points")) >= 3
    )
    lons = F.transform("ring", lambda p: p["lon"])
    lats = F.transform("ring", lambda p: p["lat"])
    return out.select(
        "*",
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def _coordinate_text(value: Column) -> Column:
    """A coordinate as plain decimal text (no exponent, no trailing zeros)."""
    text = value.cast(EXACT).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def points_wkt(points: Column, kind: str = "LINESTRING") -> Column:
    """WKT text of a point list: ``LINESTRING(lon lat, ...)`` or ``POLYGON((lon lat, ...))``."""
    body = F.array_join(
        F.transform(points, lambda p: F.concat(_coordinate_text(p["lon"]), F.lit(" "), _coordinate_text(p["lat"]))),
        ", ",
    )
    if kind == "POLYGON":
        return F.concat(F.lit("POLYGON(("), body, F.lit("))"))
    return F.concat(F.lit(f"{kind}("), body, F.lit(")"))


def plain_number(value: Column) -> Column:
    """The shortest decimal text, without an exponent, that reads back as the same double; NULL unless it is finite."""

    # Adding zero turns minus zero into zero.
    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None or not isfinite(v) else np.format_float_positional(v + 0.0, trim="-") for v in values.to_pylist()], pa.string()
        )

    return text(value)


def lines_wkt(points: DataFrame, name: str) -> DataFrame:
    """(name, part, wkt): each part's points in sequence order as a LINESTRING, exactly as stored.

    ``wkt`` is NULL for a part with fewer than two points or with a coordinate
    that is not a finite number.
    """
    texts = points.select(name, "part", "sequence_num", F.concat(plain_number(F.col("longitude")), F.lit(" "), plain_number(F.col("latitude"))).alias("point"))
    parts = texts.groupBy(name, "part").agg(
        F.array_sort(F.collect_list(F.struct("sequence_num", "point"))).alias("points"), F.bool_and(F.col("point").isNotNull()).alias("finite")
    )
    line = F.concat(F.lit("LINESTRING("), F.array_join(F.col("points.point"), ","), F.lit(")"))
    return parts.select(name, "part", F.when(F.col("finite") & (F.size("points") > 1), line).alias("wkt"))


def ring_checks(points: DataFrame, name: str) -> DataFrame:
    """(name, part, n_points, is_closed, distinct_points, gap_free) from aggregates only.

    No point list is gathered: first and last points come from ``min_by`` /
    ``max_by`` on the sequence number, which combine map-side.
    """
    pt = F.struct("longitude", "latitude")
    g = points.groupBy(name, "part").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by(pt, "sequence_num").alias("_first"),
        F.max_by(pt, "sequence_num").alias("_last"),
        F.count_distinct("longitude", "latitude").alias("distinct_points"),
        F.min("sequence_num").alias("_lo"),
        F.max("sequence_num").alias("_hi"),
        F.count_distinct("sequence_num").alias("_seqs"),
    )
    return g.select(
        name,
        "part",
        "n_points",
        (F.col("_first") == F.col("_last")).alias("is_closed"),
        "distinct_points",
        ((F.col("_lo") == 1) & (F.col("_hi") == F.col("n_points")) & (F.col("_seqs") == F.col("n_points"))).alias(
            "gap_free"
        ),
    )


# ---------------------------------------------------------------- exact predicates

def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Sign (-1, 0, 1) of the cross product (b - a) x (c - a), computed exactly."""
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.when(v > 0, 1).when(v < 0, -1).otherwise(0)


def _within(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    return (
        (F.least(ax, bx) <= px) & (px <= F.greatest(ax, bx)) & (F.least(ay, by) <= py) & (py <= F.greatest(ay, by))
    )


def segments_intersect(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """True when closed segments p1-p2 and q1-q2 share a point (touching counts)."""
    d1 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    proper = (d1 * d2 < 0) & (d3 * d4 < 0)
    touch = (
        ((d1 == 0) & _within(q1x, q1y, q2x, q2y, p1x, p1y))
        | ((d2 == 0) & _within(q1x, q1y, q2x, q2y, p2x, p2y))
        | ((d3 == 0) & _within(p1x, p1y, p2x, p2y, q1x, q1y))
        | ((d4 == 0) & _within(p1x, p1y, p2x, p2y, q2x, q2y))
    )
    return proper | touch


def ray_crosses(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """True when the ray from (px, py) towards +x crosses the edge (half-open in y)."""
    straddles = (y1 > py) != (y2 > py)
    left = (px - x1) * (y2 - y1)
    right = (py - y1) * (x2 - x1)
    return straddles & F.when(y2 > y1, left < right).otherwise(left > right)


# ---------------------------------------------------------------- grid helpers

def _cells(min_x: Column, min_y: Column, max_x: Column, max_y: Column, size: float) -> list[Column]:
    cx = F.explode(F.sequence(F.floor(min_x / size), F.floor(max_x / size))).alias("cx")
    cy = F.sequence(F.floor(min_y / size), F.floor(max_y / size)).alias("_cys")
    return [cx, cy]


def _with_cells(df: DataFrame, min_x: str, min_y: str, max_x: str, max_y: str, size: float) -> DataFrame:
    cx, cys = _cells(F.col(min_x), F.col(min_y), F.col(max_x), F.col(max_y), size)
    return df.select("*", cx, cys).select("*", F.explode("_cys").alias("cy")).drop("_cys")


def polygon_summaries(points: DataFrame, name: str) -> DataFrame:
    """Per ring: pid = (name, part), bounding box, first vertex ``v``, last vertex and validity.

    All map-side-combined aggregates over the points; no ring is gathered.  A
    ring is valid with at least 3 distinct points.
    """
    pid = F.struct(F.col(name).alias("name"), F.col("part").alias("part")).alias("pid")
    vertex = F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    return (
        points.select(pid, "sequence_num", "longitude", "latitude")
        .groupBy("pid")
        .agg(
            F.min_by(vertex, "sequence_num").alias("v"),
            F.max_by(vertex, "sequence_num").alias("last_v"),
            (F.count_distinct("longitude", "latitude") >= 3).alias("valid"),
            F.min("longitude").alias("min_lon"),
            F.min("latitude").alias("min_lat"),
            F.max("longitude").alias("max_lon"),
            F.max("latitude").alias("max_lat"),
        )
    )


def polygon_edges(points: DataFrame, name: str, summaries: DataFrame, job: str) -> DataFrame:
    """Every edge of every closed ring: pid, exact ends (x1, y1, x2, y2) and the edge box.

    Consecutive points are paired by numbering all points in (name, part,
    sequence_num) order -- range partitioning splits even a huge ring across
    tasks -- and joining each point to the one numbered after it.  The closing
    edge (last point back to the first) comes from ``summaries`` where a ring
    is open.
    """
    pid = F.struct(F.col(name).alias("name"), F.col("part").alias("part")).alias("pid")
    pts = points.select(pid, "sequence_num", "longitude", "latitude")
    numbered = global_row_number(
        pts, [F.col("pid.name"), F.col("pid.part"), F.col("sequence_num")], "_g", f"{job}-points"
    )
    following = numbered.select(
        (F.col("_g") - 1).alias("_g"), F.col("pid").alias("_next_pid"),
        F.col("longitude").alias("_x2"), F.col("latitude").alias("_y2"),
    )
    inner = numbered.join(following, "_g").filter(F.col("pid") == F.col("_next_pid")).select(
        "pid", F.col("longitude").alias("_x1"), F.col("latitude").alias("_y1"), "_x2", "_y2"
    )
    closing = summaries.filter(F.col("v") != F.col("last_v")).select(
        "pid", F.col("last_v.lon").alias("_x1"), F.col("last_v.lat").alias("_y1"),
        F.col("v.lon").alias("_x2"), F.col("v.lat").alias("_y2"),
    )
    return inner.unionByName(closing).select(
        "pid",
        F.col("_x1").cast(EXACT).alias("x1"),
        F.col("_y1").cast(EXACT).alias("y1"),
        F.col("_x2").cast(EXACT).alias("x2"),
        F.col("_y2").cast(EXACT).alias("y2"),
        F.least("_x1", "_x2").alias("ex0"),
        F.least("_y1", "_y2").alias("ey0"),
        F.greatest("_x1", "_x2").alias("ex1"),
        F.greatest("_y1", "_y2").alias("ey1"),
    )


def polygons_from_points(points: DataFrame, name: str, job: str) -> tuple[DataFrame, DataFrame]:
    """(summaries, edges) of every ring of a point table, without gathering any ring."""
    summaries = polygon_summaries(points, name)
    return summaries, polygon_edges(points, name, summaries, job)


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c not in keep], *keep)


# ---------------------------------------------------------------- connecting contacts

def _contact_finder(at_once: int = _EDGES_AT_ONCE) -> Callable[[pa.Table], pa.Table]:
    """The function that connects the rings of one cell, built here so that it ships to workers by value."""

    def sides(ax, ay, bx, by, cx, cy) -> np.ndarray:
        """Exact signs of the cross products (b - a) x (c - a) of integer coordinates."""
        one, other = (bx - ax).astype(float) * (cy - ay), (by - ay).astype(float) * (cx - ax)
        signs = np.sign(one - other)
        close = np.flatnonzero(np.abs(one - other) <= 1e-15 * (np.abs(one) + np.abs(other)))
        if len(close):  # rounding may decide these, so they are done with integers of any size
            ax, ay, bx, by, cx, cy = (v[close].astype(object) for v in (ax, ay, bx, by, cx, cy))
            exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
            signs[close] = (exact > 0).astype(int) - (exact < 0).astype(int)
        return signs

    def edges_meet(p: tuple[np.ndarray, ...], q: tuple[np.ndarray, ...]) -> np.ndarray:
        """Whether edges (x1, y1, x2, y2) whose boxes overlap share a point."""
        # Each edge must reach both sides of the other one's line, or end on it.
        return (sides(*q, *p[:2]) * sides(*q, *p[2:]) <= 0) & (sides(*p, *q[:2]) * sides(*p, *q[2:]) <= 0)

    def connecting_contacts(edges: pa.Table) -> pa.Table:
        """Pairs of rings with edges that meet, as few as connect all names of one cell that such pairs connect."""
        edges = edges.sort_by("x1")
        pids = edges["pid"].combine_chunks()
        names = pc.struct_field(pids, "name").dictionary_encode().indices.to_numpy()
        x1, y1, x2, y2 = ends = tuple(edges[end].to_numpy() for end in ("x1", "y1", "x2", "y2"))
        low, high = np.minimum(y1, y2), np.maximum(y1, y2)
        group, links = np.arange(len(names)), []  # the group of each name
        for at in range(0, len(names), at_once):
            these = slice(at, at + at_once)
            stop = np.searchsorted(x1, x2[these].max(), side="right")
            i, j = np.nonzero(
                (group[names[these]][:, None] != group[names[at:stop]])
                & (x1[these][:, None] <= x2[at:stop]) & (x1[at:stop] <= x2[these][:, None])
                & (low[these][:, None] <= high[at:stop]) & (low[at:stop] <= high[these][:, None])
            )
            i, j = i + at, j + at
            meet = edges_meet(tuple(end[i] for end in ends), tuple(end[j] for end in ends))
            i, j = i[meet], j[meet]
            _, first = np.unique(group[names[i]] * len(names) + group[names[j]], return_index=True)
            for a, b in zip(i[first].tolist(), j[first].tolist()):
                one, other = group[names[a]], group[names[b]]
                if one != other:
                    group[group == other] = one
                    links.append((a, b))
        return pa.table({"l_pid": pids.take(pa.array([a for a, _ in links], pa.int64())), "r_pid": pids.take(pa.array([b for _, b in links], pa.int64()))})

    return connecting_contacts


def _connecting_touches(polygons: DataFrame, edges: DataFrame, cell: float) -> DataFrame:
    """(l_pid, r_pid), left name first, that connect all names of ``polygons`` which chains of boundary contacts connect."""
    units = [(F.col(end) * F.lit(10**9)).cast("long") for end in ("x1", "y1", "x2", "y2")]
    forward = F.col("x1") <= F.col("x2")
    placed = _with_cells(
        edges.filter("pid.name is not null").join(polygons.select("pid"), "pid", "left_semi"), "ex0", "ey0", "ex1", "ey1", cell
    ).select(
        "cx", "cy", "pid",
        *(F.when(forward, units[k]).otherwise(units[(k + 2) % 4]).alias(end) for k, end in enumerate(("x1", "y1", "x2", "y2"))),
    )
    pid = edges.schema["pid"].dataType.simpleString()
    pairs = placed.groupBy("cx", "cy").applyInArrow(_contact_finder(), f"l_pid {pid}, r_pid {pid}")
    return pairs.select(F.least("l_pid", "r_pid").alias("l_pid"), F.greatest("l_pid", "r_pid").alias("r_pid")).distinct()


# ---------------------------------------------------------------- the join

def intersecting_polygons(
    left: tuple[DataFrame, DataFrame],
    right: tuple[DataFrame, DataFrame],
    polygon_cell: float = POLYGON_CELL,
    edge_cell: float = EDGE_CELL,
    band: float = BAND,
    ordered_names: bool = False,
    connecting: bool = False,
) -> DataFrame:
    """Distinct (l_pid, r_pid) of polygons sharing at least one point.

    ``left`` and ``right`` are (summaries, edges) from :func:`polygons_from_points`;
    rings that are not valid are ignored.  For a join of a table with itself,
    ``ordered_names`` keeps only pairs whose left name sorts before the right
    one, before any exact test: no polygon is tested against itself and each
    unordered pair of names once.

    With ``connecting`` as well, pairs whose names other pairs connect already
    can be missing.  Where many polygons lie on top of each other, pairs grow
    with the square of their number; those needed for clusters do not.
    """
    if connecting and not ordered_names:
        raise ValueError("connecting pairs are for a join of a table with itself, with ordered_names")
    left, le = left
    right, re = right
    left = left.filter("valid")
    right = right.filter("valid")
    name_order = (F.col("l_pid.name") < F.col("r_pid.name")) if ordered_names else F.lit(True)
    if connecting:
        touching = materialize(_connecting_touches(left, le, polygon_cell), "polygon-touches")
        groups = connected_components(
            left.select(F.col("pid.name").alias("node")).distinct(),
            touching.select(F.col("l_pid.name").alias("src"), F.col("r_pid.name").alias("dst")), "polygon-touches",
        )
        # Only a polygon inside another one can still connect two of these groups.
        left = right = left.join(groups, F.col("pid.name") == F.col("node")).drop("node")
        name_order &= F.col("l_component") != F.col("r_component")
    # 1. candidate pairs: boxes overlap, kept once in the cell of the overlap's lower-left corner
    lc = _prefixed(_with_cells(left, "min_lon", "min_lat", "max_lon", "max_lat", polygon_cell), "l_", ["cx", "cy"])
    rc = _prefixed(_with_cells(right, "min_lon", "min_lat", "max_lon", "max_lat", polygon_cell), "r_", ["cx", "cy"])
    if connecting:
        mixed = lc.groupBy("cx", "cy").agg(F.min("l_component").alias("least"), F.max("l_component").alias("most")).filter("least < most")
        lc = lc.join(mixed.select("cx", "cy"), ["cx", "cy"], "left_semi")
    llx = F.greatest("l_min_lon", "r_min_lon")
    lly = F.greatest("l_min_lat", "r_min_lat")
    candidates = (
        lc.join(rc, ["cx", "cy"])
        .filter(
            (F.col("l_min_lon") <= F.col("r_max_lon")) & (F.col("r_min_lon") <= F.col("l_max_lon"))
            & (F.col("l_min_lat") <= F.col("r_max_lat")) & (F.col("r_min_lat") <= F.col("l_max_lat"))
            & (F.floor(llx / polygon_cell) == F.col("cx")) & (F.floor(lly / polygon_cell) == F.col("cy"))
            & name_order
        )
        .select(
            "l_pid", "r_pid", "l_v", "r_v",
            _box_within("l_", "r_").alias("l_in_r_box"), _box_within("r_", "l_").alias("r_in_l_box"),
        )
    )

    if connecting:
        inside_right = _vertex_inside(candidates.filter("l_in_r_box"), "l_v", "r_pid", re, band)
        inside_left = _vertex_inside(candidates.filter("r_in_l_box"), "r_v", "l_pid", le, band)
        return touching.unionByName(inside_right).unionByName(inside_left).distinct()

    # 2. boundary contact: edges sharing a cell, tested exactly, each edge pair in one cell only
    lec = _prefixed(_with_cells(le, "ex0", "ey0", "ex1", "ey1", edge_cell), "l_", ["cx", "cy"])
    rec = _prefixed(_with_cells(re, "ex0", "ey0", "ex1", "ey1", edge_cell), "r_", ["cx", "cy"])
    ex = F.greatest("l_ex0", "r_ex0")
    ey = F.greatest("l_ey0", "r_ey0")
    touching = (
        lec.join(rec, ["cx", "cy"])
        .filter(
            (F.col("l_ex0") <= F.col("r_ex1")) & (F.col("r_ex0") <= F.col("l_ex1"))
            & (F.col("l_ey0") <= F.col("r_ey1")) & (F.col("r_ey0") <= F.col("l_ey1"))
            & (F.floor(ex / edge_cell) == F.col("cx")) & (F.floor(ey / edge_cell) == F.col("cy"))
            & name_order
        )
        .filter(
            segments_intersect(
                F.col("l_x1"), F.col("l_y1"), F.col("l_x2"), F.col("l_y2"),
                F.col("r_x1"), F.col("r_y1"), F.col("r_x2"), F.col("r_y2"),
            )
        )
        .select("l_pid", "r_pid")
        .distinct()
        .join(candidates.select("l_pid", "r_pid"), ["l_pid", "r_pid"], "left_semi")
    )

    # 3. containment for candidates without contact: one vertex of each side inside the other
    # (containment needs the inner box inside the outer box, so only those pairs are ray-tested)
    apart = candidates.join(touching, ["l_pid", "r_pid"], "left_anti")
    inside_right = _vertex_inside(apart.filter("l_in_r_box"), "l_v", "r_pid", re, band)
    inside_left = _vertex_inside(apart.filter("r_in_l_box"), "r_v", "l_pid", le, band)
    contained = inside_right.unionByName(inside_left)
    return touching.unionByName(contained).distinct()


def _box_within(inner: str, outer: str) -> Column:
    return (
        (F.col(f"{outer}min_lon") <= F.col(f"{inner}min_lon")) & (F.col(f"{inner}max_lon") <= F.col(f"{outer}max_lon"))
        & (F.col(f"{outer}min_lat") <= F.col(f"{inner}min_lat")) & (F.col(f"{inner}max_lat") <= F.col(f"{outer}max_lat"))
    )


def _vertex_inside(pairs: DataFrame, vertex: str, target: str, edges: DataFrame, band: float) -> DataFrame:
    """(l_pid, r_pid) of ``pairs`` whose ``vertex`` lies strictly inside polygon ``target``."""
    tests = pairs.select(
        "l_pid", "r_pid", F.col(target).alias("pid"),
        F.col(f"{vertex}.lon").cast(EXACT).alias("px"), F.col(f"{vertex}.lat").cast(EXACT).alias("py"),
        F.floor(F.col(f"{vertex}.lat") / band).alias("band"),
    )
    banded = edges.select(
        "pid", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(F.floor(F.col("ey0") / band), F.floor(F.col("ey1") / band))).alias("band"),
    )
    crossings = tests.join(banded, ["pid", "band"]).filter(
        ray_crosses(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    )
    counts = crossings.groupBy("l_pid", "r_pid").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") % 2 == 1).select("l_pid", "r_pid")
