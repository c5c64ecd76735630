"""Boundary jobs against brute-force reference SQL, and exact spatial edge cases."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from larkspur.operators.common import materialize
from larkspur.operators.components import connected_components
from larkspur.operators.geometry import intersecting_polygons, polygons_from_points
from larkspur.plans import boundaries as bd
from tests.oracle import assert_same

CASES = [
    (bd.seat_point_sequences, bd.SEAT_POINT_SEQUENCES_SQL),
    (bd.seat_polygons, bd.SEAT_POLYGONS_SQL),
    (bd.boundary_ring_checks, bd.BOUNDARY_RING_CHECKS_SQL),
    (bd.region_seat_pairs, bd.REGION_SEAT_PAIRS_SQL),
    (bd.region_seat_overlap_counts, bd.REGION_SEAT_OVERLAP_COUNTS_SQL),
    (bd.seat_region_assignment, bd.SEAT_REGION_ASSIGNMENT_SQL),
    (bd.seat_touch_components, bd.SEAT_TOUCH_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _polys(spark, rings: dict[str, list[tuple[float, float]]]):
    rows = [(name, 1, i + 1, x, y) for name, pts in rings.items() for i, (x, y) in enumerate(pts)]
    pts = spark.createDataFrame(rows, "name string, part bigint, sequence_num bigint, longitude double, latitude double")
    return polygons_from_points(pts, "name", "test")


SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


@pytest.mark.parametrize("cell", [0.05, 0.3, 10.0])
def test_touching_crossing_containment_and_near_misses(spark, cell):
    left = _polys(spark, {"sq": SQUARE})
    right = _polys(spark, {
        "shared_edge": [(1.0, 0.2), (2.0, 0.2), (2.0, 0.8), (1.0, 0.8)],
        "shared_corner": [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0)],
        "inside": [(0.4, 0.4), (0.6, 0.4), (0.5, 0.6)],
        "around": [(-1.0, -1.0), (3.0, -1.0), (3.0, 3.0), (-1.0, 3.0)],
        "crossing": [(0.5, -0.5), (0.6, -0.5), (0.6, 1.5), (0.5, 1.5)],
        # boxes overlap but the shapes do not: a triangle beyond the square's corner
        "box_only": [(1.2, 0.5), (2.0, -0.5), (2.0, 1.5)],
        "far": [(5.0, 5.0), (6.0, 5.0), (6.0, 6.0)],
        "open_ring_touch": [(0.0, 1.0), (-1.0, 2.0), (-1.0, 1.0)],
    })
    got = intersecting_polygons(left, right, polygon_cell=cell, edge_cell=cell / 4, band=cell / 4)
    names = sorted(r["r_pid"]["name"] for r in got.collect())
    assert names == ["around", "crossing", "inside", "open_ring_touch", "shared_corner", "shared_edge"]


def test_components_of_a_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "c"), ("c", "e"), ("e", "b"), ("d", "f")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges, "test").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "e": "a", "d": "d", "f": "d", "g": "g"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    import random

    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = {tuple(rng.sample(nodes, 2)) for _ in range(90)}
    edges |= {(nodes[i], nodes[i + 1]) for i in range(40, 70)}  # a long chain
    edges |= {(nodes[100], nodes[j]) for j in range(101, 110)}  # a hub
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(sorted(edges), "src string, dst string"),
        f"test-{seed}",
    )
    assert {r.node: r.component for r in got.collect()} == expected


def test_connecting_pairs_keep_all_clusters(spark):
    """Rings on top of each other, inside each other without contact, and apart; few pairs connect them as all pairs do."""
    rng = Random(5)
    squares = [(f"pile {k}", 1, rng.uniform(0, 0.3), rng.uniform(0, 0.3), 0.4) for k in range(60)]
    squares += [("outer", 1, 3.0, 3.0, 1.0), ("inner", 1, 3.4, 3.4, 0.1), ("innermost", 1, 3.44, 3.44, 0.01)]
    squares += [("corner", 1, 4.0, 4.0, 0.2), ("apart", 1, 6.0, 6.0, 0.2), ("two parts", 1, 7.0, 7.0, 0.2), ("two parts", 2, 6.1, 6.1, 0.01)]
    points = spark.createDataFrame(
        [
            (name, n, round(x + size * dx, 6), round(y + size * dy, 6), part)
            for name, part, x, y, size in squares
            for n, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)])
        ],
        "name string, sequence_num long, longitude double, latitude double, part long",
    )
    summaries, edges = (materialize(df, "connecting-test") for df in polygons_from_points(points, "name", "connecting-test"))
    found = []
    for connecting in (False, True):
        pairs = intersecting_polygons((summaries, edges), (summaries, edges), ordered_names=True, connecting=connecting)
        names = {(row.l_pid.name, row.r_pid.name) for row in pairs.collect()}
        links = spark.createDataFrame(sorted(names), "src string, dst string")
        clusters = connected_components(summaries.select(F.col("pid.name").alias("node")).distinct(), links, "connecting-test")
        found.append((names, {(row.node, row.component) for row in clusters.collect()}))
    (every, expected), (few, clusters) = found
    assert clusters == expected and few <= every
    assert {component for _, component in clusters} == {"pile 0", "corner", "apart"}
    assert len(few) < 5 * 60 < len(every)
