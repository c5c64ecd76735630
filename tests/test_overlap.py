"""The common area of two sets of polygons, against shapes whose areas are known."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larkspur.operators import overlap
from larkspur.operators.geometry import polygons_from_points
from larkspur.operators.overlap import overlap_shares

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]
# A ring around a square hole, opened along the line from (0, 0) to (1, 1).
RING_WITH_HOLE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0), (1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]

CASES = {
    "equal": ([SQUARE], [SQUARE], "inside", 1.0),
    "inner, shared border": ([[(0, 0), (2, 0), (2, 2), (0, 2)]], [SQUARE], "inside", 1.0),
    "half": ([SQUARE], [[(2, -1), (9, -1), (9, 9), (2, 9)]], "crosses", 0.5),
    "shared edge only": ([SQUARE], [[(4, 1), (8, 1), (8, 3), (4, 3)]], "touches", 0.0),
    "one corner": ([SQUARE], [[(4, 4), (8, 4), (8, 8)]], "touches", 0.0),
    "in the hole": ([[(1.5, 1.5), (2.5, 1.5), (2.5, 2.5)]], [RING_WITH_HOLE], None, None),
    "over the hole": ([SQUARE], [RING_WITH_HOLE], "crosses", 0.75),
    "fills the hole": ([[(1, 1), (3, 1), (3, 3), (1, 3)]], [RING_WITH_HOLE], "touches", 0.0),
    "overlapping parts count once": ([SQUARE], [[(0, 0), (3, 0), (3, 4), (0, 4)], [(1, 0), (4, 0), (4, 4), (1, 4)]], "inside", 1.0),
    "two parts of the first": ([SQUARE, [(2, 0), (6, 0), (6, 4), (2, 4)]], [[(3, 0), (9, 0), (9, 4), (3, 4)]], "crosses", 0.5),
    "flat, covered": ([[(1, 1), (2, 2), (3, 3)]], [SQUARE], "inside", None),
    "flat, half outside": ([[(2, 2), (6, 2), (3, 2)]], [SQUARE], "touches", None),
    "with a thin spike": ([[(1, 1), (2, 1), (7, 1), (2, 1), (2, 2)]], [SQUARE], "crosses", 1.0),
    "third of a degree": ([[(0.1, 0.1), (0.4, 0.1), (0.4, 0.4), (0.1, 0.4)]], [[(0.3, 0), (0.7, 0), (0.7, 1), (0.3, 1)]], "crosses", 1 / 3),
}


def _points(spark, cases: dict, side: int):
    rows = [(name, part, k, float(x), float(y)) for name, case in cases.items() for part, ring in enumerate(case[side]) for k, (x, y) in enumerate(ring)]
    return spark.createDataFrame(rows, "name string, part long, sequence_num long, longitude double, latitude double")


def _shares(spark, cases: dict) -> dict:
    first, second = (polygons_from_points(_points(spark, cases, side), "name", f"overlap-test-{side}") for side in (0, 1))
    pairs = spark.createDataFrame([(name, name) for name in cases], "first string, second string")
    return {r["first"]: (r["relation"], r["overlap_share"]) for r in overlap_shares(pairs, first, second).collect()}


@pytest.fixture(scope="module")
def shares(spark):
    return _shares(spark, CASES)


@pytest.mark.parametrize("name", [name for name, case in CASES.items() if case[2]])
def test_known_areas(shares, name):
    relation, share = shares[name]
    assert relation == CASES[name][2]
    known = CASES[name][3]
    assert share is None if known is None else share == pytest.approx(known, rel=1e-12, abs=1e-15)


def _clipped_area(subject: list, clip: list) -> float:
    """Area of a convex polygon cut by another, corner by corner."""
    points = [(Fraction(x), Fraction(y)) for x, y in subject]
    for (ax, ay), (bx, by) in zip(clip, clip[1:] + clip[:1]):
        side = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in points]
        cut = []
        for k in range(len(points)):
            (x, y), (u, v), s, t = points[k - 1], points[k], side[k - 1], side[k]
            if s * t < 0:
                cut.append((x + (u - x) * s / (s - t), y + (v - y) * s / (s - t)))
            if t >= 0:
                cut.append((u, v))
        points = cut
    return float(abs(sum(points[k - 1][0] * points[k][1] - points[k][0] * points[k - 1][1] for k in range(len(points)))) / 2)


def test_random_triangles_match_clipping(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SLICE_EDGES", 2)  # several slices for every pair
    rng = random.Random(5)

    def triangle() -> list:
        while True:
            a, b, c = ((rng.randrange(9), rng.randrange(9)) for _ in range(3))
            if (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) > 0:
                return [a, b, c]

    cases = {f"{k}": ([triangle()], [triangle()]) for k in range(300)}
    found = _shares(spark, cases)
    for name, ((one,), (other,)) in cases.items():
        own, common = _clipped_area(one, one), _clipped_area(one, other)
        relation, share = found[name]
        assert share == pytest.approx(common / own, rel=1e-9, abs=1e-12)
        assert relation == ("inside" if common == own else "crosses" if common else "touches")
