"""Boundary jobs: rings and polygons from points, spatial joins, clusters.

``region_points`` holds nations and regions, ``seat_points`` constituencies;
each (name, part) is one ring of points in ``sequence_num`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.components import connected_components
from larkspur.operators.common import write_table
from larkspur.operators.geometry import (
    close_rings,
    intersecting_polygons,
    lines_wkt,
    point_sequences,
    polygon_edges,
    polygon_summaries,
    ring_checks,
)
from larkspur.operators.overlap import overlap_shares
from larkspur.session import new_run_dir
from larkspur.sources.csv_files import read_csv_folder
from larkspur.sources.tables import read_table

REGION = "nation_or_region_name"
SEAT = "constituency_name"


def _closed(spark: SparkSession, root: str, table: str, name: str) -> DataFrame:
    return close_rings(point_sequences(read_table(spark, root, table), name))


# ---------------------------------------------------------------- rings

SEAT_POINT_SEQUENCES_SQL = """
SELECT constituency_name, part, CAST(COUNT(*) AS INTEGER) AS n_points,
       list(struct_pack(lon := longitude, lat := latitude) ORDER BY sequence_num) AS points
FROM seat_points GROUP BY 1, 2
"""


def seat_point_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each constituency part's points, in sequence order, as one list."""
    seq = point_sequences(read_table(spark, root, "seat_points"), SEAT)
    return seq.select(SEAT, "part", F.col("n_points").cast("int").alias("n_points"), "points")


SEAT_POLYGONS_SQL = """
WITH s AS (SELECT constituency_name, part,
                  list(struct_pack(lon := longitude, lat := latitude) ORDER BY sequence_num) AS pts
           FROM seat_points GROUP BY 1, 2),
r AS (SELECT *, pts[1] <> pts[-1] AS was_open,
             CASE WHEN pts[1] <> pts[-1] THEN list_append(pts, pts[1]) ELSE pts END AS ring FROM s)
SELECT constituency_name, part, ring, was_open, len(list_distinct(pts)) >= 3 AS valid,
       list_min([p.lon FOR p IN ring]) AS min_lon, list_max([p.lon FOR p IN ring]) AS max_lon,
       list_min([p.lat FOR p IN ring]) AS min_lat, list_max([p.lat FOR p IN ring]) AS max_lat
FROM r
"""


def seat_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Each constituency part as a closed ring with its validity and bounding box."""
    closed = _closed(spark, root, "seat_points", SEAT)
    return closed.select(SEAT, "part", "ring", "was_open", "valid", "min_lon", "max_lon", "min_lat", "max_lat")


BOUNDARY_RING_CHECKS_SQL = """
WITH pts AS (SELECT 'region' AS source, nation_or_region_name AS name, part, sequence_num, longitude, latitude
             FROM region_points
             UNION ALL
             SELECT 'seat', constituency_name, part, sequence_num, longitude, latitude FROM seat_points)
SELECT source, name, part, COUNT(*) AS n_points,
       arg_min(struct_pack(x := longitude, y := latitude), sequence_num)
         = arg_max(struct_pack(x := longitude, y := latitude), sequence_num) AS is_closed,
       COUNT(DISTINCT (longitude, latitude)) AS distinct_points,
       MIN(sequence_num) = 1 AND MAX(sequence_num) = COUNT(*) AND COUNT(DISTINCT sequence_num) = COUNT(*) AS gap_free
FROM pts GROUP BY 1, 2, 3
"""


def boundary_ring_checks(spark: SparkSession, root: str) -> DataFrame:
    """Open, short or misnumbered rings of both point tables."""
    regions = ring_checks(read_table(spark, root, "region_points"), REGION).select(
        F.lit("region").alias("source"), F.col(REGION).alias("name"), "*"
    ).drop(REGION)
    seats = ring_checks(read_table(spark, root, "seat_points"), SEAT).select(
        F.lit("seat").alias("source"), F.col(SEAT).alias("name"), "*"
    ).drop(SEAT)
    return regions.unionByName(seats)


def boundary_lines_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Every part of both point tables as a line in well-known text, for mapping tools."""
    lines = [
        lines_wkt(read_table(spark, root, table), name).select(F.lit(source).alias("source"), F.col(name).alias("name"), "part", "wkt")
        for source, table, name in (("region", "region_points", REGION), ("seat", "seat_points", SEAT))
    ]
    return lines[0].unionByName(lines[1])


# ---------------------------------------------------------------- boundary files

REGION_FIELDS = f"{REGION} string, type string, sequence_num long, longitude double, latitude double, part long"
SEAT_FIELDS = f"{SEAT} string, sequence_num long, longitude double, latitude double, part long"

BOUNDARY_FILES_LOAD_SQL = """
SELECT 'region' AS source, nation_or_region_name AS name, type, part, sequence_num, longitude, latitude FROM region_points
UNION ALL SELECT 'seat', constituency_name, NULL, part, sequence_num, longitude, latitude FROM seat_points
"""


def load_boundary_files(spark: SparkSession, region_folder: str, seat_folder: str, target: str | None = None) -> DataFrame:
    """Load two folders of CSV boundary files into typed point tables, and return the records of both.

    The tables ``region_points`` and ``seat_points`` under ``target`` (by
    default a fresh folder) are appended to, so further folders can be loaded
    into them.
    """
    target = target or new_run_dir(spark, "boundary_files_load")
    points = []
    for source, folder, fields, name in (("region", region_folder, REGION_FIELDS, REGION), ("seat", seat_folder, SEAT_FIELDS, SEAT)):
        path = f"{target}/{source}_points"
        read_csv_folder(spark, folder, fields).write.mode("append").parquet(path)
        kind = F.col("type") if source == "region" else F.lit(None).cast("string")
        points.append(
            spark.read.parquet(path).select(
                F.lit(source).alias("source"), F.col(name).alias("name"), kind.alias("type"), "part", "sequence_num", "longitude", "latitude"
            )
        )
    return points[0].unionByName(points[1])


# ---------------------------------------------------------------- spatial joins

def _sign_sql(v: str) -> str:
    return f"sign({v})"


def _orient_sql(ax, ay, bx, by, cx, cy) -> str:
    return _sign_sql(f"(({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax}))")


def _within_sql(ax, ay, bx, by, px, py) -> str:
    return (f"(least({ax}, {bx}) <= {px} AND {px} <= greatest({ax}, {bx}) "
            f"AND least({ay}, {by}) <= {py} AND {py} <= greatest({ay}, {by}))")


def _intersects_sql(a: str, b: str) -> str:
    p1x, p1y, p2x, p2y = f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2"
    q1x, q1y, q2x, q2y = f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2"
    d1 = _orient_sql(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = _orient_sql(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = _orient_sql(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = _orient_sql(p1x, p1y, p2x, p2y, q2x, q2y)
    return (
        f"(({d1}) * ({d2}) < 0 AND ({d3}) * ({d4}) < 0)"
        f" OR (({d1}) = 0 AND {_within_sql(q1x, q1y, q2x, q2y, p1x, p1y)})"
        f" OR (({d2}) = 0 AND {_within_sql(q1x, q1y, q2x, q2y, p2x, p2y)})"
        f" OR (({d3}) = 0 AND {_within_sql(p1x, p1y, p2x, p2y, q1x, q1y)})"
        f" OR (({d4}) = 0 AND {_within_sql(p1x, p1y, p2x, p2y, q2x, q2y)})"
    )


def _crosses_sql(v: str, e: str) -> str:
    left = f"({v}.px - {e}.x1) * ({e}.y2 - {e}.y1)"
    right = f"({v}.py - {e}.y1) * ({e}.x2 - {e}.x1)"
    return (f"(({e}.y1 > {v}.py) <> ({e}.y2 > {v}.py)) AND "
            f"CASE WHEN {e}.y2 > {e}.y1 THEN {left} < {right} ELSE {left} > {right} END")


def _polygon_ctes(prefix: str, table: str, name: str) -> str:
    return f"""
{prefix}_pts AS (SELECT {name} AS name, part,
                list(struct_pack(x := longitude, y := latitude) ORDER BY sequence_num) AS pts
         FROM {table} GROUP BY 1, 2),
{prefix}_ring AS (SELECT name, part, CASE WHEN pts[1] <> pts[-1] THEN list_append(pts, pts[1]) ELSE pts END AS ring
          FROM {prefix}_pts WHERE len(list_distinct(pts)) >= 3),
{prefix}_edge AS (SELECT name, part,
                 CAST(ring[i].x AS DECIMAL(12, 9)) AS x1, CAST(ring[i].y AS DECIMAL(12, 9)) AS y1,
                 CAST(ring[i + 1].x AS DECIMAL(12, 9)) AS x2, CAST(ring[i + 1].y AS DECIMAL(12, 9)) AS y2
          FROM (SELECT name, part, ring, unnest(range(1, len(ring))) AS i FROM {prefix}_ring)),
{prefix}_vertex AS (SELECT name, part, CAST(ring[1].x AS DECIMAL(12, 9)) AS px, CAST(ring[1].y AS DECIMAL(12, 9)) AS py
            FROM {prefix}_ring)"""


def _pairs_sql(left: tuple[str, str], right: tuple[str, str], extra: str = "") -> str:
    """Brute-force polygon pairs (l_name, r_name) of two point tables sharing a point."""
    return f"""{_polygon_ctes('l', *left)},{_polygon_ctes('r', *right)},
touch AS (SELECT DISTINCT a.name AS l_name, b.name AS r_name FROM l_edge a JOIN r_edge b
          ON least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
         AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
          WHERE {_intersects_sql('a', 'b')}),
l_in_r AS (SELECT v.name AS l_name, e.name AS r_name FROM l_vertex v JOIN r_edge e ON {_crosses_sql('v', 'e')}
           GROUP BY v.name, v.part, e.name, e.part HAVING COUNT(*) % 2 = 1),
r_in_l AS (SELECT e.name AS l_name, v.name AS r_name FROM r_vertex v JOIN l_edge e ON {_crosses_sql('v', 'e')}
           GROUP BY v.name, v.part, e.name, e.part HAVING COUNT(*) % 2 = 1),
pairs AS (SELECT * FROM touch UNION SELECT * FROM l_in_r UNION SELECT * FROM r_in_l){extra}
"""


_REGION_SEAT_PAIRS_CTES = "WITH " + _pairs_sql(("region_points", REGION), ("seat_points", SEAT))

REGION_SEAT_PAIRS_SQL = _REGION_SEAT_PAIRS_CTES + """
SELECT l_name AS nation_or_region_name, r_name AS constituency_name FROM pairs
"""
REGION_SEAT_OVERLAP_COUNTS_SQL = _REGION_SEAT_PAIRS_CTES + """
SELECT l_name AS nation_or_region_name, COUNT(DISTINCT r_name) AS intersecting_constituencies FROM pairs GROUP BY 1
"""
SEAT_REGION_ASSIGNMENT_SQL = _REGION_SEAT_PAIRS_CTES + """
SELECT s.name AS constituency_name, CAST(COUNT(DISTINCT p.l_name) AS INTEGER) AS region_count,
       COALESCE(list_sort(list(DISTINCT p.l_name) FILTER (WHERE p.l_name IS NOT NULL)), []) AS regions
FROM (SELECT DISTINCT name FROM r_ring) s LEFT JOIN pairs p ON p.r_name = s.name
GROUP BY 1
"""

SEAT_TOUCH_COMPONENTS_SQL = "WITH RECURSIVE " + _pairs_sql(("seat_points", SEAT), ("seat_points", SEAT)) + """,
e AS (SELECT l_name AS a, r_name AS b FROM pairs WHERE l_name <> r_name),
nodes AS (SELECT DISTINCT name FROM l_ring),
reach(node, comp) AS (SELECT name, name FROM nodes UNION SELECT e.b, r.comp FROM reach r JOIN e ON e.a = r.node),
label AS (SELECT node, MIN(comp) AS component FROM reach GROUP BY 1)
SELECT node AS constituency_name, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM label
"""


def _polygon_tables(spark: SparkSession, root: str, table: str, name: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Polygon summaries and edges of one point table, written under ``run`` and read back."""
    points = read_table(spark, root, table)
    summaries = write_table(polygon_summaries(points, name), f"{run}/{table}_polygons")
    edges = write_table(polygon_edges(points, name, summaries, f"{run}-{table}"), f"{run}/{table}_edges")
    return summaries, edges


def region_and_seat_polygons(spark: SparkSession, root: str, job: str):
    """Region and constituency polygons (summaries, closed-ring edges), written as tables.

    Written once, so every branch of the spatial join scans the small polygon
    tables instead of repeating the work over all boundary points.
    """
    run = new_run_dir(spark, job)
    return (
        _polygon_tables(spark, root, "region_points", REGION, run),
        _polygon_tables(spark, root, "seat_points", SEAT, run),
    )


def _region_seat_pairs(regions, seats) -> DataFrame:
    pairs = intersecting_polygons(regions, seats)
    return pairs.select(
        F.col("l_pid.name").alias(REGION), F.col("r_pid.name").alias(SEAT)
    ).distinct()


def region_seat_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (region, constituency) whose polygons intersect, once."""
    return _region_seat_pairs(*region_and_seat_polygons(spark, root, "region_seat_pairs"))


def region_seat_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the distinct constituencies meeting it; polygon tables are written first."""
    pairs = _region_seat_pairs(*region_and_seat_polygons(spark, root, "region_seat_overlap_counts"))
    return pairs.groupBy(REGION).agg(F.count_distinct(SEAT).alias("intersecting_constituencies"))


def seat_region_assignment(spark: SparkSession, root: str) -> DataFrame:
    """For every constituency with a valid polygon, the regions it meets (sorted, possibly none)."""
    regions, seats = region_and_seat_polygons(spark, root, "seat_region_assignment")
    names = seats[0].filter("valid").select(F.col("pid.name").alias(SEAT)).distinct()
    pairs = _region_seat_pairs(regions, seats)
    joined = names.join(pairs, SEAT, "left")
    return joined.groupBy(SEAT).agg(
        F.count_distinct(REGION).cast("int").alias("region_count"),
        F.array_sort(F.collect_set(REGION)).alias("regions"),
    )


def seat_region_overlap_share(spark: SparkSession, root: str) -> DataFrame:
    """For every constituency and region that meet: how they lie to each other, and which share lies in the region."""
    regions, seats = region_and_seat_polygons(spark, root, "seat_region_overlap_share")
    pairs = _region_seat_pairs(regions, seats).select(F.col(SEAT).alias("first"), F.col(REGION).alias("second"))
    pairs = write_table(pairs, new_run_dir(spark, "seat_region_overlap_share-pairs"))
    return overlap_shares(pairs, seats, regions).select(
        F.col("first").alias(SEAT), F.col("second").alias(REGION), "relation", "overlap_share"
    )


def seat_touch_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of constituencies joined by chains of intersecting constituencies."""
    _, seats = region_and_seat_polygons(spark, root, "seat_touch_components")
    pairs = intersecting_polygons(seats, seats, ordered_names=True, connecting=True).select(
        F.col("l_pid.name").alias("src"), F.col("r_pid.name").alias("dst")
    ).filter(F.col("src") < F.col("dst")).distinct()
    nodes = seats[0].filter("valid").select(F.col("pid.name").alias("node")).distinct()
    labels = connected_components(nodes, pairs, "seat_touch_components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(SEAT), "component", "component_size")
