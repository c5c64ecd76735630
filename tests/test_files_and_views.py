"""Loading folders of CSV files, exporting documents and lines, and updates seen through a view."""

from __future__ import annotations

import json
import math

from larkspur.operators.geometry import lines_wkt
from larkspur.operators.versions import VersionedTable
from larkspur.plans import boundaries, hr
from tests.oracle import assert_same


def test_csv_records_are_read_by_position(spark, tmp_path):
    regions, seats = tmp_path / "regions", tmp_path / "seats"
    regions.mkdir()
    seats.mkdir()
    (regions / "a.csv").write_text(
        'x,y,whatever,longitude,latitude,z\n"Upper, ""old"" Vale",Region,1,-1.5,52.1,1\n" Two\nlines ",,2,1e-7,0.1,1\n', encoding="utf-8", newline=""
    )
    (regions / "b.csv").write_text("name,type,n,lon,lat,part\nÉsker ,Nation,3,7,-0.0,2\n", encoding="utf-8", newline="")
    (regions / "c.csv").write_text("name,type,n,lon,lat,part\n", encoding="utf-8", newline="")
    (seats / "a.csv").write_text("name,n,lon,lat,part\n,1,2.25,3.5,1\n", encoding="utf-8", newline="")
    target = str(tmp_path / "target")
    rows = boundaries.load_boundary_files(spark, str(regions), str(seats), target).collect()
    assert sorted(tuple(r) for r in rows if r["source"] == "region") == [
        ("region", " Two\nlines ", "", 1, 2, 1e-7, 0.1),
        ("region", 'Upper, "old" Vale', "Region", 1, 1, -1.5, 52.1),
        ("region", "Ésker ", "Nation", 2, 3, 7.0, 0.0),
    ]
    assert [tuple(r) for r in rows if r["source"] == "seat"] == [("seat", "", None, 1, 1, 2.25, 3.5)]
    # A second load is appended.
    assert boundaries.load_boundary_files(spark, str(regions), str(seats), target).count() == 8


def test_view_shows_updates_made_after_it_was_defined(spark, sf0001):
    updated = hr.employee_bulk_update(spark, sf0001, name="employees_under_test")
    assert_same(updated, sf0001, hr.EMPLOYEE_BULK_UPDATE_SQL)
    view = spark.table("employees_under_test_jobs")
    assert view.columns == ["employee_id", "dept", "job_title"]
    assert sorted(map(str, view.collect())) == sorted(map(str, updated.select(view.columns).collect()))
    assert view.filter("dept = 'Support'").isEmpty()


def test_updates_see_earlier_ones_and_null_meets_no_condition(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "A", "x")], "id int, first string, second string")
    updates = [("second", "b", "first", "a"), ("first", "c", "second", "b"), ("second", "z", "first", "c")]
    assert [tuple(r) for r in hr.corrected(table, updates).orderBy("id").collect()] == [(1, "c", "z"), (2, None, "x"), (3, "A", "x")]


def test_a_failed_rewrite_leaves_the_table(spark, tmp_path):
    table = VersionedTable(spark, "kept_under_test", str(tmp_path))
    table.write(spark.range(3))
    try:
        table.write(table.read().selectExpr("id / (id - 1) as id"))
    except Exception:
        pass
    assert table.read().count() == 3


def test_json_documents_escape_only_what_they_must(spark, sf0001):
    text = "".join(map(chr, range(32))) + '"\\/é\u2028\x7f😀'
    row = spark.createDataFrame([(7, text, "", None)], "id long, text string, empty string, gone string")
    (document,) = (r["document"] for r in hr.json_documents(row).collect())
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    escaped = "".join(short.get(k, f"\\u{k:04X}") for k in range(32)) + '\\"\\\\/é\u2028\x7f😀'
    assert document == f'{{"id":7,"text":"{escaped}","empty":""}}'
    assert json.loads(document) == {"id": 7, "text": text, "empty": ""}
    assert_same(hr.employee_json_export(spark, sf0001), sf0001, hr.EMPLOYEE_JSON_EXPORT_SQL)


def test_lines_hold_the_shortest_plain_numbers(spark):
    numbers = [7.0, -0.0, 0.1 + 0.2, 1e-7, 2e-3, 1e23, -123456789.125, 5e-324, 1.7976931348623157e308, 100.0]
    points = [("a", 1, k, number, number) for k, number in enumerate(numbers)] + [("b", 1, 1, 1.0, 2.0), ("c", 1, 1, 1.0, 2.0), ("c", 1, 2, math.inf, 0.0)]
    rows = {r["name"]: r["wkt"] for r in lines_wkt(spark.createDataFrame(points, "name string, part long, sequence_num long, longitude double, latitude double").repartition(5), "name").collect()}
    texts = [pair.split(" ")[0] for pair in rows["a"].removeprefix("LINESTRING(").removesuffix(")").split(",")]
    assert texts[:5] == ["7", "0", "0.30000000000000004", "0.0000001", "0.002"]
    assert [float(t) for t in texts] == numbers and not any(c in "".join(texts) for c in "e+")
    assert rows["b"] is None and rows["c"] is None


def test_every_boundary_part_is_a_line(spark, sf0001):
    assert boundaries.boundary_lines_wkt(spark, sf0001).filter("wkt like 'LINESTRING(%)'").count() == boundaries.boundary_ring_checks(spark, sf0001).count()
