"""Readers over real staged files and small table operators, on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from larkspur.operators.changes import update_where
from larkspur.operators.geometry import points_wkt
from larkspur.sources.stage import read_json_documents, read_positional_csv, scan_stage


def _write(tmp_path, files: dict[str, str]) -> str:
    for rel, text in files.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    return str(tmp_path)


def test_positional_csv_pads_missing_positions(spark, tmp_path):
    root = _write(tmp_path, {"1.csv": "a\nb,c\n", "2.csv": "d,e,f,g\n", "notes.txt": "x\n"})
    rows = read_positional_csv(spark, root, 3).filter(F.col("file_path").endswith(".csv"))
    got = sorted((r.file_path, r.c1, r.c2, r.c3) for r in rows.collect())
    assert got == [("1.csv", "a", None, None), ("1.csv", "b", "c", None), ("2.csv", "d", "e", "f")]


def test_scan_stage_reads_only_matching_files(spark, tmp_path):
    root = _write(tmp_path, {"b/week3_data1_raven.csv": "id\n1\n2\n", "b/other.csv": "id\n9\n", "b/keywords.csv": "k\nr\n"})
    rows = scan_stage(spark, root, "csv", {"header": "true"}, pattern=r".*week3_data.*")
    assert sorted((r.file_path, r.id) for r in rows.collect()) == [
        ("b/week3_data1_raven.csv", "1"), ("b/week3_data1_raven.csv", "2")
    ]


def test_json_documents_split_outer_arrays(spark, tmp_path):
    root = _write(tmp_path, {
        "a.json": json.dumps([{"Era": "E1"}, {"Era": "E2"}], indent=2),
        "b.json": json.dumps({"Era": "E3"}),
    })
    docs = read_json_documents(spark, root).select(
        "file_path", "element_index", F.try_variant_get("doc", "$.Era", "string").alias("era")
    )
    assert sorted(tuple(r) for r in docs.collect()) == [("a.json", 0, "E1"), ("a.json", 1, "E2"), ("b.json", 0, "E3")]


def test_update_where_leaves_other_rows(spark):
    df = spark.createDataFrame([(31, "Oslo"), (32, "Lima"), (None, "Bonn")], "id bigint, city string")
    out = update_where(df, "city", F.lit("Quito"), F.col("id") == 32)
    assert sorted(out.collect(), key=repr) == sorted(
        [(31, "Oslo"), (32, "Quito"), (None, "Bonn")], key=repr
    )


def test_points_wkt_prints_plain_decimals(spark):
    df = spark.createDataFrame([([(10.0, 10.0), (20.5, 0.0001), (15.0, -20.0)],)], "p array<struct<lon:double,lat:double>>")
    line = df.select(points_wkt(F.col("p")).alias("w")).first().w
    poly = df.select(points_wkt(F.col("p"), "POLYGON").alias("w")).first().w
    assert line == "LINESTRING(10 10, 20.5 0.0001, 15 -20)"
    assert poly == "POLYGON((10 10, 20.5 0.0001, 15 -20))"


def test_positional_load_and_its_dry_run(spark, tmp_path):
    from larkspur.operators.loading import load_csv_positional, validate_csv

    good = _write(tmp_path / "good", {"1.csv": "a,1\nb,2\n", "2.csv": "c,3\n"})
    target = str(tmp_path / "target")
    assert validate_csv(spark, good, "name string, n bigint").count() == 0
    load_csv_positional(spark, good, "name string, n bigint", target)
    load_csv_positional(spark, good, "name string, n bigint", target)  # loading again appends again
    assert spark.read.parquet(target).count() == 6

    bad = _write(tmp_path / "bad", {"1.csv": "a,1\nb,x\nc,3,extra\nd\n"})
    errors = sorted((r.line_no, r.error) for r in validate_csv(spark, bad, "name string, n bigint").collect())
    assert errors == [(2, "conversion"), (3, "column_count"), (4, "column_count")]
    failed_target = str(tmp_path / "failed")
    with pytest.raises(Exception):
        load_csv_positional(spark, bad, "name string, n bigint", failed_target)
    assert not (tmp_path / "failed").exists() or not any((tmp_path / "failed").glob("*.parquet"))
