"""End-to-end cases with known answers, on small tables built here.

All rows below are made up for the tests (names, ids, tags and log entries).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larkspur.plans import governance as gov
from larkspur.plans import hr, stages, udfs

TS = dt.datetime(2026, 1, 1)


def _table(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


TAG_SCHEMA = (
    "tag_event_id bigint, event_time timestamp_ntz, domain string, object_id bigint, object_name string, "
    "column_name string, tag_name string, tag_value string, action string"
)


def test_triple_values(spark, tmp_path):
    root = str(tmp_path)
    values = [7, 0, 41, None, -12, 2**40]
    _table(spark, root, "query_log", [(f"q{i}", v) for i, v in enumerate(values)], "query_id string, rows_produced bigint")
    for job in (udfs.triple_sql_udf, udfs.triple_python_udf, udfs.triple_vectorized_udf):
        got = [r.tripled for r in job(spark, root).orderBy("query_id").collect()]
        assert got == [21, 0, 123, None, -36, 3 * 2**40]


def test_three_role_masking_matrix(spark, tmp_path):
    root = str(tmp_path)
    _table(spark, root, "heroes", [(1, "Ava", "Stone", "Nimbus", None, None), (2, None, "Vale", "Quartz", None, None)],
           "hero_id bigint, first_name string, last_name string, hero_name string, email string, home_city string")
    _table(spark, root, "tag_grants", [("CLERK", "LEVEL_1"), ("AUDITOR", "LEVEL_1"), ("AUDITOR", "LEVEL_2")],
           "role_name string, allowed_tag_value string")
    _table(spark, root, "tag_events", [
        (1, TS, "COLUMN", 42, "MART.PUBLIC.HEROES", "FIRST_NAME", "SECURITY_LEVEL", "LEVEL_1", "SET"),
        (2, TS, "COLUMN", 42, "MART.PUBLIC.HEROES", "LAST_NAME", "SECURITY_LEVEL", "LEVEL_2", "SET"),
        (3, TS, "ROLE", None, "clerk", None, "SECURITY_LEVEL", "LEVEL_1", "SET"),
        (4, TS, "ROLE", None, "auditor", None, "SECURITY_LEVEL", "LEVEL_2", "SET"),
    ], TAG_SCHEMA)
    mask = "*********"
    roles = ["GUEST", "CLERK", "AUDITOR"]
    matrix = {(r.role_name, r.hero_id): (r.first_name, r.last_name, r.hero_name)
              for r in gov.mask_heroes_by_matrix(spark, root, roles).collect()}
    assert matrix[("GUEST", 1)] == (mask, mask, "Nimbus")
    assert matrix[("CLERK", 1)] == ("Ava", mask, "Nimbus")
    assert matrix[("AUDITOR", 1)] == ("Ava", "Stone", "Nimbus")
    assert matrix[("GUEST", 2)][0] == mask  # NULL is masked under the grant matrix
    level = {(r.role_name, r.hero_id): (r.first_name, r.last_name)
             for r in gov.mask_heroes_by_level(spark, root, roles).collect()}
    assert level[("GUEST", 1)] == (mask, mask) and level[("CLERK", 1)] == ("Ava", mask)
    assert level[("AUDITOR", 1)] == ("Ava", "Stone") and level[("GUEST", 2)][0] is None  # NULL stays NULL


def test_audit_reports_the_roles_that_read_secret_tables(spark, tmp_path):
    root = str(tmp_path)
    as_of = dt.datetime(2026, 6, 29)
    _table(spark, root, "tag_events", [
        (1, TS, "TABLE", 101, "PLANT.CORE.FORMULAS", None, "SECURITY_CLASS", "Top Secret Tier A+++", "SET"),
        (2, TS, "TABLE", 102, "PLANT.CORE.VISITORS", None, "SECURITY_CLASS", "Tier B", "SET"),
        (3, TS, "TABLE", 103, "PLANT.CORE.PATENTS", None, "SECURITY_CLASS", "Top Secret Tier A+++", "SET"),
    ], TAG_SCHEMA)
    obj = "array<struct<objectId:bigint,objectName:string,objectDomain:string>>"
    _table(spark, root, "access_log", [
        ("a", as_of, "MIRA", [(101, "PLANT.CORE.FORMULAS", "Table")]),
        ("b", as_of, "U2", [(102, "PLANT.CORE.VISITORS", "Table")]),
        ("c", as_of, "U3", [(103, "PLANT.CORE.PATENTS", "Table"), (None, "@STAGE", "Stage")]),
        ("d", as_of, "U3", [(101, "PLANT.CORE.FORMULAS", "Table")]),
    ], f"query_id string, query_start_time timestamp_ntz, user_name string, base_objects_accessed {obj}")
    _table(spark, root, "query_log", [
        ("a", "CHEMIST", as_of - dt.timedelta(hours=1)),
        ("b", "PORTER", as_of - dt.timedelta(hours=1)),
        ("c", "LAWYER", as_of - dt.timedelta(minutes=1)),
        ("d", "LAWYER", as_of - dt.timedelta(hours=4)),  # exactly on the bound: excluded
    ], "query_id string, role_name string, start_time timestamp_ntz")
    rows = gov.tagged_access_audit(spark, root).collect()
    assert [(r.role_name, r.table_name) for r in rows] == [("LAWYER", "PLANT.CORE.PATENTS"), ("CHEMIST", "PLANT.CORE.FORMULAS")]


COLS = "employee_id bigint, snapshot_no int, first_name string, last_name string, email string, city string, " \
       "country string, title string, dept string, job_title string, education string"


def test_only_watched_columns_make_changes(spark, tmp_path):
    root = str(tmp_path)
    base = [(i, 0, f"f{i}", f"l{i}", f"e{i}", "Bergen", "NO", "Dr", "Lab", "Chemist", "MSc") for i in range(1, 41)]
    moved = {3: {"city": "Oslo"}, 11: {"dept": "Archive"}, 12: {"dept": "Lab"}, 19: {"job_title": None}, 33: {"education": "PhD", "title": "Prof"}}
    names = [field.split()[0] for field in COLS.split(", ")]
    later = [tuple((dict(zip(names, row)) | {"snapshot_no": 1} | moved.get(row[0], {})).values()) for row in base if row[0] != 40]
    _table(spark, root, "employee_snapshots", base + later, COLS)
    got = sorted((r.employee_id, r.action, r.is_update) for r in hr.employee_change_capture(spark, root).collect())
    assert got == [(11, "DELETE", True), (11, "INSERT", True), (19, "DELETE", True), (19, "INSERT", True), (40, "DELETE", False)]
    assert [tuple(r) for r in hr.employee_has_changes(spark, root).collect()] == [(0, 1, True)]


def test_keyword_files_counted_once_and_header_only_files_skipped(spark, tmp_path):
    root = str(tmp_path)

    def data_file(path, n):
        return [("keyword_stage", path, 1, "id,first_name,last_name,catch_phrase,timestamp")] + [
            ("keyword_stage", path, i + 2, f'{i},A,B,"x, y",2026-01-01 00:00:00') for i in range(n)
        ]

    lines = (
        [("keyword_stage", "b/keywords.csv", 1, "keyword,added_by,note"),
         ("keyword_stage", "b/keywords.csv", 2, "raven,a,n"),
         ("keyword_stage", "b/keywords.csv", 3, "ember,b,n"),
         ("keyword_stage", "b/keywords.csv", 4, "orchid,c,n"),
         ("keyword_stage", "c/keywords.csv", 2, "raven,d,repeated")]
        + data_file("b/week3_data1_raven.csv", 4)
        + data_file("b/week3_data2_ember_orchid.csv", 7)
        + data_file("b/week3_data3_orchid.csv", 2)
        + data_file("b/week3_data4_falcon.csv", 5)
        + data_file("b/week3_data5_raven.csv", 0)
    )
    _table(spark, root, "stage_lines", lines, "stage string, file_path string, line_no bigint, line string")
    got = sorted(tuple(r) for r in stages.keyword_file_counts(spark, root).collect())
    assert got == [("b/week3_data1_raven.csv", 4), ("b/week3_data2_ember_orchid.csv", 7), ("b/week3_data3_orchid.csv", 2)]
    quoted = stages.quoted_csv_parse(spark, root).filter(F.col("file_path") == "b/week3_data3_orchid.csv").first()
    assert quoted.catch_phrase == "x, y" and quoted.event_time == dt.datetime(2026, 1, 1)


def test_results_load_validates_then_loads(spark, tmp_path):
    root = str(tmp_path)
    lines = [("results_stage", "b/1.csv", i + 1, v) for i, v in enumerate(["amber", "", "two,fields", "Cinder "])] + [
        ("results_stage", "b/notes.txt", 1, "free, text")
    ]
    _table(spark, root, "stage_lines", lines, "stage string, file_path string, line_no bigint, line string")
    loaded = sorted((r.line_no, r.result) for r in stages.results_folder_load(spark, root).collect())
    assert loaded == [(1, "amber"), (2, None), (4, "Cinder ")]
    errors = [(r.line_no, r.error, r.fields) for r in stages.results_load_validation(spark, root).collect()]
    assert errors == [(3, "column_count", 2)]
