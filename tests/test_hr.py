"""HR snapshot jobs: reference SQL, the merge law and change-capture edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators.changes import load_by_name, merge_changes, multiset_changes
from larkspur.plans import hr
from tests.oracle import assert_same, spark_rows

CASES = [
    (hr.employee_schema_inference, hr.EMPLOYEE_SCHEMA_INFERENCE_SQL),
    (hr.employee_field_preview, hr.EMPLOYEE_FIELD_PREVIEW_SQL),
    (hr.employee_change_capture, hr.EMPLOYEE_CHANGE_CAPTURE_SQL),
    (hr.employee_table_changes, hr.EMPLOYEE_TABLE_CHANGES_SQL),
    (hr.employee_has_changes, hr.EMPLOYEE_HAS_CHANGES_SQL),
    (hr.employee_merge_apply, hr.EMPLOYEE_MERGE_APPLY_SQL),
    (hr.employee_scd2_history, hr.EMPLOYEE_SCD2_HISTORY_SQL),
    (hr.employee_duplicate_keys, hr.EMPLOYEE_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


SCHEMA = "id bigint, dept string, title string"


def test_update_revert_insert_delete_and_duplicates(spark):
    old = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y"), (3, None, "z"), (4, "d", "w"), (5, "e", "v"), (5, "e", "v")], SCHEMA
    )
    new = spark.createDataFrame(
        # 1 unchanged, 2 updated, 3 NULL->value, 4 deleted, 5 loses one duplicate, 6 inserted
        [(1, "a", "x"), (2, "B", "y"), (3, "c", "z"), (5, "e", "v"), (6, "f", "u")], SCHEMA
    )
    got = sorted(spark_rows(multiset_changes(old, new, "id", ["id", "dept", "title"]))[1], key=repr)
    assert got == sorted([
        (2, "b", "y", "DELETE", True), (2, "B", "y", "INSERT", True),
        (3, None, "z", "DELETE", True), (3, "c", "z", "INSERT", True),
        (4, "d", "w", "DELETE", False),
        (5, "e", "v", "DELETE", True),
        (6, "f", "u", "INSERT", False),
    ], key=repr)


def test_reverted_update_yields_nothing(spark):
    old = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    assert multiset_changes(old, old, "id", ["id", "dept", "title"]).count() == 0


def test_merge_law_rebuilds_new_snapshot(spark):
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (2, "b", "y"), (3, None, None)], SCHEMA)
    new = spark.createDataFrame([(1, "a", "X"), (2, "b", "y"), (4, "n", None)], SCHEMA)
    cols = ["id", "dept", "title"]
    merged = merge_changes(old, multiset_changes(old, new, "id", cols), "id", cols)
    assert sorted(spark_rows(merged)[1], key=repr) == sorted(spark_rows(new)[1], key=repr)


def test_merge_rejects_delete_without_row(spark):
    old = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    bad = spark.createDataFrame([(9, "z", "z", "DELETE")], SCHEMA + ", action string")
    with pytest.raises(Exception):
        merge_changes(old, bad, "id", ["id", "dept", "title"]).collect()


def test_load_by_name_ignores_case_and_order(spark):
    from pyspark.sql.types import StructType

    src = spark.createDataFrame([("d1", 7, "extra")], "DEPT string, ID bigint, other string")
    out = load_by_name(src, StructType.fromDDL("id bigint, dept string, title string"))
    assert out.columns == ["id", "dept", "title"]
    assert out.collect()[0].asDict() == {"id": 7, "dept": "d1", "title": None}


def test_load_by_name_rejects_ambiguous_columns(spark):
    from pyspark.sql.types import StructType

    src = spark.createDataFrame([(1, 2)], "id bigint, ID bigint")
    with pytest.raises(ValueError):
        load_by_name(src, StructType.fromDDL("id bigint"))


def test_change_stream_read_consume_and_empty_after(spark, tmp_path):
    from larkspur.operators.changes import SnapshotChangeStream

    snaps = {
        0: spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA),
        1: spark.createDataFrame([(1, "a", "X"), (2, "b", "y")], SCHEMA),
    }
    stream = SnapshotChangeStream(spark, str(tmp_path / "s"), "id", ["id", "dept", "title"], start=0)
    assert stream.has_changes(snaps.get, 1) and stream.offset() == 0  # reading leaves the offset
    delta = stream.consume(snaps.get, 1)
    assert sorted((r.id, r.title, r.action) for r in delta.collect()) == [(1, "X", "INSERT"), (1, "x", "DELETE")]
    assert stream.offset() == 1 and not stream.has_changes(snaps.get, 1)  # the next read is empty
    # a run that stops before it saves its offset leaves changes that nobody reads
    delta.write.parquet(str(tmp_path / "s" / "delta" / "range=1-2"))
    assert stream.delta().count() == 2
