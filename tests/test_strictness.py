"""Input that looks right at first sight: trailing line breaks, half-valid JSON, second spellings, repeated runs.

All rows are made up for the tests; the malformed ones are so on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_iso_date, parse_payment_timestamp
from larkspur.operators.loading import parse_transactions
from larkspur.plans import governance, payments, stages
from larkspur.sources.documents import invalid_documents, parse_documents
from larkspur.sources.stage import matching_path

TAGS = (
    "tag_event_id bigint, event_time timestamp_ntz, domain string, object_id bigint, object_name string, "
    "column_name string, tag_name string, tag_value string, action string"
)


def _table(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", " "])
def test_nothing_may_follow_a_value(spark, end):
    texts = spark.createDataFrame([("2025-01-06" + end, "2025-01-06 10:00:00,5" + end, "a/b.csv" + end)], "day string, line string, file_path string")
    row = texts.select(parse_iso_date(F.col("day")), parse_payment_timestamp(F.col("day")), matching_path(r"a/.*\.csv")).first()
    assert list(row) == [None, None, False]
    if end in ("\n", " "):
        lines = texts.select("file_path", F.lit(2).cast("bigint").alias("line_no"), "line")
        assert not parse_transactions(lines).first().ok


def test_json_documents_hold_one_value(spark):
    good = ["[1]", " {} ", '{"a": 1, "a": 2}', '"x"', "null", '[{"b": [1, 2]}]']
    bad = ["", " ", "[1] x", "[1][2]", "1, 2", '1],["', "{", '{"a" 1}', None]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id int, body string")
    assert {r.doc_id for r in parse_documents(docs).collect()} == set(range(len(good)))
    assert {r.doc_id for r in invalid_documents(docs).collect()} == set(range(len(good), len(good + bad)))


def test_documents_beyond_the_parser_fail_by_name(spark):
    def bodies(*texts: str):
        return spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id int, body string")

    shallow = bodies("[" * 900 + "]" * 900, "[]," * 2000, '["' + "[" * 2000 + '"]')
    assert {r.doc_id for r in invalid_documents(shallow).collect()} == {1}
    for job in (parse_documents, invalid_documents):
        with pytest.raises(Exception, match="nests deeper"):
            job(bodies("[" * 1001 + "]" * 1001)).select("doc_id").collect()


def test_run_ids_that_look_like_numbers_keep_their_rows(spark, sf0001, tmp_path):
    assert stages.incremental_txn_load(spark, sf0001, state_dir=str(tmp_path), run_id="001").count() > 0


def test_loading_again_keeps_what_was_loaded(spark, sf0001, tmp_path):
    first = stages.incremental_txn_load(spark, sf0001, state_dir=str(tmp_path)).count()
    assert first > 0
    assert stages.incremental_txn_load(spark, sf0001, state_dir=str(tmp_path)).count() == first
    stages.incremental_txn_load(spark, sf0001, state_dir=str(tmp_path), run_id="mine")
    assert stages.incremental_txn_load(spark, sf0001, state_dir=str(tmp_path)).count() == first


def test_weekly_bounds_are_dates(spark, sf0001):
    with pytest.raises(ValueError):
        payments.weekly_payment_totals(spark, sf0001, min_date="2099-01-01")
    with pytest.raises(ValueError):
        payments.weekly_payment_totals(spark, sf0001, max_date=dt.date(1999, 1, 1))
    assert payments.weekly_payment_totals(spark, sf0001, "2025-9-01", "2025-10-01").count() == 5


def test_quoted_empty_fields_are_texts(spark, tmp_path):
    lines = [("keyword_stage", "b/week3_data1.csv", 2, '1,"",,"a ""b"", c",2026-01-01 00:00:00')]
    _table(spark, str(tmp_path), "stage_lines", lines, "stage string, file_path string, line_no bigint, line string")
    row = stages.quoted_csv_parse(spark, str(tmp_path)).first()
    assert (row.first_name, row.last_name, row.catch_phrase) == ("", None, 'a "b", c')


def test_reads_of_a_renamed_table_count_once(spark, tmp_path):
    root, day = str(tmp_path), dt.datetime(2026, 1, 1)
    _table(spark, root, "tag_events", [(k, day, "TABLE", 7, name, None, "SECURITY_CLASS", "Tier B", "SET") for k, name in enumerate(["OLD", "NEW"])], TAGS)
    _table(spark, root, "query_log", [("q", "R")], "query_id string, role_name string")
    objects = "array<struct<objectId:bigint,objectName:string,objectDomain:string>>"
    _table(spark, root, "access_log", [("q", day, "U", [(7, "NEW", "Table")])], f"query_id string, query_start_time timestamp_ntz, user_name string, base_objects_accessed {objects}")
    assert [tuple(r) for r in governance.role_class_access_matrix(spark, root).collect()] == [("R", "tier b", 1)]
