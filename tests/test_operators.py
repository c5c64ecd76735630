"""General operators on made-up rows: numbering, top-k, broadcast bound, policy binding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators.common import global_row_number, top_k_distinct


def test_global_numbering_with_a_hot_leading_key(spark):
    # a third of the rows share one timestamp; ties are broken by id
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, ts bigint")
    got = global_row_number(df, [F.col("ts"), F.col("id")], "n", "test-numbering", partitions=7)
    out = [(r.ts, r.id, r.n) for r in got.collect()]
    expected = sorted((ts, i) for i, ts in rows)
    assert sorted(out, key=lambda r: r[2]) == [(ts, i, k + 1) for k, (ts, i) in enumerate(expected)]


def test_global_numbering_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1)], "id bigint, v bigint")
    got = global_row_number(df, [F.col("v").asc_nulls_last(), F.col("id")], "n", "test-nulls", partitions=2)
    assert [r.id for r in got.orderBy("n").collect()] == [3, 2, 1]


def test_top_k_distinct_with_many_copies(spark):
    # query "z" is newest and re-delivered 50 times
    rows = [("z", 100)] * 50 + [(f"q{i}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "query_id string, t bigint")
    top = top_k_distinct(df, "query_id", [F.col("t").desc(), F.col("query_id")], 3).orderBy("rank").collect()
    assert [(r.rank, r.query_id) for r in top] == [(1, "z"), (2, "q19"), (3, "q18")]


def test_top_k_distinct_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1)], "query_id string, t bigint")
    assert top_k_distinct(df, "query_id", [F.col("t").desc()], 5).count() == 1
