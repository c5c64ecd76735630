"""Payment and UDF jobs against reference SQL, plus parsing and precision edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_payment_timestamp
from larkspur.functions.triple import python_triple, register_sql_triple, sql_triple, vectorized_triple
from larkspur.plans import payments as pay
from larkspur.plans import udfs
from tests.oracle import assert_same

CASES = [
    (pay.payments_typed, pay.PAYMENTS_TYPED_SQL),
    (pay.payments_unparsed_dates, pay.PAYMENTS_UNPARSED_DATES_SQL),
    (pay.payment_date_bounds, pay.PAYMENT_DATE_BOUNDS_SQL),
    (pay.weekly_payment_totals, pay.WEEKLY_PAYMENT_TOTALS_SQL),
    (pay.payments_dedup, pay.PAYMENTS_DEDUP_SQL),
    (pay.weekly_totals_by_card, pay.WEEKLY_TOTALS_BY_CARD_SQL),
    (udfs.triple_sql_udf, udfs.TRIPLE_SQL_UDF_SQL),
    (udfs.triple_python_udf, udfs.TRIPLE_PYTHON_UDF_SQL),
    (udfs.triple_vectorized_udf, udfs.TRIPLE_VECTORIZED_UDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_date_layouts(spark):
    texts = ["2021-01-01 10:11:12", "2021-01-01", "1/5/2021", "01/05/2021", " 2021-01-01", "2021-02-30",
             "13/45/2025", "N/A", "", None, "2021-01-01 24:00:00", "2021-01-01 23:59:60", "2021-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_payment_timestamp(F.col("s")).alias("ts")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 10, 11, 12), dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 5),
                   dt.datetime(2021, 1, 5)] + [None] * 9


def test_weeks_start_on_monday_and_bounds_are_checked(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(
        [(1, "2021-01-01", "visa", Decimal("10")), (2, "1/3/2021", "VISA ", Decimal("5")),
         (3, "2021-01-04 00:00:00", None, Decimal("1"))],
        "id bigint, payment_date string, card_type string, amount_spent decimal(12,2)",
    ).write.parquet(f"{root}/payments.parquet")
    weeks = [(r.payment_date, float(r.amount)) for r in pay.weekly_payment_totals(spark, root).collect()]
    assert weeks == [(dt.date(2020, 12, 28), 15.0), (dt.date(2021, 1, 4), 1.0)]
    mid = pay.weekly_payment_totals(spark, root, min_date="2021-01-01", max_date="2021-01-31").collect()
    assert [r.payment_date for r in mid] == [dt.date(2021, 1, 4)]
    with pytest.raises(ValueError):
        pay.weekly_payment_totals(spark, root, min_date="2021-02-01", max_date="2021-01-01")


def test_three_forms_agree_above_two_to_the_53(spark):
    register_sql_triple(spark)
    big = 2**53 + 1
    df = spark.createDataFrame([(big,), (None,), (-5,), (0,)], "x bigint")
    out = df.select(
        sql_triple(F.col("x")).alias("a"), python_triple(F.col("x")).alias("b"), vectorized_triple(F.col("x")).alias("c")
    ).collect()
    assert [(r.a, r.b, r.c) for r in out] == [(3 * big,) * 3, (None,) * 3, (-15,) * 3, (0,) * 3]
