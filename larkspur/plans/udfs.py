"""The triple function applied to every query's row count, in its three forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.triple import python_triple, register_sql_triple, sql_triple, vectorized_triple
from larkspur.sources.tables import read_table

TRIPLE_SQL = "SELECT query_id, rows_produced, rows_produced * 3 AS tripled FROM query_log"
TRIPLE_SQL_UDF_SQL = TRIPLE_SQL
TRIPLE_PYTHON_UDF_SQL = TRIPLE_SQL
TRIPLE_VECTORIZED_UDF_SQL = TRIPLE_SQL


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_log").select("query_id", "rows_produced")


def triple_sql_udf(spark: SparkSession, root: str) -> DataFrame:
    """Row counts tripled by a registered SQL function (inlined, code-generated)."""
    register_sql_triple(spark)
    return _rows(spark, root).withColumn("tripled", sql_triple(F.col("rows_produced")))


def triple_python_udf(spark: SparkSession, root: str) -> DataFrame:
    """Row counts tripled by a row-at-a-time Python function."""
    return _rows(spark, root).withColumn("tripled", python_triple(F.col("rows_produced")))


def triple_vectorized_udf(spark: SparkSession, root: str) -> DataFrame:
    """Row counts tripled by a vectorised function over Arrow batches."""
    return _rows(spark, root).withColumn("tripled", vectorized_triple(F.col("rows_produced")))
