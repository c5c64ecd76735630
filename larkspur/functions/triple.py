"""One scalar function -- multiply a 64-bit integer by three -- in three forms.

The SQL form is inlined by Catalyst and code-generated; the row-at-a-time
Python form ships each value to a Python worker; the vectorised form ships
Arrow batches and multiplies whole arrays at once.  All three map NULL to
NULL and keep full 64-bit precision.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SQL_FUNCTION_NAME = "triple"

TRIPLE_FUNCTION_DDL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION_NAME}(x BIGINT) RETURNS BIGINT RETURN x * 3"
)


def register_sql_triple(spark: SparkSession) -> str:
    """Register the SQL function ``triple`` for this session and return its name."""
    spark.sql(TRIPLE_FUNCTION_DDL)
    return SQL_FUNCTION_NAME


def _python_triple():
    # Built inside a function so the body ships to Python workers by value:
    # workers need not be able to import this package.
    def triple_row(x):
        return None if x is None else x * 3

    return F.udf(triple_row, LongType(), useArrow=True)


def _vectorized_triple():
    def triple_batch(values: pa.Array) -> pa.Array:
        return pc.multiply_checked(values, pa.scalar(3, type=pa.int64()))

    return F.arrow_udf(triple_batch, LongType())


python_triple = _python_triple()
vectorized_triple = _vectorized_triple()


def sql_triple(value: Column) -> Column:
    """Call the registered SQL function (register it first)."""
    return F.call_function(SQL_FUNCTION_NAME, value)
