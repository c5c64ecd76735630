"""A profile of every column of raw tables, to see gaps, hot values and dirty spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larkspur.operators.common import materialize
from larkspur.sources.tables import read_table

RAW_TABLES = ["employee_snapshots", "heroes", "payment_loads", "payments", "query_log", "tag_events"]
WHITE_SPACE = " \t\n\r"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``table``: its NULLs, distinct values and most frequent value, and for texts their blanks.

    Equal values of a column are counted together before anything is shuffled,
    so a hot value is one row of each task.  The table is read once.
    """
    columns = [F.struct(F.lit(k).alias("position"), F.col(field.name).cast("string").alias("value")) for k, field in enumerate(table.schema)]
    values = table.select(F.inline(F.array(*columns))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("uses"))
    values = materialize(values, f"column-profile-{name}")
    used, blank = F.col("value").isNotNull(), _trimmed(F.col("value")) == ""
    uses = F.col("uses")
    counts = values.groupBy("position").agg(
        F.sum(uses).alias("row_count"), F.sum(F.when(used, 0).otherwise(uses)).alias("nulls"), F.count("value").alias("distinct_values"),
        F.max(F.when(used, uses).otherwise(0)).alias("top_count"), F.sum(F.when(blank, uses).otherwise(0)).alias("blanks"),
        F.sum(F.when(~blank & (_trimmed(F.col("value")) != F.col("value")), uses).otherwise(0)).alias("padded"),
    )
    cleaned = values.filter(~blank).select("position", F.lower(_trimmed(F.col("value"))).alias("value")).distinct()
    cleaned = cleaned.groupBy("position").agg(F.count(F.lit(1)).alias("distinct_cleaned"))
    schema = "position int, table_name string, column_name string, is_text boolean"
    fields = table.sparkSession.createDataFrame([(k, name, f.name, isinstance(f.dataType, StringType)) for k, f in enumerate(table.schema)], schema)
    joined = fields.join(counts, "position", "left").join(cleaned, "position", "left")

    def number(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    return joined.select(
        "table_name", "column_name", *(number(column).alias(column) for column in ("row_count", "nulls", "distinct_values", "top_count")),
        *(F.when(F.col("is_text"), number(column)).alias(column) for column in ("blanks", "padded", "distinct_cleaned")),
    )


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profiles of all raw tables."""
    return reduce(DataFrame.unionByName, (column_profile(read_table(spark, root, name), name) for name in RAW_TABLES))


_TEXTS = {
    "employee_snapshots": "first_name last_name email city country title dept job_title education",
    "heroes": "first_name last_name hero_name email home_city",
    "payment_loads": "",
    "payments": "payment_date card_type",
    "query_log": "query_id query_text query_type user_name role_name warehouse_name warehouse_size execution_status",
    "tag_events": "domain object_name column_name tag_name tag_value action",
}
_OTHERS = {
    "employee_snapshots": "employee_id snapshot_no",
    "heroes": "hero_id",
    "payment_loads": "payment_id loaded_at",
    "payments": "id amount_spent",
    "query_log": "start_time end_time rows_produced bytes_scanned",
    "tag_events": "tag_event_id event_time object_id",
}


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    trimmed = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"
    text = f"""COUNT(*) FILTER (WHERE {trimmed} = ''), COUNT(*) FILTER (WHERE {trimmed} <> '' AND {trimmed} <> {column}),
       COUNT(DISTINCT lower({trimmed})) FILTER (WHERE {trimmed} <> '')"""
    return f"""
SELECT '{table}', '{column}', COUNT(*), COUNT(*) - COUNT({column}), COUNT(DISTINCT {column}),
       COALESCE((SELECT COUNT(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY n DESC LIMIT 1), 0),
       {text if is_text else 'NULL, NULL, NULL'}
FROM {table}"""


RAW_COLUMN_PROFILE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(_profile_sql(table, column, columns is _TEXTS) for columns in (_TEXTS, _OTHERS) for table in columns for column in columns[table].split())
    + ") AS t(table_name, column_name, row_count, nulls, distinct_values, top_count, blanks, padded, distinct_cleaned)"
)
