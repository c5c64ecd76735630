"""Reading folders of real CSV files by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_csv_folder(spark: SparkSession, folder: str, fields: str, line_break: str = "\n") -> DataFrame:
    """All records of the CSV files in ``folder``, with field i of a record as field i of the DDL text ``fields``.

    Every file starts with a header line, which is skipped whatever it says.
    Texts in double quotes may hold commas, line breaks and doubled quotes, and
    keep their case and blanks.  An empty text stays an empty text; an empty
    number is NULL.  A record that does not fit the fields fails the job.

    A file is read by one task, because only its beginning tells which line
    breaks stand inside quotes; so large loads should come as many files.
    """
    schema = StructType.fromDDL(fields)
    records = spark.read.csv(
        folder, schema=schema, header=True, enforceSchema=True, multiLine=True, escape='"', lineSep=line_break, mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, recursiveFileLookup=True,
    )
    texts = {field.name: F.coalesce(field.name, F.lit("")) for field in schema if isinstance(field.dataType, StringType)}
    return records.withColumns(texts)
