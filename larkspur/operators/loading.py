"""Validating and loading staged CSV lines into typed tables.

Parsing works on stage lines, so each line keeps its identity
(file_path, line_no) through validation, quarantine and load.  Loads append
to Parquet targets; a load is re-runnable because an incremental run only
counts once its file list is committed to the load history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.functions.dates import parse_iso_datetime
from larkspur.functions.text import field_count, strip_carriage_return
from larkspur.sources.stage import file_listing, read_stage_folder, scan_stage

# A file larger than this many bytes is loaded by the "small" job, others by "xsmall".
SIZE_THRESHOLD_BYTES = 10_240
SMALL = "small"
XSMALL = "xsmall"

DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


# ---------------------------------------------------------------- one-field files

def single_field_errors(lines: DataFrame) -> DataFrame:
    """Lines with more than one comma-separated field: (file_path, line_no, error, fields)."""
    n = field_count(F.col("line"))
    return lines.filter(n > 1).select(
        "file_path", "line_no", F.lit("column_count").alias("error"), n.alias("fields")
    )


def single_field_rows(lines: DataFrame) -> DataFrame:
    """Lines with exactly one field, loaded as ``result`` (empty text is NULL)."""
    return lines.filter(field_count(F.col("line")) == 1).select(
        "file_path", "line_no", F.nullif(F.col("line"), F.lit("")).alias("result")
    )


# ---------------------------------------------------------------- transaction files

def parse_transactions(data_lines: DataFrame) -> DataFrame:
    """Parse ``date_time,trans_amount`` lines; adds the typed fields and ``ok``.

    A trailing carriage return is dropped first.  A line is ok when it has
    exactly two fields, a ``yyyy-MM-dd HH:mm:ss`` time and a decimal amount.
    """
    body = strip_carriage_return(F.col("line"))
    first = F.split_part(body, F.lit(","), F.lit(1))
    second = F.split_part(body, F.lit(","), F.lit(2))
    date_time = parse_iso_datetime(first)
    amount = F.when(second.rlike(DECIMAL_NUMBER), second.cast("double"))
    parsed = data_lines.withColumn("date_time", date_time).withColumn("trans_amount", amount)
    return parsed.withColumn(
        "ok", (field_count(body) == 2) & F.col("date_time").isNotNull() & F.col("trans_amount").isNotNull()
    )


def size_classes(listing: DataFrame, threshold: int = SIZE_THRESHOLD_BYTES) -> DataFrame:
    """Adds ``size_class``: 'small' above ``threshold`` bytes, else 'xsmall'."""
    return listing.withColumn(
        "size_class", F.when(F.col("size_bytes") > threshold, F.lit(SMALL)).otherwise(F.lit(XSMALL))
    )


def size_routed_load(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    quarantine: str,
    threshold: int = SIZE_THRESHOLD_BYTES,
) -> DataFrame:
    """Load every file of ``lines`` (header on line 1) into ``target``, one job per size class.

    Files are listed with their byte sizes and classed; each class is then
    parsed and appended by its own job (named in the job description).  Lines
    that do not parse are appended to ``quarantine``.  Returns the load
    summary as a one-row DataFrame: files_processed, files_via_xsmall,
    files_via_small and rows_in_table (the whole target after the load).
    """
    listing = size_classes(file_listing(lines), threshold).select("file_path", "size_class")
    for size_class in (XSMALL, SMALL):
        spark.sparkContext.setJobDescription(f"size-routed load: {size_class} files")
        files = listing.filter(F.col("size_class") == size_class).select("file_path")
        data = lines.filter(F.col("line_no") > 1).join(files, "file_path", "left_semi")
        parsed = parse_transactions(data).withColumn("size_class", F.lit(size_class))
        parsed = parsed.persist()
        parsed.filter("ok").select("file_path", "line_no", "size_class", "date_time", "trans_amount").write.mode(
            "append"
        ).parquet(target)
        parsed.filter(~F.col("ok")).select("file_path", "line_no", "line", "size_class").write.mode("append").parquet(
            quarantine
        )
        parsed.unpersist()
    spark.sparkContext.setJobDescription(None)
    rows_in_table = spark.read.parquet(target).agg(F.count(F.lit(1))).scalar()
    return listing.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.count_if(F.col("size_class") == XSMALL).alias("files_via_xsmall"),
        F.count_if(F.col("size_class") == SMALL).alias("files_via_small"),
    ).withColumn("rows_in_table", rows_in_table)


# ---------------------------------------------------------------- incremental loads

def _missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "does not exist" in str(err)


class IncrementalLoad:
    """Load only files not loaded before, exactly once across stops and restarts.

    State lives under ``state_dir``: ``history`` (file_path, run_id) records
    committed runs and ``target/run_id=<id>`` holds each run's rows.  A run
    writes its rows first (overwriting its own folder, so a retry is
    harmless) and then appends its file list to the history; that append is
    the commit.  Readers see only committed runs, so a run stopped before its
    commit leaves nothing visible and its files are loaded by the next run.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.history_path = f"{state_dir}/history"
        self.target_path = f"{state_dir}/target"
        self.quarantine_path = f"{state_dir}/quarantine"

    def history(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.history_path)
        except AnalysisException as err:  # no run has committed yet
            if not _missing_path(err):
                raise
            return self.spark.createDataFrame([], "file_path string, run_id string")

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Files of ``lines`` that no committed run has loaded."""
        files = lines.select("file_path").distinct()
        return files.join(self.history().select("file_path"), "file_path", "left_anti")

    def write_run(self, lines: DataFrame, run_id: str) -> DataFrame:
        """Parse and write the pending files' rows under this run; returns the file list.

        A committed run keeps its rows: its id cannot be used again.
        """
        if not self.history().filter(F.col("run_id") == run_id).isEmpty():
            raise ValueError(f"run {run_id} is already committed")
        pending = self.pending_files(lines)
        pending = pending.persist()
        data = lines.filter(F.col("line_no") > 1).join(pending, "file_path", "left_semi")
        parsed = parse_transactions(data).persist()
        parsed.filter("ok").select("file_path", "line_no", "date_time", "trans_amount").write.mode(
            "overwrite"
        ).parquet(f"{self.target_path}/run_id={run_id}")
        parsed.filter(~F.col("ok")).select("file_path", "line_no", "line").write.mode("overwrite").parquet(
            f"{self.quarantine_path}/run_id={run_id}"
        )
        parsed.unpersist()
        return pending

    def commit_run(self, files: DataFrame, run_id: str) -> None:
        files.select("file_path", F.lit(run_id).alias("run_id")).write.mode("append").parquet(self.history_path)
        files.unpersist()

    def run(self, lines: DataFrame, run_id: str) -> None:
        """One complete run: load pending files, then commit them."""
        self.commit_run(self.write_run(lines, run_id), run_id)

    def loaded(self) -> DataFrame:
        """Rows of committed runs only."""
        committed = self.history().select("run_id").distinct()
        columns = "file_path string, line_no bigint, date_time timestamp_ntz, trans_amount double"
        try:
            # With its type given, a run id like 001 is not taken for a number.
            rows = self.spark.read.schema(f"{columns}, run_id string").parquet(self.target_path)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
            return self.spark.createDataFrame([], columns)
        return rows.join(committed, "run_id", "left_semi").select(
            "file_path", "line_no", "date_time", "trans_amount"
        )


# ---------------------------------------------------------------- CSV files in a folder

def load_csv_positional(
    spark: SparkSession,
    root: str,
    target_schema: str,
    target: str,
    header: bool = False,
    pattern: str | None = None,
) -> None:
    """Append the CSV files under ``root`` to ``target``, field i to column i.

    The header (when present) is skipped, not matched.  A row that does not fit
    the schema fails the whole load (``FAILFAST``); the append is one job, so a
    failed load commits nothing.  Every column stays in the plan, because CSV
    column pruning would skip the very fields that fail to parse.
    """
    options = {"mode": "FAILFAST", "header": str(header).lower(), "enforceSchema": "true"}
    rows = scan_stage(spark, root, "csv", options, target_schema, pattern)
    columns = [c for c in rows.columns if c != "file_path"]
    rows.select(*columns).write.mode("append").parquet(target)


def validate_csv(spark: SparkSession, root: str, target_schema: str, header: bool = False) -> DataFrame:
    """Dry run of :func:`load_csv_positional`: one row per line that would fail, nothing written.

    Lines are read with their file and 1-based line number and parsed with
    ``from_csv`` against the target columns as text.  The parser's corrupt-record
    column flags lines with too few or too many fields ('column_count'); a field
    that does not convert to its column type is a 'conversion' error.  Returns
    (file_path, line_no, error, line).
    """
    schema = StructType.fromDDL(target_schema)
    lines = read_stage_folder(spark, root, "validate")
    if header:
        lines = lines.filter(F.col("line_no") > 1)
    as_text = ", ".join(f"`{f.name}` string" for f in schema.fields) + ", `_corrupt` string"
    parsed = lines.withColumn(
        "_f", F.from_csv(F.col("line"), as_text, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    )
    converts = F.lit(True)
    for f in schema.fields:
        value = F.col(f"_f.{f.name}")
        converts = converts & (value.isNull() | value.try_cast(f.dataType).isNotNull())
    error = F.when(F.col("_f._corrupt").isNotNull(), F.lit("column_count")).when(~converts, F.lit("conversion"))
    return parsed.select("file_path", "line_no", error.alias("error"), "line").filter(F.col("error").isNotNull())
