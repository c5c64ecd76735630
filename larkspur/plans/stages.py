"""Jobs over staged text files (the ``stage_lines`` table or a folder read as lines).

Three stages appear: ``results_stage`` (headerless one-field CSV files),
``keyword_stage`` (keyword lists and quoted CSV data files) and ``txn_stage``
(transaction CSV files of varied sizes and line endings).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_iso_datetime
from larkspur.functions.text import field, field_count, first_field, strip_carriage_return
from larkspur.operators.common import write_table
from larkspur.operators.compaction import compact_files
from larkspur.operators.loading import (
    IncrementalLoad,
    parse_transactions,
    single_field_errors,
    single_field_rows,
    size_routed_load,
)
from larkspur.session import new_run_dir
from larkspur.sources.stage import file_listing, file_name, matching_path, stage_files
from larkspur.sources.tables import read_table

TABLE = "stage_lines"
RESULTS = "results_stage"
KEYWORDS = "keyword_stage"
TXN = "txn_stage"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# ---------------------------------------------------------------- listing

STAGE_FILE_LISTING_SQL = """
SELECT stage, file_path, CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes, COUNT(*) AS line_count
FROM stage_lines GROUP BY 1, 2
"""


def stage_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every staged file with its byte size and line count."""
    return file_listing(_lines(spark, root))


# ---------------------------------------------------------------- one-field results files

RESULTS_LOAD_VALIDATION_SQL = """
SELECT file_path, line_no, 'column_count' AS error,
       CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS fields
FROM stage_lines
WHERE stage = 'results_stage' AND suffix(file_path, '.csv')
  AND length(line) - length(replace(line, ',', '')) + 1 > 1
"""


def results_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the results load: every line that would fail, nothing written."""
    return single_field_errors(stage_files(_lines(spark, root), RESULTS, ".csv"))


RESULTS_FOLDER_LOAD_SQL = """
SELECT file_path, line_no, NULLIF(line, '') AS result
FROM stage_lines
WHERE stage = 'results_stage' AND suffix(file_path, '.csv')
  AND length(line) - length(replace(line, ',', '')) = 0
"""


def results_folder_load(spark: SparkSession, root: str) -> DataFrame:
    """List, validate, then load the results stage's CSV files into a one-column table.

    Lines with more than one field go to the quarantine table; the others are
    appended to the target, which is returned.
    """
    run = new_run_dir(spark, "results_folder_load")
    lines = stage_files(_lines(spark, root), RESULTS, ".csv")
    listing = file_listing(lines)
    write_table(listing, f"{run}/listing")
    write_table(single_field_errors(lines), f"{run}/quarantine")
    spark.createDataFrame([], "file_path string, line_no bigint, result string").write.mode("overwrite").parquet(
        f"{run}/target"
    )
    single_field_rows(lines).write.mode("append").parquet(f"{run}/target")
    return spark.read.parquet(f"{run}/target")


# ---------------------------------------------------------------- transaction files

POSITIONAL_FIELDS_SQL = r"""
WITH l AS (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS body
           FROM stage_lines WHERE stage = 'txn_stage' AND suffix(file_path, '.csv') AND line_no > 1)
SELECT file_path, line_no,
       NULLIF(split_part(body, ',', 1), '') AS c1,
       CASE WHEN length(body) - length(replace(body, ',', '')) >= 1 THEN NULLIF(split_part(body, ',', 2), '') END AS c2,
       CASE WHEN length(body) - length(replace(body, ',', '')) >= 2 THEN NULLIF(split_part(body, ',', 3), '') END AS c3
FROM l
"""


def positional_fields(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines as untyped positional fields c1..c3 (NULL when absent or empty)."""
    lines = stage_files(_lines(spark, root), TXN, ".csv").filter(F.col("line_no") > 1)
    body = strip_carriage_return(F.col("line"))
    return lines.select(
        "file_path", "line_no", field(body, 1).alias("c1"), field(body, 2).alias("c2"), field(body, 3).alias("c3")
    )


TXN_FILE_PATTERN = r"txn/.*/2026-04-0[1-7]_[0-9]+\.csv"

FILE_PATTERN_SELECT_SQL = f"""
SELECT file_path, line_no, line FROM stage_lines
WHERE stage = 'txn_stage' AND regexp_full_match(file_path, '{TXN_FILE_PATTERN}') AND line_no > 1
"""


def file_pattern_select(spark: SparkSession, root: str, pattern: str = TXN_FILE_PATTERN) -> DataFrame:
    """Data lines of the transaction files whose whole path matches ``pattern``."""
    lines = stage_files(_lines(spark, root), TXN).filter(matching_path(pattern) & (F.col("line_no") > 1))
    return lines.select("file_path", "line_no", "line")


_TXN_PARSED_SQL = r"""
WITH files AS (SELECT file_path, SUM(octet_length(encode(line)) + 1) AS size_bytes
               FROM stage_lines WHERE stage = 'txn_stage' AND suffix(file_path, '.csv') GROUP BY 1),
l AS (SELECT s.file_path, s.line_no, regexp_replace(s.line, '\r$', '') AS body,
             CASE WHEN f.size_bytes > 10240 THEN 'small' ELSE 'xsmall' END AS size_class
      FROM stage_lines s JOIN files f USING (file_path)
      WHERE s.stage = 'txn_stage' AND s.line_no > 1),
p AS (SELECT file_path, line_no, size_class, body,
             CASE WHEN regexp_full_match(split_part(body, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN TRY_STRPTIME(split_part(body, ',', 1), '%Y-%m-%d %H:%M:%S') END AS date_time,
             CASE WHEN regexp_full_match(split_part(body, ',', 2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN CAST(split_part(body, ',', 2) AS DOUBLE) END AS trans_amount
      FROM l),
ok AS (SELECT * FROM p WHERE length(body) - length(replace(body, ',', '')) = 1
                         AND date_time IS NOT NULL AND trans_amount IS NOT NULL)
"""

TXN_SIZE_ROUTED_LOAD_SQL = _TXN_PARSED_SQL + "SELECT file_path, line_no, size_class, date_time, trans_amount FROM ok"
INCREMENTAL_TXN_LOAD_SQL = _TXN_PARSED_SQL + "SELECT file_path, line_no, date_time, trans_amount FROM ok"
TXN_DAILY_AMOUNTS_SQL = _TXN_PARSED_SQL + """
SELECT CAST(date_time AS DATE) AS day, COUNT(*) AS transactions, SUM(trans_amount) AS total_amount,
       MAX(trans_amount) AS max_amount
FROM ok GROUP BY 1
"""
TXN_LOAD_SUMMARY_SQL = _TXN_PARSED_SQL + """
SELECT COUNT(*) AS files_processed,
       COUNT(*) FILTER (WHERE size_bytes <= 10240) AS files_via_xsmall,
       COUNT(*) FILTER (WHERE size_bytes > 10240) AS files_via_small,
       (SELECT COUNT(*) FROM ok) AS rows_in_table
FROM files
"""


def _txn_lines(spark: SparkSession, root: str) -> DataFrame:
    return stage_files(_lines(spark, root), TXN, ".csv")


def _txn_load(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, "txn_size_routed_load")
    summary = size_routed_load(spark, _txn_lines(spark, root), f"{run}/target", f"{run}/quarantine")
    return run, write_table(summary, f"{run}/summary")


def txn_size_routed_load(spark: SparkSession, root: str) -> DataFrame:
    """Class the transaction files by size and load each class as its own job."""
    run, _ = _txn_load(spark, root)
    return spark.read.parquet(f"{run}/target")


def txn_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary of a size-routed load into an empty target, as one row."""
    _, summary = _txn_load(spark, root)
    return summary


def txn_daily_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, total and largest amount of the loaded transactions."""
    loaded = txn_size_routed_load(spark, root)
    return loaded.groupBy(F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("trans_amount").alias("total_amount"),
        F.max("trans_amount").alias("max_amount"),
    )


def incremental_txn_load(spark: SparkSession, root: str, state_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load transaction files not loaded by an earlier run into the target; return all loaded rows.

    ``state_dir`` holds the load history and the target; a new one is used
    when not given.  Running again with the same ``state_dir`` loads only
    files that appeared since.  Each run has an id of its own, a new one by
    default; the id of a committed run is refused.
    """
    loader = IncrementalLoad(spark, state_dir or new_run_dir(spark, "incremental_txn_load"))
    loader.run(_txn_lines(spark, root), run_id or uuid.uuid4().hex)
    return loader.loaded()


# ---------------------------------------------------------------- keyword files

FILE_ROW_NUMBERS_SQL = """
SELECT file_path AS filename, line_no - 1 AS file_row_number, split_part(line, ',', 1) AS id
FROM stage_lines WHERE stage = 'keyword_stage' AND contains(file_path, 'week3_data') AND line_no > 1
"""


def file_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each data row of the keyword-stage data files with its file and 1-based row number."""
    lines = stage_files(_lines(spark, root), KEYWORDS).filter(
        F.col("file_path").contains("week3_data") & (F.col("line_no") > 1)
    )
    return lines.select(
        F.col("file_path").alias("filename"),
        (F.col("line_no") - 1).alias("file_row_number"),
        first_field(F.col("line")).alias("id"),
    )


KEYWORD_FILE_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT split_part(line, ',', 1) AS keyword FROM stage_lines
           WHERE stage = 'keyword_stage' AND split_part(file_path, '/', -1) = 'keywords.csv' AND line_no > 1
             AND split_part(line, ',', 1) <> ''),
f AS (SELECT file_path, COUNT(*) AS n FROM stage_lines
      WHERE stage = 'keyword_stage' AND contains(file_path, 'week3_data') AND line_no > 1 GROUP BY 1)
SELECT file_path AS filename, n AS number_of_rows FROM f
WHERE EXISTS (SELECT 1 FROM k WHERE contains(f.file_path, k.keyword))
"""


def keyword_list(lines: DataFrame) -> DataFrame:
    """Distinct non-empty keywords: first field of data lines of every keywords.csv."""
    kw = lines.filter((file_name(F.col("file_path")) == "keywords.csv") & (F.col("line_no") > 1)).select(
        first_field(F.col("line")).alias("keyword")
    )
    return kw.filter(F.col("keyword") != "").distinct()


def files_containing_keywords(files: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows of ``files`` whose ``file_path`` contains any keyword (case-sensitive).

    Each file appears once however many keywords it contains.  Keywords are
    joined on equality with every substring of the path of a keyword's length,
    so no path is compared with every keyword.
    """
    lengths = [r[0] for r in keywords.select(F.length("keyword")).distinct().collect()]
    spans = files.select(
        "file_path", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len")
    ).filter(F.length("file_path") >= F.col("_len"))
    grams = spans.select(
        "file_path", "_len", F.explode(F.sequence(F.lit(1), F.length("file_path") - F.col("_len") + 1)).alias("_pos")
    ).select("file_path", F.expr("substring(file_path, _pos, _len)").alias("keyword"))
    hits = grams.join(keywords, "keyword", "left_semi").select("file_path").distinct()
    return files.join(hits, "file_path", "left_semi")


def keyword_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data-row counts of the keyword-stage data files whose path contains a keyword.

    The keyword list is materialised once; data rows are counted per file
    before the match, so the match sees one row per file.
    """
    lines = stage_files(_lines(spark, root), KEYWORDS)
    keywords = write_table(keyword_list(lines), new_run_dir(spark, "keyword_list"))
    counts = (
        lines.filter(F.col("file_path").contains("week3_data") & (F.col("line_no") > 1))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("number_of_rows"))
    )
    matched = files_containing_keywords(counts, keywords)
    return matched.select(F.col("file_path").alias("filename"), "number_of_rows")


QUOTED_CSV_PARSE_SQL = r"""
WITH l AS (SELECT file_path, line_no, line FROM stage_lines
           WHERE stage = 'keyword_stage' AND contains(file_path, 'week3_data') AND line_no > 1),
f AS (SELECT file_path, line_no,
             regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', ['a', 'b', 'c', 'd', 'e']) AS s
      FROM l),
u AS (SELECT file_path, line_no,
             CASE WHEN s.a LIKE '"%"' AND length(s.a) >= 2 THEN replace(s.a[2:-2], '""', '"') ELSE s.a END AS a,
             CASE WHEN s.b LIKE '"%"' AND length(s.b) >= 2 THEN replace(s.b[2:-2], '""', '"') ELSE NULLIF(s.b, '') END AS b,
             CASE WHEN s.c LIKE '"%"' AND length(s.c) >= 2 THEN replace(s.c[2:-2], '""', '"') ELSE NULLIF(s.c, '') END AS c,
             CASE WHEN s.d LIKE '"%"' AND length(s.d) >= 2 THEN replace(s.d[2:-2], '""', '"') ELSE NULLIF(s.d, '') END AS d,
             CASE WHEN s.e LIKE '"%"' AND length(s.e) >= 2 THEN replace(s.e[2:-2], '""', '"') ELSE s.e END AS e
      FROM f)
SELECT file_path, line_no, TRY_CAST(a AS BIGINT) AS id, b AS first_name, c AS last_name,
       d AS catch_phrase,
       CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(e, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM u
"""

# Stands for an unquoted empty field; a quoted one is an empty text.  No line can hold it.
NO_VALUE = "\n"
QUOTED_FIELDS = "id string, first_name string, last_name string, catch_phrase string, event_time string"


def quoted_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-stage data lines parsed as CSV with double-quote enclosures."""
    lines = stage_files(_lines(spark, root), KEYWORDS).filter(
        F.col("file_path").contains("week3_data") & (F.col("line_no") > 1)
    )
    parsed = lines.select(
        "file_path",
        "line_no",
        F.from_csv(F.col("line"), QUOTED_FIELDS, {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": NO_VALUE}).alias("r"),
    )
    return parsed.select(
        "file_path",
        "line_no",
        F.col("r.id").try_cast("bigint").alias("id"),
        F.col("r.first_name").alias("first_name"),
        F.col("r.last_name").alias("last_name"),
        F.col("r.catch_phrase").alias("catch_phrase"),
        parse_iso_datetime(F.col("r.event_time")).alias("event_time"),
    )


TXN_QUARANTINE_REASONS_SQL = _TXN_PARSED_SQL + """
SELECT file_path,
       CASE WHEN length(body) - length(replace(body, ',', '')) <> 1 THEN 'field_count'
            WHEN date_time IS NULL THEN 'date_time' ELSE 'trans_amount' END AS reason,
       COUNT(*) AS rejected_lines
FROM p
WHERE NOT (length(body) - length(replace(body, ',', '')) = 1 AND date_time IS NOT NULL AND trans_amount IS NOT NULL)
GROUP BY 1, 2
"""


def compact_transaction_files(spark: SparkSession, source: str, target: str, max_bytes: int = 65_536) -> DataFrame:
    """Rewrite a folder of small transaction files as few large ones: every record with the name of its new file."""
    return compact_files(spark, source, target, "date_time,trans_amount", max_bytes)


def txn_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction file, the data lines the load rejects, by first failing check.

    Checks run in order: two fields, a parseable date_time, a decimal amount.
    """
    data = _txn_lines(spark, root).filter(F.col("line_no") > 1)
    parsed = parse_transactions(data).filter(~F.col("ok"))
    body = strip_carriage_return(F.col("line"))
    reason = (
        F.when(field_count(body) != 2, F.lit("field_count"))
        .when(F.col("date_time").isNull(), F.lit("date_time"))
        .otherwise(F.lit("trans_amount"))
    )
    return parsed.groupBy("file_path", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rejected_lines"))
