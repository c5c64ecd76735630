"""Stages: folders of text files, seen as one row per line.

A stage is held as lines ``(stage, file_path, line_no, line)``: ``file_path``
is relative to the stage root, ``line_no`` is 1-based and ``line`` excludes
its ``\\n`` (a CRLF file keeps its ``\\r``).  :func:`read_stage_folder` builds
that relation from real files; the jobs in :mod:`larkspur.plans.stages` work
on it, so they run the same over a folder or over a table of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["stage", "file_path", "line_no", "line"]


def _relative_path(uri: Column, root: str) -> Column:
    """File path below ``root``, decoded from the URI Spark reports (``+`` kept)."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    prefix = root.rstrip("/") + "/"
    if prefix.startswith("file:"):
        prefix = prefix[len("file:"):].lstrip("/")
        prefix = "/" + prefix
    start = F.instr(decoded, prefix) + F.lit(len(prefix))
    return F.substring(decoded, start, F.lit(1 << 30))


def read_stage_folder(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """Lines of every file under ``root`` (recursively) as stage lines.

    Each file is read whole and split on ``\\n`` (a final newline does not start
    another line), so line numbers are exact.  Files are read in parallel, one
    task per file; stages hold many small files rather than one huge one.
    """
    raw = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        .select(_relative_path(F.col("_metadata.file_path"), root).alias("file_path"), "value")
    )
    parts = raw.select(
        "file_path",
        F.size(F.split("value", "\n", -1)).alias("_n"),
        F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line"),
    )
    kept = parts.filter(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")))
    return kept.select(
        F.lit(stage).alias("stage"), "file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def list_stage_folder(spark: SparkSession, root: str) -> DataFrame:
    """(file_path, size_bytes) of every non-empty file under ``root``, without reading contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        _relative_path(F.col("path"), root).alias("file_path"), F.col("length").alias("size_bytes")
    )


def file_listing(lines: DataFrame) -> DataFrame:
    """(stage, file_path, size_bytes, line_count) per file of a stage-lines relation.

    The byte size is the UTF-8 length of every line plus its newline.  The
    per-file sums are combined map-side, so a very large file costs one row
    per partition in the shuffle.
    """
    return lines.groupBy("stage", "file_path").agg(
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).alias("line_count"),
    )


def stage_files(lines: DataFrame, stage: str, suffix: str | None = None) -> DataFrame:
    """Lines of one stage, optionally of files whose path ends with ``suffix``."""
    out = lines.filter(F.col("stage") == stage)
    if suffix is not None:
        out = out.filter(F.col("file_path").endswith(suffix))
    return out


def matching_path(pattern: str) -> Column:
    """True when the regular expression matches the whole file path (case-sensitive)."""
    return F.col("file_path").rlike(rf"\A(?:{pattern})\z")


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.substring_index(path, "/", -1)


def scan_stage(
    spark: SparkSession,
    root: str,
    fmt: str,
    options: dict[str, str] | None = None,
    schema: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """All files under ``root`` read in ``fmt`` (csv, parquet, json, text) as one relation.

    Adds ``file_path`` relative to ``root``.  With ``pattern``, only files whose
    whole relative path matches the regular expression are read: the filter is
    on the file metadata, so other files are never parsed.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root).withColumn("file_path", _relative_path(F.col("_metadata.file_path"), root))
    return df.filter(matching_path(pattern)) if pattern is not None else df


def read_positional_csv(spark: SparkSession, root: str, fields: int, options: dict[str, str] | None = None) -> DataFrame:
    """CSV files as untyped fields c1..cN; a position past the end of a row is NULL."""
    schema = ", ".join(f"c{i} string" for i in range(1, fields + 1))
    return scan_stage(spark, root, "csv", {"mode": "PERMISSIVE", **(options or {})}, schema)


def read_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """One VARIANT ``doc`` per JSON document, or per element of a top-level array.

    Each file is one document (``multiLine``); an outer array is split into its
    elements with ``posexplode``, keeping ``file_path`` and ``element_index``.
    """
    raw = (
        spark.read.option("multiLine", "true")
        .option("singleVariantColumn", "doc")
        .option("recursiveFileLookup", "true")
        .json(root)
        .withColumn("file_path", _relative_path(F.col("_metadata.file_path"), root))
    )
    elements = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    as_list = F.when(elements.isNotNull(), elements).otherwise(F.array(F.col("doc")))
    return raw.select("file_path", F.posexplode(as_list).alias("element_index", "doc"))
