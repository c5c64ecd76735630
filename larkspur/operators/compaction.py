"""Rewriting many small text files as few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import strip_carriage_return
from larkspur.operators.common import materialize
from larkspur.operators.running import running_sum
from larkspur.sources.stage import read_stage_folder


def compact_files(spark: SparkSession, source: str, target: str, header: str, max_bytes: int) -> DataFrame:
    """Write the records of all files under ``source`` to fewer files under ``target``; returns (new_file, line) read back from these.

    The first line of each old file is its header, which the new files replace
    by ``header``.  Records keep their bytes, but for a carriage return at the
    end.  No new file exceeds ``max_bytes``, unless one record alone does.

    Records of more than half a file get a file each.  The others are laid end
    to end and cut at equal distances, short of the limit by the longest of
    them, since a record belongs to the file in which it begins.  So every
    file but the last is at least half full on average, and no record needs to
    know more than the bytes before it.
    """
    room = max_bytes - len(header.encode()) - 1
    if room < 2:
        raise ValueError(f"max_bytes must exceed the header by two bytes at least: {max_bytes}")
    records = read_stage_folder(spark, source, "compact").filter("line_no > 1").select(
        "file_path", "line_no", strip_carriage_return(F.col("line")).alias("line")
    )
    sized = materialize(records.withColumn("bytes", F.octet_length("line").cast("long") + 1), "compact-records")
    small = sized.filter(F.col("bytes") <= room // 2)
    step = room - (small.agg(F.max("bytes")).first()[0] or 0)
    laid = running_sum(small.withColumn("all", F.lit(0)), "all", ["file_path", "line_no"], "bytes", "end", "compact").drop("all")
    shared = laid.withColumn("file", F.floor((F.col("end") - F.col("bytes")) / step).cast("string")).drop("end")
    alone = sized.filter(F.col("bytes") > room // 2).withColumn("file", F.concat_ws("-", F.lit("long"), F.xxhash64("file_path"), "line_no"))
    placed = materialize(shared.unionByName(alone).select("file", "file_path", "line_no", "line"), "compact-placed")
    headers = placed.select("file").distinct().select("file", F.lit("").alias("file_path"), F.lit(0).cast("long").alias("line_no"), F.lit(header).alias("line"))
    ordered = placed.unionByName(headers).repartition("file").sortWithinPartitions("file", "file_path", "line_no")
    ordered.select("file", "line").write.partitionBy("file").text(target, lineSep="\n")
    return read_stage_folder(spark, target, "compacted").filter("line_no > 1").select(F.col("file_path").alias("new_file"), "line")
