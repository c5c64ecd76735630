"""General operators shared by the jobs: written tables,
exact top-k over re-delivered rows and gap-free global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.session import new_run_dir

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row position inside the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a DataFrame reading it back.

    Reading the written table cuts the lineage, so later stages (and retries
    after a lost executor) start from the stored files instead of recomputing.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    return write_table(df, new_run_dir(df.sparkSession, job))


def literal_table(spark: SparkSession, column: str, values: list[str]) -> DataFrame:
    """A one-column table of parameter values (for example, a list of roles)."""
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def top_k_distinct(df: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` distinct values of ``key`` in ``order``, with their rows.

    Rows sharing ``key`` must be exact copies, and ``order`` must be a total
    order on distinct rows.  Instead of de-duplicating the whole input, the job
    takes the first ``m`` raw rows with a per-partition top-m (no full shuffle)
    and doubles ``m`` until those rows hold ``k`` distinct keys or the input is
    exhausted.  Copies sort next to each other, so the distinct keys among the
    first ``m`` rows are exactly the first distinct keys overall.
    """
    m = max(k, 1)
    while True:
        head = df.orderBy(*order).limit(m)
        stats = head.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d")).first()
        if stats["d"] >= k or stats["n"] < m:
            break
        m *= 2
    ranked = head.dropDuplicates([key])
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).filter(
        F.col("rank") <= k
    )


def global_row_number(df: DataFrame, order: list[Column], name: str, job: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n without gaps in ``order`` (which must be total).

    A plain ``row_number()`` over an unpartitioned window pulls every row into a
    single task.  Here the rows are range-partitioned on the order (a hot value
    of the leading column is split across partitions by the later columns) and
    sorted inside each partition; each row keeps its partition index and
    position from ``monotonically_increasing_id``.  Adaptive execution may merge
    small range partitions, but only adjacent ones, so the order holds.  The
    ranged rows are written once, so ids are stable, and only the per-partition
    counts -- one row per partition -- pass through a single-partition window to
    become offsets.
    """
    ranged = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, f"{job}-ranged")
    ranged = ranged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One offset row per range partition: the broadcast side is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_rid", "_part", "_pos", "_off")
