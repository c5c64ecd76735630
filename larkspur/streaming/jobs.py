"""Structured Streaming jobs with state that survives stops and restarts.

Every job reads Parquet files as they land in a source folder (one file per
micro-batch at most, in arrival order), keeps its state in a checkpoint under
``state_dir`` and writes its result with ``foreachBatch``:

* aggregates are small tables (one row per week, per warehouse-hour, per
  day-table) rewritten whole by each batch into a folder named for the batch
  id, then committed by appending the id to a commit log.  A batch replayed
  after a failure overwrites its own folder, and readers only look at the
  latest committed folder, so results are exactly-once;
* the snapshot-change consumer appends each snapshot's changes to a delta
  table partition named for the snapshot, then records the offset.

Re-delivered rows are dropped with streaming de-duplication on the row key.
By default its state keeps every key seen (on disk with the RocksDB state
store that ``build_session`` configures), which is exact however late a row
arrives.  When a source guarantees how late a first delivery can be,
``max_delay`` bounds the state with a watermark on event time (watermarks need
zoned timestamps, so the wall-clock event time is read as UTC for the
watermark only); rows later than the watermark are then dropped, so the bound
must really hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from larkspur.functions.dates import hour_start
from larkspur.operators.changes import multiset_changes
from larkspur.plans.payments import typed_payments


def _wall_clock_instant(value: F.Column) -> F.Column:
    """A zoned timestamp with the same order as a wall-clock one (read as UTC)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, value))


def _drop_redelivered(rows: DataFrame, key: str, event_time: str, max_delay: str | None) -> DataFrame:
    """Drop rows whose ``key`` was seen before, in this batch or an earlier one."""
    if max_delay is None:
        return rows.dropDuplicates([key])
    return (
        rows.withColumn("_event", _wall_clock_instant(F.col(event_time)))
        .withWatermark("_event", max_delay)
        .dropDuplicates([key, "_event"])
    )


def arriving_files(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the Parquet files landing under ``source`` (a path or glob).

    ``files_per_batch`` bounds the work of one micro-batch; the other files go into the next ones.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


class CommittedTable:
    """A small result table rewritten whole by each micro-batch, with a commit log."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/versions/batch_{batch_id:012d}")
        batch.sparkSession.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
            f"{self.path}/commits"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        last = spark.read.parquet(f"{self.path}/commits").agg(F.max("batch_id")).first()[0]
        return spark.read.parquet(f"{self.path}/versions/batch_{last:012d}")


def _start(
    result: DataFrame, sink: CommittedTable, state_dir: str, name: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a complete-mode stream with its state split into ``state_partitions``.

    The state partition count is fixed when a checkpoint is created and every
    micro-batch runs one task per partition, so it follows the cluster's
    parallelism by default rather than the batch shuffle setting.  The session
    setting is changed only while the stream starts (the stream keeps its own
    copy) and is restored afterwards.
    """
    spark = result.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return (
            result.writeStream.outputMode("complete")
            .foreachBatch(sink.write_batch)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .queryName(name)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


# ---------------------------------------------------------------- weekly payment totals

def weekly_totals_stream(spark: SparkSession, source: str, schema: StructType, state_dir: str) -> StreamingQuery:
    """Keep weekly payment totals current while payments arrive, late rows included.

    State holds one running sum per week (bounded by the weeks seen), with no
    watermark, so a payment arriving weeks late still updates its week.
    """
    typed = typed_payments(arriving_files(spark, source, schema)).filter(F.col("payment_ts").isNotNull())
    totals = typed.groupBy(F.col("week").alias("payment_date")).agg(F.sum("amount_spent").alias("amount"))
    return _start(totals, CommittedTable(f"{state_dir}/result"), state_dir, "weekly_payment_totals")


# ---------------------------------------------------------------- hourly query counts

def hourly_query_counts_stream(
    spark: SparkSession, source: str, schema: StructType, state_dir: str, max_delay: str | None = None
) -> StreamingQuery:
    """Queries and failures per warehouse and hour as the query log arrives.

    Re-delivered query ids are dropped across batches.
    """
    logs = arriving_files(spark, source, schema).filter(F.col("warehouse_name").isNotNull())
    once = _drop_redelivered(logs, "query_id", "start_time", max_delay)
    counts = once.groupBy(
        "warehouse_name", hour_start(F.col("start_time")).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("execution_status").isin("FAIL", "INCIDENT")).alias("failed"),
    )
    return _start(counts, CommittedTable(f"{state_dir}/result"), state_dir, "hourly_query_counts")


# ---------------------------------------------------------------- secret table reads

def secret_reads_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    secret_tables: DataFrame,
    state_dir: str,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Daily distinct queries reading each secret table as the access log arrives.

    ``secret_tables`` (object_id) is a small static table joined to the stream
    by broadcast.  Entries re-delivered in later batches are dropped.
    """
    access = arriving_files(spark, source, schema)
    once = _drop_redelivered(access, "query_id", "query_start_time", max_delay)
    reads = once.select(
        F.to_date("query_start_time").alias("day"),
        "query_id",
        F.explode(F.array_distinct(F.transform("base_objects_accessed", lambda o: o["objectId"]))).alias("object_id"),
    )
    joined = reads.join(F.broadcast(secret_tables.select("object_id").distinct()), "object_id")
    counts = joined.groupBy("day", "object_id").agg(F.count(F.lit(1)).alias("reads"))
    return _start(counts, CommittedTable(f"{state_dir}/result"), state_dir, "secret_reads")


# ---------------------------------------------------------------- snapshot change consumer

class SnapshotChangeConsumer:
    """Consume arriving table snapshots into a delta table of changes.

    Snapshot ``k`` is the folder ``<source>/data/<snapshot>=k``, of any number
    of files.  Once it is complete, a marker row with its number lands in
    ``<source>/complete``, and only markers are streamed.  For each marker the
    changes from snapshot ``k - 1`` are written to ``delta/snapshot_to=k``
    (overwrite, so a replayed batch is harmless) and then ``k`` is appended to
    ``offsets``; readers see only what ``offsets`` names.

    Snapshot ``first`` has no changes.  Any other one whose predecessor is not
    complete is an error; after that has landed, the stream can start again.
    """

    def __init__(self, source: str, state_dir: str, snapshot: str, key: str, columns: list[str], first: int = 0):
        self.source = source
        self.state_dir = state_dir
        self.snapshot = snapshot
        self.key = key
        self.columns = columns
        self.first = first

    def land(self, rows: DataFrame, k: int) -> None:
        """Write ``rows`` as snapshot ``k``, then its marker."""
        rows.write.mode("overwrite").parquet(f"{self.source}/data/{self.snapshot}={k}")
        marker = rows.sparkSession.createDataFrame([(k,)], f"{self.snapshot} int")
        marker.coalesce(1).write.mode("append").parquet(f"{self.source}/complete")

    def _read(self, spark: SparkSession, k: int) -> DataFrame:
        return spark.read.parquet(f"{self.source}/data/{self.snapshot}={k}").select(*self.columns)

    def process(self, markers: DataFrame, batch_id: int) -> None:
        """Write the changes of every snapshot that ``markers`` names."""
        spark = markers.sparkSession
        complete = {r[0] for r in spark.read.parquet(f"{self.source}/complete").distinct().collect()}
        for k in sorted(r[0] for r in markers.select(self.snapshot).distinct().collect()):
            if k != self.first and k - 1 not in complete:
                raise ValueError(f"snapshot {k} is complete, but snapshot {k - 1} before it is missing")
            current = self._read(spark, k)
            if k == self.first:
                current = previous = current.limit(0)
            else:
                previous = self._read(spark, k - 1)
            changes = multiset_changes(previous, current, self.key, self.columns)
            changes.write.mode("overwrite").parquet(f"{self.state_dir}/delta/snapshot_to={k}")
            spark.createDataFrame([(k, batch_id)], "snapshot_to int, batch_id bigint").write.mode("append").parquet(
                f"{self.state_dir}/offsets"
            )

    def changes(self, spark: SparkSession) -> DataFrame:
        """The delta table: committed changes tagged with snapshot_from and snapshot_to."""
        offsets = spark.read.parquet(f"{self.state_dir}/offsets").select("snapshot_to").distinct()
        delta = spark.read.parquet(f"{self.state_dir}/delta").withColumn(
            "snapshot_to", F.col("snapshot_to").cast("int")
        )
        delta = delta.join(F.broadcast(offsets), "snapshot_to", "left_semi")
        return delta.select(
            (F.col("snapshot_to") - 1).cast("int").alias("snapshot_from"), "snapshot_to", *self.columns, "action",
            "is_update",
        )


def snapshot_changes_stream(spark: SparkSession, consumer: SnapshotChangeConsumer) -> StreamingQuery:
    """Run the consumer over the markers of all snapshots that have become complete."""
    markers = StructType().add(consumer.snapshot, IntegerType())
    return (
        arriving_files(spark, f"{consumer.source}/complete", markers)
        .writeStream.foreachBatch(consumer.process)
        .option("checkpointLocation", f"{consumer.state_dir}/checkpoint")
        .queryName("snapshot_changes")
        .trigger(availableNow=True)
        .start()
    )
