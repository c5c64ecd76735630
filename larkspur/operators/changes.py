"""Change data between table snapshots: diff, merge, history and key checks.

Snapshots are multisets of rows.  A change set holds, per row value, the net
difference in multiplicity between two snapshots: surplus copies in the old
snapshot are DELETEs, surplus copies in the new one are INSERTs, so a
reverted or no-op update yields nothing.  ``is_update`` marks changes of keys
present in both snapshots (an update is a DELETE of the old row plus an
INSERT of the new one).

Counts are taken per full row value, so rows spread over the cluster by value
and combine map-side before any shuffle; per-key facts are separate small
aggregates joined back.  No step gathers all rows of one key in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


INSERT = "INSERT"
DELETE = "DELETE"


def _net_changes(both: DataFrame, group: list[str], key: str, columns: list[str]) -> DataFrame:
    """``both`` holds ``group + columns`` and ``_d`` (-1 old side, +1 new side).

    The net count per row value is an aggregate over every column, so rows
    spread over the cluster by their full value and combine map-side; a key
    holding a huge share of the rows is not sent to one task.  Whether a key
    is present on both sides is a second map-side-combined aggregate (one row
    per key), joined back to the changed rows only; adaptive execution splits
    a skewed join partition.
    """
    counted = both.groupBy(*group, *columns).agg(F.sum("_d").alias("_net"))
    presence = both.groupBy(*group, key).agg(
        (F.min("_d") < 0).alias("_in_old"), (F.max("_d") > 0).alias("_in_new")
    )
    changed = counted.filter(F.col("_net") != 0).join(presence, [*group, key])
    return changed.select(
        *group,
        *columns,
        F.when(F.col("_net") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias("action"),
        (F.col("_in_old") & F.col("_in_new")).alias("is_update"),
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")).cast("int"))).alias("_copy"),
    ).drop("_copy")


def multiset_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Net changes from ``old`` to ``new`` over ``columns`` (which include ``key``).

    NULL equals NULL and text compares exactly.  Returns ``columns``, action
    ('INSERT' or 'DELETE') and is_update, one row per changed copy.
    """
    both = old.select(*columns).withColumn("_d", F.lit(-1)).unionByName(
        new.select(*columns).withColumn("_d", F.lit(1))
    )
    return _net_changes(both, [], key, columns)


def consecutive_snapshot_changes(df: DataFrame, snapshot: str, key: str, columns: list[str]) -> DataFrame:
    """Net changes for every pair (k-1, k) of a table holding all snapshots.

    Each row of snapshot ``s`` is the new side of pair (s-1, s) and the old side
    of pair (s, s+1); all pairs are diffed in one job.  Pairs are kept for every
    snapshot ``k`` after the first one present.  Adds snapshot_from and
    snapshot_to (int).
    """
    tagged = df.select(
        *columns,
        F.explode(
            F.array(
                F.struct(F.col(snapshot).alias("_to"), F.lit(1).alias("_d")),
                F.struct((F.col(snapshot) + 1).alias("_to"), F.lit(-1).alias("_d")),
            )
        ).alias("_side"),
    ).select(*columns, F.col("_side._to").alias("snapshot_to"), F.col("_side._d").alias("_d"))
    pairs = snapshot_pairs(df, snapshot)
    tagged = tagged.join(pairs.select("snapshot_to"), "snapshot_to", "left_semi")
    changes = _net_changes(tagged, ["snapshot_to"], key, columns)
    return changes.select(
        (F.col("snapshot_to") - 1).cast("int").alias("snapshot_from"),
        F.col("snapshot_to").cast("int").alias("snapshot_to"),
        *columns,
        "action",
        "is_update",
    )


def snapshot_pairs(df: DataFrame, snapshot: str) -> DataFrame:
    """(snapshot_from, snapshot_to) = (k-1, k) for every snapshot k after the first."""
    present = df.select(F.col(snapshot).alias("snapshot_to")).distinct()
    first = present.agg(F.min("snapshot_to")).scalar()
    return present.filter(F.col("snapshot_to") > first).select(
        (F.col("snapshot_to") - 1).cast("int").alias("snapshot_from"), F.col("snapshot_to").cast("int")
    )


def update_where(df: DataFrame, column: str, value: Column, predicate: Column) -> DataFrame:
    """A new snapshot with ``column`` set to ``value`` on rows matching ``predicate``.

    Parquet tables are immutable, so an update reads one snapshot and writes the
    next; unmatched rows (and rows where the predicate is NULL) keep their value.
    """
    return df.withColumn(column, F.when(F.coalesce(predicate, F.lit(False)), value).otherwise(F.col(column)))


def merge_changes(target: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Merge a change set into ``target`` by ``key``: one copy out per DELETE, one in per INSERT.

    Rows whose key the change set does not touch pass straight through; with
    the (size-checked) touched keys broadcast, they are never shuffled.  Only
    rows of touched keys are counted per full row value together with the
    changes.  A DELETE without a matching row fails the job instead of
    producing a wrong table.
    """
    touched = changes.select(key).distinct()
    untouched = target.join(touched, key, "left_anti").select(*columns)
    affected = target.join(touched, key, "left_semi").select(*columns).withColumn("_d", F.lit(1))
    delta = changes.select(*columns, F.when(F.col("action") == INSERT, 1).otherwise(-1).alias("_d"))
    counted = affected.unionByName(delta).groupBy(*columns).agg(F.sum("_d").alias("_n"))
    checked = counted.withColumn(
        "_n",
        F.when(F.col("_n") < 0, F.raise_error(F.lit("merge: DELETE without a matching row"))).otherwise(F.col("_n")),
    )
    rebuilt = checked.filter(F.col("_n") > 0).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy")
    ).drop("_copy")
    return untouched.unionByName(rebuilt)


def scd2_history(df: DataFrame, snapshot: str, key: str, columns: list[str]) -> DataFrame:
    """Type-2 history: one row per run of consecutive snapshots holding a version.

    A version is ``key`` plus one value of every other column.  Consecutive
    means adjacent in the ordered list of snapshots present in the table; a
    value that comes back after a change starts a new run.  Each version
    collects the positions of the snapshots holding it -- at most the number of
    snapshots, however many rows share the key -- and its runs are folded from
    that sorted list inside the row.
    """
    snaps = df.select(snapshot).distinct()
    indexed = snaps.withColumn("_idx", F.row_number().over(Window.orderBy(snapshot)))
    last = snaps.agg(F.max(snapshot)).scalar()
    versions = (
        df.select(key, *columns, snapshot)
        .join(indexed, snapshot)
        .groupBy(key, *columns)
        .agg(F.array_sort(F.collect_set(F.struct("_idx", F.col(snapshot).alias("_snap")))).alias("_held"))
    )

    def fold(runs, item):
        tail = F.element_at(runs, -1)
        extends = (F.size(runs) > 0) & (tail["_to_idx"] == item["_idx"] - 1)
        grown = F.struct(tail["_from"].alias("_from"), item["_snap"].alias("_to"), item["_idx"].alias("_to_idx"))
        fresh = F.struct(item["_snap"].alias("_from"), item["_snap"].alias("_to"), item["_idx"].alias("_to_idx"))
        return F.when(
            extends, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(grown))
        ).otherwise(F.concat(runs, F.array(fresh)))

    empty = F.array().cast(f"array<struct<_from:{_type_of(df, snapshot)},_to:{_type_of(df, snapshot)},_to_idx:int>>")
    runs = versions.select(key, *columns, F.explode(F.aggregate("_held", empty, fold)).alias("_run"))
    return runs.select(
        key,
        *columns,
        F.col("_run._from").cast("int").alias("valid_from"),
        F.col("_run._to").cast("int").alias("valid_to"),
        (F.col("_run._to") == last).alias("is_current"),
    )


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def duplicate_keys(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys occurring in two or more rows, with the number of rows and of distinct rows."""
    per_row = df.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_c").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") >= 2)
    )


# ---------------------------------------------------------------- schema and loads

def describe_schema(schema: StructType) -> list[tuple[str, str, bool, int]]:
    """(column_name, data_type, nullable, position) for each field of a schema."""
    return [(f.name, f.dataType.simpleString(), f.nullable, i + 1) for i, f in enumerate(schema.fields)]


def schema_from_description(rows: list, exclude: list[str] | None = None) -> StructType:
    """Rebuild a schema from (column_name, data_type, nullable, position) rows."""
    exclude = {c.lower() for c in (exclude or [])}
    fields = []
    for row in sorted(rows, key=lambda r: r["position"]):
        if row["column_name"].lower() in exclude:
            continue
        fields.append(StructField(row["column_name"], _parse_type(row["data_type"]), bool(row["nullable"])))
    return StructType(fields)


def _parse_type(name: str):
    return DataType.fromDDL(name)


def load_by_name(source: DataFrame, target: StructType) -> DataFrame:
    """Align ``source`` to ``target`` by column name, ignoring case and order.

    Target columns missing from the source become typed NULLs, extra source
    columns are dropped, and two source columns differing only in case raise.
    """
    by_lower: dict[str, list[str]] = {}
    for name in source.columns:
        by_lower.setdefault(name.lower(), []).append(name)
    out: list[Column] = []
    for field in target.fields:
        matches = by_lower.get(field.name.lower(), [])
        if len(matches) > 1:
            raise ValueError(f"ambiguous source columns for {field.name}: {matches}")
        value = source[matches[0]] if matches else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return source.select(*out)


class StaleOffset(RuntimeError):
    """The snapshot that a consumer would compare with has expired."""


def retained_snapshots(df: DataFrame, snapshot: str, kept: int | None = None) -> list[int]:
    """The numbers of the newest ``kept`` snapshots in a table, newest first; all of them by default."""
    present = df.select(snapshot).distinct().orderBy(F.desc(snapshot))
    return [row[0] for row in (present if kept is None else present.limit(kept)).collect()]


class SnapshotChangeStream:
    """An offset into a sequence of table snapshots, read like a change stream.

    ``read`` returns the changes from the snapshot at the saved offset to a
    newer one and leaves the offset alone; ``consume`` appends those changes to
    a delta table and only then saves the new offset, so after it the next read
    is empty.  The offset is a one-row table under ``state_dir``; a consume
    retried after a failure rewrites the same delta folder (named for its
    snapshot range), so it never duplicates changes.

    With ``retained``, the snapshots that have not expired, reading from any
    other offset raises :class:`StaleOffset` and leaves the offset as it is.
    """

    def __init__(self, spark, state_dir: str, key: str, columns: list[str], start: int, retained: list[int] | None = None):
        self.spark = spark
        self.state_dir = state_dir
        self.key = key
        self.columns = columns
        self.start = start
        self.retained = retained

    def offset(self) -> int:
        try:
            last = self.spark.read.parquet(f"{self.state_dir}/offsets").agg(F.max("offset")).first()[0]
        except AnalysisException as err:
            if (err.getCondition() or "") != "PATH_NOT_FOUND" and "does not exist" not in str(err):
                raise
            return self.start
        return self.start if last is None else int(last)

    def read(self, snapshot_at, to: int) -> DataFrame:
        """Changes from the snapshot at the offset to snapshot ``to``.

        ``snapshot_at(n)`` returns the rows of snapshot ``n``.
        """
        offset = self.offset()
        if self.retained is not None and offset not in self.retained:
            raise StaleOffset(f"snapshot {offset} has expired; start again from a full copy of snapshot {to}")
        return multiset_changes(snapshot_at(offset), snapshot_at(to), self.key, self.columns)

    def has_changes(self, snapshot_at, to: int) -> bool:
        return not self.read(snapshot_at, to).isEmpty()

    def consume(self, snapshot_at, to: int) -> DataFrame:
        """Append the pending changes to the delta table, then advance the offset to ``to``."""
        start = self.offset()
        changes = self.read(snapshot_at, to)
        changes.write.mode("overwrite").parquet(f"{self.state_dir}/delta/range={start}-{to}")
        self.spark.createDataFrame([(start, to)], "start int, offset int").write.mode("append").parquet(f"{self.state_dir}/offsets")
        return self.spark.read.parquet(f"{self.state_dir}/delta/range={start}-{to}")

    def delta(self) -> DataFrame:
        """All changes consumed so far; those of a run that stopped before it saved its offset are left out."""
        saved = self.spark.read.parquet(f"{self.state_dir}/offsets").select(F.concat_ws("-", "start", "offset").alias("range"))
        return self.spark.read.parquet(f"{self.state_dir}/delta").join(saved.distinct(), "range", "left_semi")
