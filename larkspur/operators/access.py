"""Access-log operators: flattening accessed objects and joining them to tags.

``base_objects_accessed`` is an array of (objectId, objectName, objectDomain)
structs.  Flattening is a narrow ``posexplode`` (no shuffle); later joins are
on ``query_id`` (high cardinality, no skew) or on ``objectId`` against a small,
size-checked tag side that is broadcast, so a few very hot tables never land
in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_accessed_objects(access_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``base_objects_accessed`` with its 0-based index.

    Rows with an empty array produce nothing.
    """
    keep = keep if keep is not None else ["query_id", "query_start_time", "user_name"]
    return access_log.select(
        *keep, F.posexplode("base_objects_accessed").alias("obj_index", "obj")
    ).select(
        *keep,
        F.col("obj_index").cast("int").alias("obj_index"),
        F.col("obj.objectId").alias("object_id"),
        F.col("obj.objectName").alias("object_name"),
        F.col("obj.objectDomain").alias("object_domain"),
    )


def table_reads(access_log: DataFrame) -> DataFrame:
    """Distinct (query_id, object_id) pairs of table accesses.

    The distinct is a hash aggregate combined map-side, so repeated log rows and
    repeated elements shrink before the shuffle.
    """
    flat = flatten_accessed_objects(access_log, keep=["query_id"])
    return (
        flat.filter((F.col("object_domain") == "Table") & F.col("object_id").isNotNull())
        .select("query_id", "object_id")
        .distinct()
    )


def distinct_queries(query_log: DataFrame, columns: list[str]) -> DataFrame:
    """One row per query_id with ``columns``; re-delivered rows are exact copies.

    Because copies are identical, a plain ``distinct`` over the projected
    columns removes them: it plans as a hash aggregate combined map-side,
    where ``dropDuplicates`` on the key alone keeps text columns in an
    aggregation buffer and falls back to sorting every partition.
    """
    return query_log.select("query_id", *columns).distinct()
