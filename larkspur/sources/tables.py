"""Reading the warehouse tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The scan is lazy; Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose tables as temporary views so SQL text can refer to them by name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
