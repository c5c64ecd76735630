"""Catalog tables that are rewritten while views on them stay valid."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A catalog table whose rows stand in one folder for each version.

    Writing puts the new rows into a folder of their own and then points the
    table to it.  So the new rows may be made from the old ones, a failed write
    changes nothing, and every view on the table shows the newest version
    without being defined again.  Earlier versions stay on disk.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        """A table called ``name`` in the catalog, with its versions under ``folder``."""
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")

    def write(self, rows: DataFrame) -> None:
        """Make ``rows`` the content of the table, which the first call creates."""
        version = f"{self.folder}/version-{uuid.uuid4().hex}"
        rows.write.parquet(version)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.createTable(self.name, path=version, source="parquet", schema=rows.schema)

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        return self.spark.table(self.name)
