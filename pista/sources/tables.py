"""Reading the stored tables.

Each table is Parquet at ``<folder>/<name>.parquet`` (a file or a directory
of part files).  Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan of whatever a job finally selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pista.specs import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).vuelo``."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.folder, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder where some tables are replaced by new frames."""
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the table's schema, for tables that start empty."""
    return spark.createDataFrame([], TABLES[name].ddl)
