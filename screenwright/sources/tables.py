"""Table access by name.

Every job reads its inputs through :func:`read_table`, so that a folder of
parquet tables (one ``<name>.parquet`` per table) can be swapped for any
other location without touching the jobs. Column pruning and filters are
left to Catalyst, which pushes them into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).file_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
