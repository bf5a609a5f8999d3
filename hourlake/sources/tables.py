"""Reading the project's Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table (events table snapshots,
raw event extracts, the archive host catalog, the lake listing, labels).
Only the columns a plan uses are read: Catalyst prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
