"""Readers for the activity tables.

Tables are Parquet; each reader selects only the columns it needs, so Spark
prunes the scan. Readers never impose row order: the input order of the
initial export is carried by its ``source_file`` and ``record_no`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (stored as ``<name>.parquet``) in a folder or URI."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir_or_path: str, name: str | None = None) -> DataFrame:
    """A catalog table by name, or a Parquet table by path / folder and name."""
    if name is None:
        if "/" not in tables_dir_or_path and spark.catalog.tableExists(tables_dir_or_path):
            return spark.table(tables_dir_or_path)
        return spark.read.parquet(tables_dir_or_path)
    return spark.read.parquet(table_path(tables_dir_or_path, name))


def read_activity_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial activity export: ``source_file``, ``record_no`` and the 26
    raw fields, as delivered."""
    return read_table(spark, tables_dir, "activity_raw")


def read_activity_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly deliveries: ``batch_no``, ``loaded_at`` and the 26 raw fields."""
    return read_table(spark, tables_dir, "activity_batches")


def read_api_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON activity feed: offset, partition, arrival time and payload."""
    return read_table(spark, tables_dir, "api_feed")
