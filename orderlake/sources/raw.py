"""Reading the raw shop tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps column types, and Catalyst pushes filters and the column
    projection of each query down into the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

