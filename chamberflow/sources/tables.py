"""Reading landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chamberflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
