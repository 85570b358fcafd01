"""The study's raw tables, stored as Parquet files named after the table in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["traffic_frames", "air_readings", "stations", "boundaries", "uploads"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table; Parquet column pruning and filter pushdown apply to what callers select."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
