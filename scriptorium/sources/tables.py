"""Reads the input tables of a folder (``<folder>/<name>.parquet``) with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """The same table read as a stream of its Parquet files."""
    return (spark.readStream.schema(TABLES[name])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(table_path(tables_dir, name)))
