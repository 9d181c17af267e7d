"""Readers for the raw inputs: Parquet read with a declared schema, bound by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmart.functions import schemas

RAW_TABLES: dict[str, StructType] = {
    "raw_app_events": schemas.RAW_EVENTS,
    "raw_orders": schemas.RAW_ORDERS,
    "dim_channels": schemas.CHANNELS,
    "channel_updates": schemas.CHANNEL_UPDATES,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table: `<data_dir>/<name>.parquet` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; missing columns read as NULL."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_raw(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema enforced."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_app_events")


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_orders")


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "dim_channels")


def channel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "channel_updates")
