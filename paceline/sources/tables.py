"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import API_BATCH_SCHEMA, EXPORT_SCHEMA, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Scan the raw activity table (one or more Parquet locations)."""
    paths = [location] if isinstance(location, str) else list(location)
    return spark.read.schema(RAW_SCHEMA).parquet(*paths)


def read_api_batches(spark: SparkSession, location: str) -> DataFrame:
    """Scan landed API files: one row per fetched file with its JSON body."""
    return spark.read.schema(API_BATCH_SCHEMA).parquet(location)


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Scan bulk CSV exports: one row per exported file with its text."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(location)
