"""Batch reads of the Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool import schemas

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "event_messages": schemas.MESSAGES,
    "account_transactions": schemas.TRANSACTIONS,
    "content_stats": schemas.CONTENT_STATS,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (no inference)."""
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(source_dir, name))
    return df.select([f.name for f in schema.fields]) if schema is not None else df
