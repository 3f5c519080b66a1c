"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmart.schema import TABLE_SCHEMAS
from tickmart.sinks.paths import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_dates(spark: SparkSession, path: str, schema: StructType, dates: list) -> DataFrame:
    """The given dates of a Parquet table partitioned by ``date`` first.

    Their folders are named directly, so the rest of the table is not even listed.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/date={date}" for date in dates))


def read_present_dates(spark: SparkSession, path: str, schema: StructType, dates: list) -> DataFrame:
    """Like :func:`read_dates`, where the table may lack some of the dates or be missing."""
    present = [date for date in dates if path_exists(spark, f"{path}/date={date}")]
    return read_dates(spark, path, schema, present) if present else spark.createDataFrame([], schema)
