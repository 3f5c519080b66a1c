"""Mart jobs over landed price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import dedup, marts
from tickmart.plans.mart_sql import DISTINCT_BARS_CTE, mart_sql
from tickmart.sources.tables import read_table


def symbol_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-symbol mart over exactly deduplicated landed bars (no publishing)."""
    return marts.symbol_mart(dedup.dedup_exact(read_table(spark, tables_dir, "price_bars")))


def daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-symbol, per-day mart over exactly deduplicated landed bars."""
    return marts.daily_mart(dedup.dedup_exact(read_table(spark, tables_dir, "price_bars")))


# Reference SQL (DuckDB) of the two marts over exactly deduplicated landed bars.

SYMBOL_MART_SQL = mart_sql(DISTINCT_BARS_CTE, daily=False)
DAILY_MART_SQL = mart_sql(DISTINCT_BARS_CTE, daily=True)
