"""Jobs over trade prints: dedup, bars, marts through bars, lateness, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import bars as B
from tickmart.operators import dedup, marts
from tickmart.operators import trades as T
from tickmart.plans.mart_sql import mart_sql
from tickmart.session import run_folder
from tickmart.sinks.tables import write_partitioned_by_date
from tickmart.sources.tables import read_table
from tickmart.schema import BAR_COLUMNS


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trades")


def trades_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade id."""
    return dedup.dedup_trades(_trades(spark, tables_dir))


def trade_bars_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute bars from trade prints, written partitioned by UTC date and read back."""
    bars = B.trade_bars(_trades(spark, tables_dir), 15)
    path = run_folder(spark, "trade_bars_15m")
    write_partitioned_by_date(bars, path)
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def trade_bars_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month bars from trade prints."""
    return B.trade_bars_monthly(_trades(spark, tables_dir))


def daily_mart_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart over 15-minute bars built from trade prints."""
    return marts.daily_mart(B.trade_bars(_trades(spark, tables_dir), 15))


def symbol_mart_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-symbol mart over 15-minute bars built from trade prints."""
    return marts.symbol_mart(B.trade_bars(_trades(spark, tables_dir), 15))


def late_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints per symbol and day, and those too late for their bar's close."""
    return T.late_prints(_trades(spark, tables_dir))


def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct traded symbols per day."""
    return T.approx_distinct_symbols_per_day(_trades(spark, tables_dir).select("symbol", "ts"))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th-percentile print size per symbol."""
    return T.approx_size_quantiles(_trades(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
TRADES_DEDUP_SQL = "SELECT DISTINCT trade_id, symbol, ts, price, size, venue, received_at FROM trades"


def _trade_bars_sql(bucket: str) -> str:
    return f"""
SELECT timezone('UTC', bucket) AS "timestamp",
  first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
  first(price ORDER BY ts DESC, trade_id DESC) AS close, CAST(sum(size) AS BIGINT) AS volume, symbol
FROM (SELECT DISTINCT trade_id, symbol, ts, price, size, {bucket} AS bucket
      FROM trades WHERE price IS NOT NULL)
GROUP BY symbol, bucket
"""


TRADE_BARS_15M_SQL = _trade_bars_sql("time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts))")
TRADE_BARS_MONTHLY_SQL = _trade_bars_sql("date_trunc('month', timezone('UTC', ts))")
DAILY_MART_FROM_TRADES_SQL = mart_sql(f"bars AS ({TRADE_BARS_15M_SQL})", daily=True)
SYMBOL_MART_FROM_TRADES_SQL = mart_sql(f"bars AS ({TRADE_BARS_15M_SQL})", daily=False)

LATE_TRADES_SQL = """
SELECT symbol, CAST(CAST(timezone('UTC', ts) AS DATE) AS VARCHAR) AS date, count(*) AS trades,
  count(*) FILTER (WHERE received_at > timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)))
                   + INTERVAL 30 MINUTE) AS late
FROM (SELECT DISTINCT trade_id, symbol, ts, received_at FROM trades)
GROUP BY 1, 2
"""
