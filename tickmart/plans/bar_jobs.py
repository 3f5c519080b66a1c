"""Jobs over landed price bars: filters, dedup, per-symbol figures, rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import bars as B
from tickmart.operators import dedup, marts
from tickmart.sources.tables import read_table

# Run date of the previous-day extract, and the closed range of the range extract.
PREVIOUS_DAY_AS_OF = dt.date(2024, 2, 15)
RANGE_LO = dt.datetime(2024, 2, 14, tzinfo=dt.timezone.utc)
RANGE_HI = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def bars_previous_day(spark: SparkSession, tables_dir: str, as_of: dt.date = PREVIOUS_DAY_AS_OF) -> DataFrame:
    """Landed bars stamped on the day before the run date, repeats kept."""
    return B.previous_day(read_table(spark, tables_dir, "price_bars"), as_of)


def bars_date_range(spark: SparkSession, tables_dir: str, lo: dt.datetime = RANGE_LO, hi: dt.datetime = RANGE_HI) -> DataFrame:
    """Landed bars between two instants, both ends included."""
    return B.date_range(read_table(spark, tables_dir, "price_bars"), lo, hi)


def bars_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars over the seven bar columns; revisions survive."""
    return dedup.dedup_exact(read_table(spark, tables_dir, "price_bars"))


def bars_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per time and symbol, from the latest landing."""
    return dedup.dedup_latest(
        read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads")
    )


def symbol_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per symbol over exactly deduplicated bars."""
    return marts.total_volume(dedup.dedup_exact(read_table(spark, tables_dir, "price_bars")))


def symbol_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest bar time per symbol, over all landed rows."""
    return marts.time_bounds(read_table(spark, tables_dir, "price_bars").select("symbol", "timestamp"))


def bar_extreme_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct bar flagged with its symbol's extremes."""
    return marts.extreme_marks(dedup.dedup_exact(read_table(spark, tables_dir, "price_bars")))


def hourly_bars_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars per symbol from key-unique 15-minute bars."""
    return B.hourly(bars_dedup_latest(spark, tables_dir))


def bars_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month bars per symbol from key-unique 15-minute bars."""
    return B.monthly(bars_dedup_latest(spark, tables_dir))


def symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many symbols the daily mart publishes for each date."""
    from tickmart.functions.clock import epoch_day

    bars = read_table(spark, tables_dir, "price_bars").select("symbol", "timestamp")
    # Distinct (day, symbol) pairs first: a partial aggregation that keeps the
    # shuffle to one row per pair and map task, then a count per day.
    pairs = bars.select(epoch_day("timestamp").alias("_day"), "symbol").distinct()
    return pairs.groupBy("_day").agg(F.count("*").alias("symbols")).select(
        F.date_from_unix_date("_day").cast("string").alias("date"), "symbols"
    )


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
BAR_COLUMNS_SQL = '"timestamp", open, high, low, close, volume, symbol'

PREVIOUS_DAY_SQL = """
SELECT * FROM price_bars
WHERE "timestamp" >= TIMESTAMPTZ '2024-02-14 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-15 00:00:00+00'
"""

DATE_RANGE_SQL = """
SELECT * FROM price_bars
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-02-14 00:00:00+00' AND TIMESTAMPTZ '2024-02-15 00:00:00+00'
"""

DEDUP_EXACT_SQL = f"SELECT DISTINCT {BAR_COLUMNS_SQL} FROM price_bars"

DEDUP_LATEST_SQL = """
SELECT "timestamp", open, high, low, close, volume, symbol FROM (
  SELECT b.*, row_number() OVER (
    PARTITION BY b."timestamp", b.symbol
    ORDER BY l.landed_at DESC NULLS LAST, b.load_id DESC NULLS LAST, b.open DESC NULLS LAST,
             b.high DESC NULLS LAST, b.low DESC NULLS LAST, b.close DESC NULLS LAST,
             b.volume DESC NULLS LAST) AS rn
  FROM price_bars b LEFT JOIN feed_loads l USING (load_id)) WHERE rn = 1
"""

TOTAL_VOLUME_SQL = f"""
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT DISTINCT {BAR_COLUMNS_SQL} FROM price_bars) GROUP BY symbol
"""

TIME_BOUNDS_SQL = """
SELECT symbol, min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM price_bars GROUP BY symbol
"""

EXTREME_MARKS_SQL = f"""
WITH b AS (SELECT DISTINCT {BAR_COLUMNS_SQL} FROM price_bars),
e AS (SELECT symbol, min("timestamp") f, max("timestamp") l, max(volume) mv, max(close) mc, min(close) nc
      FROM b GROUP BY symbol)
SELECT b.*, coalesce(b."timestamp" = e.f, false) AS is_first, coalesce(b."timestamp" = e.l, false) AS is_last,
  coalesce(b.volume = e.mv, false) AS is_max_volume, coalesce(b.close = e.mc, false) AS is_max_close,
  coalesce(b.close = e.nc, false) AS is_min_close
FROM b JOIN e USING (symbol)
"""


def _rollup_sql(bucket: str) -> str:
    return f"""
WITH bars AS ({DEDUP_LATEST_SQL}),
k AS (SELECT *, timezone('UTC', {bucket}) AS bucket FROM bars)
SELECT bucket AS "timestamp",
  first(open ORDER BY "timestamp") AS open, max(high) AS high, min(low) AS low,
  first(close ORDER BY "timestamp" DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume, symbol
FROM k GROUP BY symbol, bucket
"""


HOURLY_ROLLUP_SQL = _rollup_sql("date_trunc('hour', timezone('UTC', \"timestamp\"))")
MONTHLY_ROLLUP_SQL = _rollup_sql("date_trunc('month', timezone('UTC', \"timestamp\"))")

SYMBOLS_PER_DAY_SQL = """
SELECT CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS date, count(DISTINCT symbol) AS symbols
FROM price_bars GROUP BY 1
"""
