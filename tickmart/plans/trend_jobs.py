"""Reports that follow the daily mart over time and hold it against other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import epoch_day, floor_to_minutes, utc_date
from tickmart.functions.scalars import percent_diff
from tickmart.operators import dedup, marts
from tickmart.plans.bar_jobs import DEDUP_LATEST_SQL
from tickmart.plans.mart_sql import DISTINCT_BARS_CTE, mart_sql
from tickmart.plans.nightly_jobs import bars_by_first_run
from tickmart.sources.tables import read_table

# Failed fetches land bars at this time.
FAILED_FETCH_DATE = "1970-01-01"
AVERAGED_DAYS = 5


def rate_trend(mart: DataFrame, days: int = AVERAGED_DAYS) -> DataFrame:
    """Each daily mart row with a closing rate beside the symbol's rows before it.

    The previous row is that of the last earlier trading day, however long ago;
    the average takes in the row itself and up to ``days - 1`` rows before it.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    recent = by_day.rowsBetween(1 - days, Window.currentRow)
    rates = mart.where((F.col("date") != FAILED_FETCH_DATE) & F.col("closing_rate").isNotNull())
    # The sum is exact, so equal rates have that very rate as their average.
    average = F.sum("closing_rate").over(recent).cast("double") / F.count("closing_rate").over(recent)
    return rates.select(
        "symbol", "date", "closing_rate",
        F.lag("closing_rate").over(by_day).alias("previous_closing_rate"),
        average.alias("average_rate"),
    ).select(
        "symbol", "date", "closing_rate", "previous_closing_rate",
        percent_diff("previous_closing_rate", "closing_rate").alias("change_percent"), "average_rate",
    )


def daily_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's closing rate from day to day, with its change and recent average."""
    return rate_trend(marts.daily_mart(dedup.dedup_exact(read_table(spark, tables_dir, "price_bars"))))


def restated_days(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Symbols and days whose figures changed after the run that first published them.

    Bars are summarised by the run that brought them first; the earliest of a
    day's summaries is what was published first, and all together are the final one.
    """
    day = epoch_day("timestamp").alias("day")
    brought = marts.partial_marts(bars_by_first_run(bars, loads), day, "run")
    figures = ["total_volume", "opening_rate", "closing_rate"]
    final = marts.merged(*figures)
    both = brought.groupBy("symbol", "day").agg(
        F.min("run").alias("first_run"),
        *[column for f in figures for column in (F.min_by(f, "run").alias(f"first_{f}"), final[f].alias(f"final_{f}"))],
    )
    same = F.lit(True)
    for f in figures:
        same = same & F.col(f"first_{f}").eqNullSafe(F.col(f"final_{f}"))
    return both.where(~same).select(
        "symbol", F.date_from_unix_date("day").cast("string").alias("date"), "first_run",
        *[F.col(f"{v}_{f}").cast("long" if f == "total_volume" else "decimal(9,4)").alias(f"{v}_{f}") for f in figures for v in ("first", "final")],
    )


def mart_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures that later landings changed, with the first and the final value."""
    return restated_days(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"))


def check_prints(trades: DataFrame, bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Per symbol and day, how many priced prints have no bar or lie outside their bar's range.

    A print meets its bar by symbol and window, so a busy symbol is spread over
    all its windows.  ``bars`` has one bar per symbol and time.
    """
    prints = dedup.dedup_trades(trades, ["trade_id", "symbol", "ts", "price"]).where("price is not null")
    ranges = bars.select("symbol", "timestamp", "high", "low", F.lit(True).alias("landed"))
    met = prints.withColumn("timestamp", floor_to_minutes("ts", minutes)).join(ranges, ["symbol", "timestamp"], "left")
    return met.groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.count("*").alias("prints"),
        F.count_if(F.col("landed").isNull()).alias("without_bar"),
        F.count_if(F.col("price") > F.col("high")).alias("above"),
        F.count_if(F.col("price") < F.col("low")).alias("below"),
    ).select("symbol", F.col("day").cast("string").alias("date"), "prints", "without_bar", "above", "below")


def trade_bar_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints held against the landed bars: missing bars and prices out of range."""
    bars = dedup.dedup_latest(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"))
    return check_prints(read_table(spark, tables_dir, "trades"), bars)


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
DAILY_RATE_TREND_SQL = f"""
WITH m AS (SELECT symbol, date, closing_rate, lag(closing_rate) OVER (PARTITION BY symbol ORDER BY date) AS p,
    avg(closing_rate) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS average_rate
  FROM ({mart_sql(DISTINCT_BARS_CTE, daily=True)}) WHERE date <> '1970-01-01' AND closing_rate IS NOT NULL)
SELECT symbol, date, closing_rate, p AS previous_closing_rate,
  CAST(((CAST(closing_rate * 10000 AS BIGINT) * 20000 + CAST(p * 10000 AS BIGINT))
        // nullif(2 * CAST(p * 10000 AS BIGINT), 0) - 10000) / 100.0 AS DECIMAL(17,2)) AS change_percent, average_rate
FROM m
"""

_FIRST_RUNS = """l AS (SELECT b.*, as_of, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM price_bars b JOIN feed_loads USING (load_id)),
f AS (SELECT l.symbol, l.day, min(as_of) AS first_run FROM l GROUP BY ALL),
bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, l.symbol, first_run
         FROM l JOIN f ON l.symbol = f.symbol AND l.day = f.day {where})"""

MART_RESTATEMENTS_SQL = f"""
SELECT a.symbol, a.date, a.first_run, a.total_volume AS first_total_volume, b.total_volume AS final_total_volume,
  a.opening_rate AS first_opening_rate, b.opening_rate AS final_opening_rate,
  a.closing_rate AS first_closing_rate, b.closing_rate AS final_closing_rate
FROM ({mart_sql(_FIRST_RUNS.format(where="WHERE as_of = first_run"), daily=True, key="first_run")}) a
JOIN ({mart_sql(_FIRST_RUNS.format(where=""), daily=True, key="first_run")}) b ON a.symbol = b.symbol AND a.date = b.date
WHERE (a.total_volume, a.opening_rate, a.closing_rate) IS DISTINCT FROM (b.total_volume, b.opening_rate, b.closing_rate)
"""

TRADE_BAR_CROSSCHECK_SQL = f"""
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, price, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS start
           FROM trades WHERE price IS NOT NULL),
b AS (SELECT symbol AS s, timezone('UTC', "timestamp") AS start, high, low FROM ({DEDUP_LATEST_SQL}))
SELECT symbol, CAST(CAST(timezone('UTC', ts) AS DATE) AS VARCHAR) AS date, count(*) AS prints,
  count(*) FILTER (s IS NULL) AS without_bar, count(*) FILTER (price > high) AS above, count(*) FILTER (price < low) AS below
FROM t LEFT JOIN b ON t.symbol = b.s AND t.start = b.start GROUP BY 1, 2
"""
