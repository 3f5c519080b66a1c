"""Reports on how rates move: deepest falls, and symbols that move alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import dedup, rates
from tickmart.plans.bar_jobs import DEDUP_LATEST_SQL
from tickmart.plans.trade_jobs import DAILY_MART_FROM_TRADES_SQL, daily_mart_from_trades
from tickmart.session import ship_package
from tickmart.sources.tables import read_table


def rate_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's deepest fall from an earlier high over its landed bars, and when it recovered."""
    bars = dedup.dedup_latest(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"))
    return rates.deepest_falls(bars)


def rate_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five symbols whose traded rates move most like each symbol's from day to day."""
    ship_package(spark)
    return rates.closest_movers(rates.daily_changes(daily_mart_from_trades(spark, tables_dir)))


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
RATE_DRAWDOWNS_SQL = f"""
WITH b AS (SELECT symbol, "timestamp" AS t, close FROM ({DEDUP_LATEST_SQL}) WHERE close > 0),
p AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY t) AS peak FROM b),
w AS (SELECT * FROM p WHERE close < peak
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY CAST(close AS DOUBLE) / CAST(peak AS DOUBLE), t) = 1)
SELECT symbol, (SELECT min(t) FROM b WHERE b.symbol = w.symbol AND b.close = w.peak) AS peak_time, peak AS peak_rate,
  t AS trough_time, close AS trough_rate,
  CAST(((CAST(close * 10000 AS BIGINT) * 20000 + CAST(peak * 10000 AS BIGINT))
        // (2 * CAST(peak * 10000 AS BIGINT)) - 10000) / 100.0 AS DECIMAL(17,2)) AS percent_diff,
  (SELECT min(b.t) FROM b WHERE b.symbol = w.symbol AND b.t > w.t AND b.close >= w.peak) AS recovered_time
FROM w
"""

RATE_CORRELATIONS_SQL = f"""
WITH m AS (SELECT symbol, date, CAST(closing_rate AS DOUBLE) AS rate FROM ({DAILY_MART_FROM_TRADES_SQL}) WHERE closing_rate > 0),
c AS (SELECT symbol, date, rate / lag(rate) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change FROM m),
p AS (SELECT a.symbol, b.symbol AS peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS days
      FROM c a JOIN c b ON a.date = b.date AND a.symbol <> b.symbol
      WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL
      HAVING count(*) >= 20 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank, peer, correlation, days
FROM p QUALIFY rank <= 5
"""
