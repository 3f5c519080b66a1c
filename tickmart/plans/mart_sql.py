"""Reference SQL (DuckDB dialect) that states what the mart computes.

Used by the test-suite to check the Spark jobs row by row.  ``percent_diff``
is computed in integers (prices times 10,000), because DuckDB divides
decimals as doubles; the rounding is half up, as in the jobs.
"""

from __future__ import annotations


def _label(ts: str, minutes: int | str = 15) -> str:
    t = f"timezone('UTC', {ts})"
    return (
        f"strftime({t} - to_minutes({minutes}), '%Y-%m-%d %H:%M:%S') || ' - ' || "
        f"strftime({t} + to_minutes({minutes}), '%H:%M:%S')"
    )


def mart_sql(bars_cte: str, daily: bool, minutes: int | str = 15, key: str = "") -> str:
    """SQL of the mart over the CTE ``bars`` defined by ``bars_cte``.

    With ``key``, another column of ``bars``, there is a mart for each of its
    values; it comes first in the result, and ``minutes`` may name it.
    """
    key = f"{key}, " if key else ""
    day = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
    group = key + (f"symbol, {day}" if daily else "symbol")
    date = f"CAST({day} AS VARCHAR)" if daily else "strftime(timezone('UTC', max(\"timestamp\")), '%Y-%m-%d')"
    return f"""
WITH {bars_cte},
g AS (
  SELECT {key}symbol,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    first(open ORDER BY "timestamp", open NULLS LAST) AS opening_rate,
    first(close ORDER BY "timestamp" DESC, close DESC NULLS LAST) AS closing_rate,
    {date} AS date,
    first("timestamp" ORDER BY volume DESC, "timestamp") FILTER (WHERE volume IS NOT NULL) AS tv,
    first("timestamp" ORDER BY close DESC, "timestamp") FILTER (WHERE close IS NOT NULL) AS tc_hi,
    first("timestamp" ORDER BY close, "timestamp") FILTER (WHERE close IS NOT NULL) AS tc_lo
  FROM bars GROUP BY {group}
)
SELECT {key}symbol, total_volume, opening_rate, closing_rate,
  CAST(((CAST(closing_rate * 10000 AS BIGINT) * 20000 + CAST(opening_rate * 10000 AS BIGINT))
        // nullif(2 * CAST(opening_rate * 10000 AS BIGINT), 0) - 10000) / 100.0 AS DECIMAL(17,2)) AS percent_diff,
  date,
  {_label('tv', minutes)} AS max_volume_time_interval,
  {_label('tc_hi', minutes)} AS max_close_time_interval,
  {_label('tc_lo', minutes)} AS min_close_time_interval
FROM g
"""


DISTINCT_BARS_CTE = (
    'bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM price_bars)'
)

LATEST_BARS_CTE = """bars AS (
  SELECT "timestamp", open, high, low, close, volume, symbol FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY b."timestamp", b.symbol
      ORDER BY l.landed_at DESC NULLS LAST, b.load_id DESC NULLS LAST, b.open DESC NULLS LAST,
               b.high DESC NULLS LAST, b.low DESC NULLS LAST, b.close DESC NULLS LAST,
               b.volume DESC NULLS LAST) AS rn
    FROM price_bars b LEFT JOIN feed_loads l USING (load_id)) WHERE rn = 1)"""
