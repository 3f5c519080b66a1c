"""Data-quality jobs over landed bars and the load manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import quality as Q
from tickmart.session import run_folder
from tickmart.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def _loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_loads")


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days with holes in their 15-minute grid."""
    return Q.grid_gaps(_bars(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar keys landed with conflicting values."""
    return Q.revisions(_bars(spark, tables_dir))


def bar_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking bar rules go to a quarantine table, clean rows to the passed table.

    The rules are cheap, so each table is written straight from the source.
    Returns the quarantine table.
    """
    base = run_folder(spark, "bar_sanity_violations")
    checked = Q.sanity_reasons(_bars(spark, tables_dir))
    Q.violations(checked).write.parquet(f"{base}/quarantine")
    Q.clean(checked).write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing: rows, new keys, repeated bars, revised keys."""
    return Q.load_audit(_bars(spark, tables_dir), _loads(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings that arrived more than a day after their bars."""
    return Q.late_loads(_bars(spark, tables_dir), _loads(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
BAR_GAPS_SQL = """
WITH s AS (SELECT DISTINCT symbol, "timestamp" FROM price_bars WHERE "timestamp" <> TIMESTAMPTZ '1970-01-01 00:00:00+00'),
d AS (SELECT symbol, CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS date, min("timestamp") AS first_ts,
        max("timestamp") AS last_ts, count(*) AS bars FROM s GROUP BY 1, 2)
SELECT *, CAST((epoch(last_ts) - epoch(first_ts)) // 900 + 1 - bars AS BIGINT) AS missing FROM d
WHERE (epoch(last_ts) - epoch(first_ts)) // 900 + 1 - bars > 0
"""

BAR_REVISIONS_SQL = """
SELECT "timestamp", symbol, count(DISTINCT (open, high, low, close, volume)) AS versions, count(DISTINCT load_id) AS loads
FROM price_bars GROUP BY 1, 2 HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""

BAR_SANITY_VIOLATIONS_SQL = """
WITH r AS (SELECT *, [
  CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_measure' END,
  CASE WHEN open = 0 AND high = 0 AND low = 0 AND close = 0 THEN 'zero_bar' END,
  CASE WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND (high < greatest(open, close) OR low > least(open, close)) THEN 'range' END,
  CASE WHEN volume < 0 OR open < 0 OR high < 0 OR low < 0 OR close < 0 THEN 'negative' END,
  CASE WHEN epoch_us("timestamp") % 900000000 <> 0 THEN 'off_grid' END] AS rs FROM price_bars)
SELECT "timestamp", open, high, low, close, volume, symbol, load_id, reason
FROM (SELECT *, unnest(rs) AS reason FROM r) WHERE reason IS NOT NULL
"""

LATE_LOADS_SQL = """
WITH b AS (SELECT load_id, CAST(timezone('UTC', max("timestamp")) AS DATE) AS last_bar_date FROM price_bars
           WHERE CAST(timezone('UTC', "timestamp") AS DATE) > DATE '1970-01-01' GROUP BY load_id)
SELECT l.load_id, l.symbol, b.last_bar_date, l.landed_at,
  CAST(CAST(timezone('UTC', l.landed_at) AS DATE) - b.last_bar_date AS INTEGER) AS lag_days
FROM feed_loads l JOIN b USING (load_id)
WHERE CAST(timezone('UTC', l.landed_at) AS DATE) - b.last_bar_date > 1
"""

LOAD_AUDIT_SQL = """
WITH o AS (SELECT load_id, row_number() OVER (ORDER BY landed_at, load_id) AS ord FROM feed_loads),
lb AS (SELECT DISTINCT o.ord, b.load_id, b."timestamp", b.open, b.high, b.low, b.close, b.volume, b.symbol
       FROM price_bars b JOIN o USING (load_id)),
t AS (SELECT *, min(ord) OVER (PARTITION BY "timestamp", open, high, low, close, volume, symbol) AS fb,
             min(ord) OVER (PARTITION BY "timestamp", symbol) AS fk FROM lb),
s AS (SELECT load_id,
        count(DISTINCT CASE WHEN fk = ord THEN ("timestamp", symbol) END) AS new_keys,
        count(*) FILTER (WHERE fb < ord) AS repeated_bars,
        count(DISTINCT CASE WHEN fk < ord AND fb = ord THEN ("timestamp", symbol) END) AS revised_keys
      FROM t GROUP BY load_id),
r AS (SELECT load_id, count(*) AS rows FROM price_bars GROUP BY load_id)
SELECT l.load_id, coalesce(r.rows, 0) AS rows, coalesce(s.new_keys, 0) AS new_keys,
  coalesce(s.repeated_bars, 0) AS repeated_bars, coalesce(s.revised_keys, 0) AS revised_keys
FROM feed_loads l LEFT JOIN r USING (load_id) LEFT JOIN s USING (load_id)
"""
