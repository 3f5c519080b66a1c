"""Jobs over the settings table and its edits, and settings-driven jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import dedup, marts
from tickmart.operators import settings as S
from tickmart.plans.mart_sql import mart_sql
from tickmart.session import run_folder
from tickmart.sources.tables import read_table

# The moment at which settings_as_of reconstructs the table.
AS_OF_MOMENT = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_settings")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "settings_changes")


# A move of the marts to the object store.
STORAGE_UPDATES = {"object_storage": "s3", "retention_days": "30"}


def settings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings table, written anew with ``STORAGE_UPDATES`` and all other keys as they were."""
    updates = spark.createDataFrame(list(STORAGE_UPDATES.items()), "key string, value string")
    path = f"{run_folder(spark, 'settings_upsert')}/app_settings"
    S.upsert(_settings(spark, tables_dir), updates).write.parquet(path)
    return spark.read.schema("key string, value string").parquet(path)


SETTINGS_UPSERT_SQL = """
SELECT key, value FROM app_settings WHERE key NOT IN ('object_storage', 'retention_days')
UNION ALL VALUES ('object_storage', 's3'), ('retention_days', '30')
"""


def settings_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final settings after all edits, written as the new settings table."""
    final = S.apply_changes(S.single_valued(_settings(spark, tables_dir)), _changes(spark, tables_dir))
    path = f"{run_folder(spark, 'settings_apply_changes')}/app_settings"
    final.coalesce(1).write.parquet(path)
    return spark.read.schema("key string, value string").parquet(path)


def settings_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """Settings as they stood at ``moment``."""
    return S.apply_changes(S.single_valued(_settings(spark, tables_dir)), _changes(spark, tables_dir), until=moment)


def settings_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored settings laid over defaults."""
    return S.resolve(spark, _settings(spark, tables_dir))


def settings_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two settings the mart job requires; fails when one is missing or ambiguous."""
    return S.lookup(spark, _settings(spark, tables_dir))


def settings_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the final settings before any load runs."""
    return S.validate(spark, _settings(spark, tables_dir), _changes(spark, tables_dir))


def symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured symbols."""
    return S.symbol_universe(_settings(spark, tables_dir))


def bars_in_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars of configured symbols only."""
    return S.restrict_to_universe(read_table(spark, tables_dir, "price_bars"), symbol_universe(spark, tables_dir))


def unconfigured_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that deliver bars but are not configured, with their row counts."""
    return S.outside_universe(
        read_table(spark, tables_dir, "price_bars").select("symbol"), symbol_universe(spark, tables_dir)
    )


def settings_driven_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mart of the configured symbols, with the bar interval from the settings."""
    settings = _settings(spark, tables_dir)
    n = S.interval_minutes(settings)
    bars = S.restrict_to_universe(read_table(spark, tables_dir, "price_bars"), S.symbol_universe(settings))
    return marts.daily_mart(dedup.dedup_exact(bars), n)


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
_BASE = "base AS (SELECT DISTINCT key, value FROM app_settings)"
_LAST = """last AS (SELECT key, value AS new FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM settings_changes {where}) WHERE rn = 1)"""


def _applied(where: str = "") -> str:
    return f"""WITH {_BASE}, {_LAST.format(where=where)}
SELECT coalesce(b.key, l.key) AS key, CASE WHEN l.key IS NOT NULL THEN l.new ELSE b.value END AS value
FROM base b FULL JOIN last l ON b.key = l.key
WHERE (CASE WHEN l.key IS NOT NULL THEN l.new ELSE b.value END) IS NOT NULL"""


SETTINGS_APPLY_CHANGES_SQL = _applied()
SETTINGS_AS_OF_SQL = _applied("WHERE changed_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'")

SETTINGS_RESOLVE_SQL = """
WITH d(key, dv) AS (VALUES ('interval_minutes', '15'), ('object_storage', 'hdfs'), ('symbols', ''), ('jar_path', '')),
s AS (SELECT DISTINCT key, value FROM app_settings)
SELECT coalesce(s.key, d.key) AS key, coalesce(s.value, d.dv) AS value FROM s FULL JOIN d ON s.key = d.key
"""

SETTINGS_LOOKUP_SQL = """
SELECT DISTINCT key, value FROM app_settings WHERE key IN ('interval_minutes', 'object_storage')
"""

SYMBOL_UNIVERSE_SQL = """
SELECT DISTINCT trim(item) AS symbol FROM (
  SELECT unnest(string_split(value, ',')) AS item FROM (SELECT DISTINCT value FROM app_settings WHERE key = 'symbols'))
WHERE trim(item) <> ''
"""

BARS_IN_UNIVERSE_SQL = f"SELECT * FROM price_bars WHERE symbol IN ({SYMBOL_UNIVERSE_SQL})"

UNCONFIGURED_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS bar_rows FROM price_bars WHERE symbol NOT IN ({SYMBOL_UNIVERSE_SQL}) GROUP BY symbol
"""

SETTINGS_DRIVEN_DAILY_MART_SQL = mart_sql(
    f'bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM ({BARS_IN_UNIVERSE_SQL}))',
    daily=True,
)

SETTINGS_VALIDATE_SQL = """
WITH dup AS (SELECT key FROM app_settings GROUP BY key HAVING count(DISTINCT value) > 1),
base AS (SELECT DISTINCT key, value FROM app_settings WHERE key NOT IN (SELECT key FROM dup)),
last AS (SELECT key, value AS new FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
         FROM settings_changes) WHERE rn = 1),
final AS (SELECT coalesce(b.key, l.key) AS key, CASE WHEN l.key IS NOT NULL THEN l.new ELSE b.value END AS value
          FROM base b FULL JOIN last l ON b.key = l.key),
f AS (SELECT * FROM final WHERE value IS NOT NULL)
SELECT key, 'duplicate_key' AS problem FROM dup
UNION ALL SELECT r.key, 'missing' FROM (VALUES ('symbols'), ('interval_minutes'), ('object_storage')) r(key)
  WHERE r.key NOT IN (SELECT key FROM f)
UNION ALL SELECT key, 'bad_interval' FROM f WHERE key = 'interval_minutes'
  AND NOT (regexp_full_match(value, '[0-9]+') AND CAST(value AS DECIMAL(38,0)) >= 1)
UNION ALL SELECT key, 'bad_storage' FROM f WHERE key = 'object_storage' AND value NOT IN ('hdfs', 's3', 'elastic_search')
UNION ALL SELECT key, 'unknown_key' FROM f
  WHERE key NOT IN ('symbols', 'interval_minutes', 'object_storage', 'jar_path', 'time_series_interval')
"""
