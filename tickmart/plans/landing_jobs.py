"""Landing bars as bronze CSV files and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.schema import BAR_COLUMNS, LANDED_BAR_SCHEMA
from tickmart.session import run_folder
from tickmart.sinks.bronze import land_bars_csv
from tickmart.sources.bronze import read_bronze_typed
from tickmart.sources.tables import read_table

COLUMNS = [f.name for f in LANDED_BAR_SCHEMA.fields]


def bronze_csv_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every load as one headed CSV file named by the manifest, then read
    all files back with a declared schema, recovering ``load_id`` by file name."""
    root = f"{run_folder(spark, 'bronze_csv_land')}/bronze"
    manifest = read_table(spark, tables_dir, "feed_loads").select("load_id", "file_name")
    bars = read_table(spark, tables_dir, "price_bars").join(manifest, "load_id")
    land_bars_csv(spark, bars, root, if_exists="error")
    return read_bronze_typed(spark, root).join(manifest, "file_name").select(*COLUMNS)


def bronze_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read landed bar files with their declared types, failing on malformed ones."""
    root = f"{run_folder(spark, 'bronze_typed_scan')}/bronze"
    manifest = read_table(spark, tables_dir, "feed_loads").select("load_id", "file_name")
    land_bars_csv(spark, read_table(spark, tables_dir, "price_bars").join(manifest, "load_id"), root)
    return read_bronze_typed(spark, root).select(*BAR_COLUMNS)


BRONZE_TYPED_SCAN_SQL = 'SELECT "timestamp", open, high, low, close, volume, symbol FROM price_bars'
BRONZE_CSV_LAND_SQL = "SELECT * FROM price_bars"
