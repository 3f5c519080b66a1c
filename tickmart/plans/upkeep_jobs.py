"""Upkeep of landed bars: combining small files, and filling holes from trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickmart.operators import bars as B
from tickmart.operators import dedup
from tickmart.plans.bar_jobs import DEDUP_LATEST_SQL
from tickmart.plans.trade_jobs import TRADE_BARS_15M_SQL
from tickmart.schema import BAR_COLUMNS, MEASURES, SILVER_SCHEMA
from tickmart.session import run_folder
from tickmart.sinks.bronze import land_bars_csv, land_empty_files
from tickmart.sinks.compaction import compact_files, compacted_files
from tickmart.sinks.stage import StagedTables
from tickmart.sinks.tables import write_partitioned_by_date
from tickmart.sources.tables import read_table

REPAIRED_SCHEMA = StructType([*SILVER_SCHEMA.fields, StructField("source", StringType())])


def bronze_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every load as its own small file, combine the files by store, symbol
    and month, and remove the small ones once the new files are found to be whole."""
    bars, loads = read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads")
    small = StagedTables(spark, "bronze_compact")
    landed, root = small.folder("landed"), f"{run_folder(spark, 'bronze_compact')}/bronze"
    land_bars_csv(spark, bars.join(loads.select("load_id", "file_name"), "load_id"), landed)
    land_empty_files(spark, loads.join(bars, "load_id", "left_anti"), landed)
    compact_files(spark, landed, loads, root)
    small.drop("landed")
    return compacted_files(spark, root, loads)


def fill_holes(bars: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """All of ``bars``, and those of ``trade_bars`` for whose time and symbol there is none.

    Both have one bar per time and symbol.  ``source`` tells them apart: ``feed``
    or ``trades``.  Bars that have a ``source`` keep it, so a repaired table can be
    repaired again.  Landed bars stay as they are, whatever values they lack.
    """
    source = F.col("source") if "source" in bars.columns else F.lit("feed")
    landed = bars.select("timestamp", "symbol", source.alias("source"), F.struct(*MEASURES).alias("landed"))
    traded = trade_bars.select("timestamp", "symbol", F.struct(*MEASURES).alias("traded"))
    both = landed.join(traded, ["timestamp", "symbol"], "full_outer")
    values = F.when(F.col("source").isNotNull(), F.col("landed")).otherwise(F.col("traded"))
    return both.select("timestamp", "symbol", values.alias("bar"), F.coalesce("source", F.lit("trades")).alias("source")).select(
        "timestamp", "bar.*", "symbol", "source"
    )


def bars_backfill_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed bar table with its holes filled from trade prints, written by date and read back."""
    bars = dedup.dedup_latest(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"))
    path = f"{run_folder(spark, 'bars_backfill_from_trades')}/bars"
    repaired = fill_holes(bars, B.trade_bars(read_table(spark, tables_dir, "trades")))
    write_partitioned_by_date(repaired, path, order=["timestamp", "symbol"])
    return spark.read.schema(REPAIRED_SCHEMA).parquet(path).select(*BAR_COLUMNS, "source")


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
BRONZE_COMPACT_SQL = """
SELECT l.store, l.symbol, strftime(timezone('UTC', l.landed_at), '%Y-%m') AS month, count(DISTINCT l.load_id) AS files,
  count(b.load_id) AS bars, CAST(sum(b.volume) AS BIGINT) AS total_volume
FROM feed_loads l LEFT JOIN price_bars b USING (load_id) GROUP BY ALL
"""

BARS_BACKFILL_SQL = f"""
WITH b AS ({DEDUP_LATEST_SQL}), t AS ({TRADE_BARS_15M_SQL})
SELECT *, 'feed' AS source FROM b
UNION ALL SELECT *, 'trades' FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b."timestamp" = t."timestamp" AND b.symbol = t.symbol)
"""
