"""Silver bar tables: a full rebuild, and load-by-load merges into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickmart.functions.clock import utc_date
from tickmart.operators import dedup, marts
from tickmart.plans.bar_jobs import DEDUP_LATEST_SQL
from tickmart.plans.mart_sql import mart_sql
from tickmart.schema import BAR_COLUMNS, MART_COLUMNS, MART_SCHEMA, SILVER_SCHEMA
from tickmart.session import run_folder
from tickmart.sinks.paths import path_exists
from tickmart.sinks.stage import StagedTables
from tickmart.sinks.tables import replace_date_partitions, touched_dates, write_partitioned_by_date
from tickmart.sources.tables import read_present_dates, read_table

SILVER_COLUMNS = BAR_COLUMNS + ["date"]
_VERSION = ["landed_at", "load_id"]
MERGED_SCHEMA = StructType(
    [*SILVER_SCHEMA.fields, StructField("landed_at", TimestampType()), StructField("load_id", LongType())]
)


def materialize(bars: DataFrame, loads: DataFrame, path: str) -> None:
    """Rebuild the key-unique silver table at ``path``, partitioned by date,
    rows ordered by timestamp and symbol within each file."""
    write_partitioned_by_date(dedup.silver_bars(bars, loads), path, mode="overwrite", order=["timestamp", "symbol"])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def bind_view(spark: SparkSession, bars: DataFrame, name: str = "bars") -> DataFrame:
    """Point one stable view name at whichever bar table the jobs should read
    (landed files, a database table or the materialised silver table)."""
    bars.createOrReplaceTempView(name)
    return spark.table(name)


def silver_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver from all landed bars, the latest landing winning per key."""
    path = f"{run_folder(spark, 'silver_materialize')}/silver"
    materialize(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"), path)
    return read_silver(spark, path)


def bar_view_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol mart read through one view name, bound in turn to the bars of
    one store, to their key-unique table, and to the bars of the other store."""
    base = run_folder(spark, "bar_view_switch")
    loads = read_table(spark, tables_dir, "feed_loads")
    stored = read_table(spark, tables_dir, "price_bars").join(loads.select("load_id", "store"), "load_id")
    in_store = lambda store: stored.where(F.col("store") == store).drop("store")
    materialize(in_store("hdfs"), loads, f"{base}/silver")
    sources = {
        "hdfs": dedup.dedup_exact(in_store("hdfs")),
        "unique": read_silver(spark, f"{base}/silver"),
        "s3": dedup.dedup_exact(in_store("s3")),
    }
    for source, bars in sources.items():
        bind_view(spark, bars, "current_bars")
        marts.symbol_mart(spark.table("current_bars")).write.parquet(f"{base}/mart/source={source}")
    spark.catalog.dropTempView("current_bars")
    schema = StructType([*MART_SCHEMA.fields, StructField("source", StringType())])
    return spark.read.schema(schema).parquet(f"{base}/mart").select("source", *MART_COLUMNS)


def _store_sql(source: str, store: str, unique: bool) -> str:
    rank = """row_number() OVER (PARTITION BY b."timestamp", b.symbol ORDER BY l.landed_at DESC, b.load_id DESC,
      b.open DESC NULLS LAST, b.high DESC NULLS LAST, b.low DESC NULLS LAST, b.close DESC NULLS LAST,
      b.volume DESC NULLS LAST)"""
    bars = f"""bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM (
      SELECT b.*, {rank if unique else 1} AS place FROM price_bars b JOIN feed_loads l USING (load_id)
      WHERE l.store = '{store}') WHERE place = 1)"""
    return f"SELECT '{source}' AS source, * FROM ({mart_sql(bars, daily=False)})"


BAR_VIEW_SWITCH_SQL = " UNION ALL ".join(
    [_store_sql("hdfs", "hdfs", False), _store_sql("unique", "hdfs", True), _store_sql("s3", "s3", False)]
)


def _winners(rows: DataFrame) -> DataFrame:
    """Newest version per key, keeping its landing so later merges can compare."""
    w = F.max(F.struct(*[F.col(c) for c in _VERSION + ["open", "high", "low", "close", "volume"]])).alias("_w")
    return rows.groupBy("timestamp", "symbol").agg(w).select(
        "timestamp", *[F.col(f"_w.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
        "symbol", *[F.col(f"_w.{c}").alias(c) for c in _VERSION],
    )


def merge_loads(spark: SparkSession, bars: DataFrame, loads: DataFrame, silver_path: str, ledger_path: str) -> list:
    """Upsert a batch of loads into the silver table by (timestamp, symbol).

    Loads already recorded in the ledger are skipped, so merging a load again
    changes nothing.  Within the batch the latest landing wins per key (as if
    the loads were merged one by one in landing order), and a stored bar is
    replaced only by a later landing.  Only the dates the batch touches are
    rewritten; the merged loads are then recorded.  Returns the touched dates.
    """
    batch_loads = loads.select("load_id", "landed_at")
    if path_exists(spark, ledger_path):
        batch_loads = batch_loads.join(spark.read.parquet(ledger_path), "load_id", "left_anti")
    rows = bars.join(batch_loads, "load_id")
    incoming = _winners(rows).withColumn("date", utc_date("timestamp"))
    staged = StagedTables(spark, "silver-merge")
    incoming = staged.put(incoming, "batch")
    dates = touched_dates(incoming)
    if dates:
        stored = read_present_dates(spark, silver_path, MERGED_SCHEMA, dates)
        merged = _winners(stored.unionByName(incoming)).withColumn("date", utc_date("timestamp"))
        # The partitions being replaced are also being read: materialise first.
        replace_date_partitions(staged.put(merged, "merged"), silver_path, order=["timestamp", "symbol"])
    batch_loads.select("load_id").write.mode("append").parquet(ledger_path)
    staged.drop("batch", "merged")
    return dates


def silver_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed loads into silver month by month of landing, then
    merge the first month again, which must change nothing."""
    base = run_folder(spark, "silver_merge_upsert")
    silver, ledger = f"{base}/silver", f"{base}/merged_loads"
    bars = read_table(spark, tables_dir, "price_bars")
    loads = read_table(spark, tables_dir, "feed_loads")
    month = F.date_trunc("month", "landed_at")
    months = [r[0] for r in loads.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        merge_loads(spark, bars, loads.where(month == F.lit(m)), silver, ledger)
    if months:
        merge_loads(spark, bars, loads.where(month == F.lit(months[0])), silver, ledger)
    return read_silver(spark, silver)


# Reference SQL (DuckDB) of both jobs: the latest landing per key, with its UTC date.
SILVER_SQL = f"""
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM ({DEDUP_LATEST_SQL})
"""
