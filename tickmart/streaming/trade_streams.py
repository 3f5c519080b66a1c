"""Streams over the trade feed: dedup, running volume and 15-minute bars.

Trade batches land as Parquet files in order of arrival (``received_at``);
the streams read them with the declared trade schema.

Prints may be delivered again at any time, so every print ever seen has to be
known.  They are kept in a table by trade day, not in the state of the stream:
copies of a print have the same trade time, so a batch is only checked against
the days of its own prints, and older days cost nothing however long the stream
runs.  What is derived from new prints (volumes, bars) is kept by batch and merged,
so a batch that is repeated after a failure replaces what it left.

The watermarked bar stream emits each bar once its window can no longer change
and drops prints arriving later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from tickmart.functions import scalars as K
from tickmart.functions.clock import floor_to_minutes, utc_date
from tickmart.operators.dedup import dedup_trades
from tickmart.schema import BAR_COLUMNS, BAR_SCHEMA, SILVER_SCHEMA, TRADE_SCHEMA
from tickmart.session import run_folder
from tickmart.sinks.stage import StagedTables
from tickmart.sinks.tables import replace_date_partitions, touched_dates
from tickmart.sinks.versions import read_newest_version, write_new_version
from tickmart.sources.tables import read_present_dates, read_table
from tickmart.streaming.runner import land_and_stream, months_of

TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]
_BY_BATCH = [StructField("date", DateType()), StructField("batch_id", LongType())]
PRINTS_SCHEMA = StructType([*TRADE_SCHEMA.fields, *_BY_BATCH])
_ORDER = [StructField("first", DecimalType(38, 0)), StructField("last", DecimalType(38, 0))]
PARTS_SCHEMA = StructType([*BAR_SCHEMA.fields, *_ORDER, *_BY_BATCH])


def trade_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = 100) -> DataFrame:
    """The landed trades; without a limit, each trigger reads all that has landed."""
    reader = spark.readStream.schema(TRADE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def arrival_waves(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Functions that land the trades of each month of arrival, in order."""
    trades = read_table(spark, tables_dir, "trades")

    def wave(i, month):
        def land():
            batch = trades.where(F.date_trunc("month", "received_at") == F.lit(month))
            batch.sortWithinPartitions("received_at", "trade_id").write.parquet(f"{root}/wave={i:04d}")

        return land

    return [wave(i, m) for i, m in enumerate(months_of(trades, "received_at"))]


def _bar_aggregates():
    order = K.time_then_long(K.ts_ascending("ts"), "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("long").alias("volume"),
    ]


def _replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write what a batch gave, by date, in place of what an earlier attempt at it wrote."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch_id")
        .parquet(path)
    )


def keep_new_prints(spark: SparkSession, batch: DataFrame, batch_id: int, prints: str) -> tuple[DataFrame, list]:
    """Add the prints of a batch that the table ``prints`` lacks; returns them and their dates."""
    staged = StagedTables(spark, "new-prints")
    incoming = staged.put(dedup_trades(batch).withColumn("date", utc_date("ts")), "incoming")
    dates = touched_dates(incoming)
    known = read_present_dates(spark, prints, PRINTS_SCHEMA, dates).where(F.col("batch_id") != batch_id)
    new = incoming.join(known.select("date", "trade_id"), ["date", "trade_id"], "left_anti")
    _replace_batch(new.select(*TRADE_COLUMNS, "date"), batch_id, prints)
    staged.drop("incoming")
    return read_present_dates(spark, prints, PRINTS_SCHEMA, dates).where(F.col("batch_id") == batch_id), dates


def _stream_new_prints(spark: SparkSession, tables_dir: str, base: str, use: Callable[[DataFrame, list, int], None]) -> None:
    """Stream the trades in waves of arrival, restarting in between; ``use`` gets each batch's new prints."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new, dates = keep_new_prints(spark, batch, batch_id, f"{base}/prints")
        use(new, dates, batch_id)

    def build():
        return (
            trade_stream(spark, f"{base}/arrivals")
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{base}/checkpoint")
        )

    land_and_stream(arrival_waves(spark, tables_dir, f"{base}/arrivals"), build)


def streaming_trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward each trade id once over the whole stream, across restarts."""
    base = run_folder(spark, "streaming_trade_dedup")
    _stream_new_prints(spark, tables_dir, base, lambda new, dates, batch_id: None)
    return spark.read.schema(PRINTS_SCHEMA).parquet(f"{base}/prints").select(*TRADE_COLUMNS)


def add_volumes(spark: SparkSession, new: DataFrame, batch_id: int, totals: str) -> None:
    """Add a batch's new prints to the running totals, kept as one version for each batch."""
    size = new.groupBy("symbol").agg(F.sum("size").cast("long").alias("volume"), F.count("*").alias("trades"))
    before = read_newest_version(spark, totals, before=batch_id)
    if before is not None:
        size = size.union(before).groupBy("symbol").agg(
            F.sum("volume").cast("long").alias("volume"), F.sum("trades").cast("long").alias("trades")
        )
    write_new_version(size, totals, batch_id)


def streaming_symbol_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running volume and distinct print count per symbol."""
    base = run_folder(spark, "streaming_symbol_volume")
    _stream_new_prints(
        spark, tables_dir, base, lambda new, dates, batch_id: add_volumes(spark, new, batch_id, f"{base}/volume")
    )
    found = read_newest_version(spark, f"{base}/volume")
    return spark.createDataFrame([], "symbol string, volume long, trades long") if found is None else found


def add_to_bars(spark: SparkSession, new: DataFrame, dates: list, batch_id: int, parts: str, bars: str) -> None:
    """Bring the bars of ``dates`` up to date with a batch's new prints.

    What each batch gives for a bar is kept with the order of its first and last
    print, so the parts of a bar can be merged whenever its prints arrived.
    """
    if not dates:
        return
    order = K.time_then_long(K.ts_ascending("ts"), "trade_id")
    part = new.where("price is not null").groupBy("symbol", floor_to_minutes("ts", 15).alias("timestamp")).agg(
        *_bar_aggregates(), F.min(order).alias("first"), F.max(order).alias("last")
    )
    _replace_batch(part.withColumn("date", utc_date("timestamp")), batch_id, parts)
    merged = read_present_dates(spark, parts, PARTS_SCHEMA, dates).groupBy("symbol", "timestamp", "date").agg(
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    )
    replace_date_partitions(merged.select(*BAR_COLUMNS, "date"), bars)


def streaming_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute bars kept current from the trade stream, late prints included."""
    base = run_folder(spark, "streaming_trade_bars")
    _stream_new_prints(
        spark, tables_dir, base,
        lambda new, dates, batch_id: add_to_bars(spark, new, dates, batch_id, f"{base}/parts", f"{base}/bars"),
    )
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{base}/bars").select(*BAR_COLUMNS)


def streaming_trade_bars_watermarked(spark: SparkSession, tables_dir: str, lateness: str = "1 hour") -> DataFrame:
    """15-minute bars emitted once final: prints later than ``lateness``
    behind the newest print of earlier arrivals are dropped, and each bar is
    written once.

    All that has arrived is read in one trigger.  The watermark moves between
    triggers, so a split of one arrival into several would drop prints that
    are on time, depending on how many files they lie in.
    """
    base = run_folder(spark, "streaming_trade_bars_watermarked")
    arrivals, out, checkpoint = f"{base}/arrivals", f"{base}/bars", f"{base}/checkpoint"

    def build():
        bars = (
            trade_stream(spark, arrivals, max_files_per_trigger=None)
            .withWatermark("ts", lateness)
            .dropDuplicates(["trade_id", "ts"])
            .where(F.col("price").isNotNull())
            .groupBy("symbol", F.window("ts", "15 minutes"))
            .agg(*_bar_aggregates())
            .select(F.col("window.start").alias("timestamp"), "open", "high", "low", "close", "volume", "symbol")
        )
        return (
            bars.writeStream.outputMode("append")
            .format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
        )

    land_and_stream(arrival_waves(spark, tables_dir, arrivals), build)
    return spark.read.parquet(out).select(*BAR_COLUMNS)


# Reference SQL (DuckDB) of the running volume once the whole stream is read.
SYMBOL_VOLUME_SQL = """
SELECT symbol, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades FROM (SELECT DISTINCT * FROM trades) GROUP BY symbol
"""
