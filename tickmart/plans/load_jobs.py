"""Load pipelines: initial full load, daily incremental load, catch-up load.

All three parse provider responses, land them as bronze CSV files (one per
symbol and request, intraday and monthly under separate roots), read the
landed files back with a declared schema and refresh a mart.  The daily
loads keep a silver table of landed bars partitioned by date, recompute the
daily mart for every date they touch from all of that date's bars, and
replace only those date partitions, so a late or repeated load corrects the
days it touches and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickmart.functions.clock import utc_date
from tickmart.functions.stamps import bronze_file_name, file_epoch
from tickmart.operators import dedup, feed, marts
from tickmart.operators import settings as S
from tickmart.plans.feed_jobs import MONTHLY_SYMBOL_MART_SQL
from tickmart.plans.mart_sql import mart_sql
from tickmart.plans.publish_jobs import publish_daily_mart, read_daily_mart
from tickmart.schema import BAR_COLUMNS, BAR_SCHEMA, MEASURES
from tickmart.session import many_files_per_task, run_folder
from tickmart.sinks import gold, search
from tickmart.sinks.bronze import land_bars_csv, land_bars_csv_by_day, with_landing_day
from tickmart.sinks.paths import path_exists
from tickmart.sinks.stage import StagedTables
from tickmart.sinks.versions import read_newest_version, write_new_version
from tickmart.sinks.tables import touched_dates
from tickmart.sources.bronze import read_bronze_typed
from tickmart.sources.tables import read_dates, read_table

SILVER_LANDED_SCHEMA = StructType(
    BAR_SCHEMA.fields + [StructField("file_name", StringType()), StructField("date", DateType())]
)


def landed_response_bars(responses: DataFrame) -> DataFrame:
    """Bars of successful responses with the bronze file each lands in."""
    return feed.parse_responses(responses).withColumn("file_name", bronze_file_name("requested_at", "symbol"))


class DailyStore:
    """Folders of one daily-load deployment: bronze, silver, ledger, mart and index."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = f"{self.root}/bronze/intraday"
        self.monthly = f"{self.root}/bronze/monthly"
        self.silver = f"{self.root}/silver/bars"
        self.ledger = f"{self.root}/silver/landed_files"
        self.mart = f"{self.root}/gold/daily_mart"
        self.index = f"{self.root}/index/daily_mart"
        self.state = f"{self.root}/state/last_loaded_day"


def land_and_refresh(
    spark: SparkSession, bars: DataFrame, store: DailyStore, interval_minutes: int | DataFrame
) -> list:
    """Land bars (files already landed are skipped), add this batch's files
    that silver does not hold yet, and recompute and republish the daily mart
    of the touched dates.

    Only files of the batch's landing days are read back and only the touched
    dates of silver are opened, so a run costs what its batch costs, not what
    the whole history costs; file names are only ever joined, never gathered.
    Re-running with the same bars lands nothing and changes nothing.  After a failure at any step the run can be
    repeated: the ledger records files only once the mart holds their bars, and
    bars that reach silver twice are removed by the exact dedup in the mart.
    Returns the touched dates.
    """
    staged = StagedTables(spark, "daily-load")
    try:
        return _land_and_refresh(spark, bars, store, interval_minutes, staged)
    finally:
        staged.drop("batch", "landed")


def _land_and_refresh(
    spark: SparkSession, bars: DataFrame, store: DailyStore, interval_minutes: int | DataFrame, staged: StagedTables
) -> list:
    if path_exists(spark, store.ledger):
        done = spark.read.schema("file_name string").parquet(store.ledger)
        bars = bars.join(done, "file_name", "left_anti")
    # The batch is parsed once and reused by the landing and its checks.
    batch = staged.put(bars, "batch")
    days = touched_dates(with_landing_day(batch), "landed")
    if not days:
        return []
    land_bars_csv_by_day(batch, store.bronze)
    landed = read_bronze_typed(spark, store.bronze, days)
    own = landed.join(batch.select("file_name").distinct(), "file_name", "left_semi")
    columns = [field.name for field in SILVER_LANDED_SCHEMA]
    with many_files_per_task(spark):
        fresh = staged.put(own.withColumn("date", utc_date("timestamp")).select(*columns), "landed")
    dates = touched_dates(fresh)
    if not dates:
        return []
    fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(store.silver)
    silver = read_dates(spark, store.silver, SILVER_LANDED_SCHEMA, dates)
    mart = marts.daily_mart(dedup.dedup_exact(silver.select(*BAR_COLUMNS)), interval_minutes)
    publish_daily_mart(spark, mart, store.mart, store.index, dates=dates)
    fresh.select("file_name").distinct().write.mode("append").parquet(store.ledger)
    return dates


def previous_day_bars(responses: DataFrame) -> DataFrame:
    """Bars dated the UTC day before their response's request day."""
    bars = landed_response_bars(responses)
    return bars.where(utc_date("timestamp") == F.date_sub(utc_date("requested_at"), 1))


def intraday_ok(responses: DataFrame) -> DataFrame:
    return feed.successful(responses).where(F.col("function") == feed.INTRADAY)


def intraday_answers(responses: DataFrame) -> DataFrame:
    """Intraday responses with a success status, whether they have a body or not."""
    return responses.where((F.col("status") == feed.OK) & (F.col("function") == feed.INTRADAY))


def run_incremental(spark: SparkSession, responses: DataFrame, store: DailyStore, interval_minutes: int) -> list:
    """Daily runs for the request days in ``responses``: keep each response's
    previous-day bars, land them and refresh the touched dates."""
    return land_and_refresh(spark, previous_day_bars(intraday_ok(responses)), store, interval_minutes)


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load: land every successful response (monthly apart from
    intraday), read the intraday files back and publish the symbol mart."""
    base = run_folder(spark, "full_load")
    n = S.interval_minutes(read_table(spark, tables_dir, "app_settings"))
    bars = landed_response_bars(feed.successful(read_table(spark, tables_dir, "feed_responses")))
    land_bars_csv(spark, bars.where(F.col("function") == feed.INTRADAY), f"{base}/bronze/intraday")
    land_bars_csv(spark, bars.where(F.col("function") == feed.MONTHLY), f"{base}/bronze/monthly")
    landed = read_bronze_typed(spark, f"{base}/bronze/intraday").select(*BAR_COLUMNS)
    mart = marts.symbol_mart(dedup.dedup_exact(landed), n)
    with many_files_per_task(spark):
        snapshot, _ = gold.publish(
            mart,
            [
                lambda m: gold.write_snapshot(m, f"{base}/gold"),
                lambda m: search.write_documents(spark, search.to_documents(m), f"{base}/index"),
            ],
        )
    return gold.read_mart(spark, snapshot)


def monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly load mode: land every successful monthly response under the
    monthly root, read the files back, keep each (symbol, month-end) bar from
    the newest file, and publish the per-symbol mart of monthly bars."""
    base = run_folder(spark, "monthly_load")
    responses = feed.successful(read_table(spark, tables_dir, "feed_responses"))
    land_bars_csv(spark, landed_response_bars(responses.where(F.col("function") == feed.MONTHLY)), f"{base}/bronze/monthly")
    landed = read_bronze_typed(spark, f"{base}/bronze/monthly")
    version = F.struct(file_epoch("file_name").alias("_e"), F.col("file_name").alias("_n"), *[F.col(m) for m in MEASURES])
    bars = landed.groupBy("symbol", "timestamp").agg(F.max(version).alias("_w")).select(
        "timestamp", *[F.col(f"_w.{m}").alias(m) for m in MEASURES], "symbol"
    )
    snapshot, _ = gold.publish(
        marts.symbol_mart(bars),
        [
            lambda m: gold.write_snapshot(m, f"{base}/gold/monthly"),
            lambda m: search.write_documents(spark, search.to_documents(m), f"{base}/index/monthly"),
        ],
    )
    return gold.read_mart(spark, snapshot)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily loads over every request day in the responses, then the first
    month of them again (a repeated run must change nothing).

    The runs are independent (each keeps only its own previous-day bars), so
    they are landed in monthly batches rather than one Spark job per day.
    """
    store = DailyStore(f"{run_folder(spark, 'incremental_load')}")
    n = S.interval_minutes(read_table(spark, tables_dir, "app_settings"))
    responses = read_table(spark, tables_dir, "feed_responses")
    month = F.date_trunc("month", "requested_at")
    months = [r[0] for r in responses.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        run_incremental(spark, responses.where(month == F.lit(m)), store, n)
    if months:
        run_incremental(spark, responses.where(month == F.lit(months[0])), store, n)
    return read_daily_mart(spark, store.mart)


def catch_up_bars(responses: DataFrame, state: DataFrame | None) -> DataFrame:
    """Bars each response contributes when missed days are caught up.

    Per symbol, responses in request order: a response on day A contributes
    its bars dated strictly between P and A, where P is the day before the
    previous response's day, the remembered last loaded day for the first
    response of a batch, or A minus two days for a symbol never loaded.  A
    response without a body contributes nothing but counts as loaded.
    """
    ok = intraday_answers(responses).withColumn("_a", utc_date("requested_at"))
    w = Window.partitionBy("symbol").orderBy("requested_at", "request_id")
    with_prev = ok.withColumn("_prev", F.date_sub(F.lag("_a").over(w), 1))
    if state is not None:
        with_prev = with_prev.join(state.withColumnRenamed("last_loaded_day", "_state"), "symbol", "left")
    else:
        with_prev = with_prev.withColumn("_state", F.lit(None).cast("date"))
    p = F.coalesce("_prev", "_state", F.date_sub("_a", 2))
    bounds = with_prev.withColumn("_p", p)
    bars = landed_response_bars(bounds.drop("_prev", "_state"))
    # parse_responses keeps response columns by name only; re-attach the bounds.
    keyed = bounds.select("request_id", "_a", "_p")
    d = utc_date("timestamp")
    return bars.join(keyed, "request_id").where((d > F.col("_p")) & (d < F.col("_a"))).drop("_a", "_p")


def next_state(responses: DataFrame, state: DataFrame | None) -> DataFrame:
    """Last loaded day per symbol after a batch: the day before its latest request."""
    latest = intraday_answers(responses).groupBy("symbol").agg(
        F.date_sub(utc_date(F.max("requested_at")), 1).alias("last_loaded_day")
    )
    if state is None:
        return latest
    return state.join(latest, "symbol", "left_anti").unionByName(latest)


def run_catch_up(spark: SparkSession, responses: DataFrame, store: DailyStore, interval_minutes: int) -> list:
    """One catch-up run: contribute bars per the remembered last loaded day,
    land them, refresh touched dates, then remember the new last days."""
    state = read_newest_version(spark, store.state)
    dates = land_and_refresh(spark, catch_up_bars(responses, state), store, interval_minutes)
    write_new_version(next_state(responses, state).coalesce(1), store.state)
    return dates


def catch_up_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up loads over the responses in monthly batches, remembering the
    last loaded day per symbol between batches."""
    store = DailyStore(f"{run_folder(spark, 'catch_up_load')}")
    responses = read_table(spark, tables_dir, "feed_responses")
    month = F.date_trunc("month", "requested_at")
    months = [r[0] for r in responses.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        run_catch_up(spark, responses.where(month == F.lit(m)), store, 15)
    return read_daily_mart(spark, store.mart)


# Reference SQL (DuckDB) of the three loads, used by the test-suite.
_BODY_BARS = r"""
r AS (SELECT * FROM feed_responses WHERE status = 200 AND body IS NOT NULL AND function = 'INTRADAY'),
l AS (SELECT request_id, symbol, requested_at, unnest(string_split(body, chr(13) || chr(10))) AS line,
             generate_subscripts(string_split(body, chr(13) || chr(10)), 1) AS i FROM r),
p AS (SELECT request_id, symbol, requested_at, string_split(line, ',') AS fs FROM l WHERE i > 1 AND line <> ''),
bb AS (SELECT request_id, requested_at, timezone('UTC', strptime(trim(fs[1]), '%Y-%m-%d %H:%M:%S')) AS "timestamp",
  CAST(trim(fs[2]) AS DECIMAL(9,4)) AS open, CAST(trim(fs[3]) AS DECIMAL(9,4)) AS high,
  CAST(trim(fs[4]) AS DECIMAL(9,4)) AS low, CAST(trim(fs[5]) AS DECIMAL(9,4)) AS close,
  CAST(trim(fs[6]) AS BIGINT) AS volume, symbol FROM p)"""

FULL_LOAD_SQL = mart_sql(
    _BODY_BARS.strip() + ',\nbars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM bb)',
    daily=False,
)

# The monthly load publishes the mart of the latest monthly bars.
MONTHLY_LOAD_SQL = MONTHLY_SYMBOL_MART_SQL

INCREMENTAL_LOAD_SQL = mart_sql(
    _BODY_BARS.strip()
    + """,
bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM bb
         WHERE CAST(timezone('UTC', "timestamp") AS DATE) = CAST(timezone('UTC', requested_at) AS DATE) - 1)""",
    daily=True,
)

CATCH_UP_LOAD_SQL = mart_sql(
    _BODY_BARS.strip()
    + """,
resp AS (SELECT request_id, CAST(timezone('UTC', requested_at) AS DATE) AS a,
  coalesce(lag(CAST(timezone('UTC', requested_at) AS DATE)) OVER (PARTITION BY symbol ORDER BY requested_at, request_id) - 1,
           CAST(timezone('UTC', requested_at) AS DATE) - 2) AS pd
  FROM feed_responses WHERE status = 200 AND function = 'INTRADAY'),
bars AS (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM bb JOIN resp USING (request_id)
         WHERE CAST(timezone('UTC', "timestamp") AS DATE) > pd AND CAST(timezone('UTC', "timestamp") AS DATE) < a)""",
    daily=True,
)
