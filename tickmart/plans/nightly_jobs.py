"""Nightly runs: replaying them under each night's settings, and what each one published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickmart.functions.clock import date_start, utc_date
from tickmart.operators import feed, marts
from tickmart.operators import settings as S
from tickmart.plans import load_jobs
from tickmart.plans.load_jobs import DailyStore
from tickmart.plans.mart_sql import mart_sql
from tickmart.plans.publish_jobs import read_daily_mart
from tickmart.schema import BAR_COLUMNS, MART_COLUMNS, MART_SCHEMA
from tickmart.session import run_folder
from tickmart.sinks.bronze import land_bars_csv
from tickmart.sinks.stage import StagedTables
from tickmart.sources.tables import read_table


def planned_runs(settings: DataFrame, changes: DataFrame, nights: DataFrame) -> DataFrame:
    """What the settings in force at the start of each ``run_date`` tell its run to do.

    Returns run_date, monthly (the load mode), interval_minutes (the default if
    it is missing or isn't a positive whole number) and symbols.
    """
    moments = nights.select(date_start("run_date").alias("moment"))
    known = S.in_force(settings, changes, moments, ["symbols", "interval_minutes", "time_series_interval"])
    value = lambda key: F.max(F.when(F.col("key") == key, F.col("value")))
    minutes = value("interval_minutes").try_cast("int")
    return known.groupBy("moment").agg(
        F.coalesce(F.upper(value("time_series_interval")) == feed.MONTHLY, F.lit(False)).alias("monthly"),
        F.when(minutes > 0, minutes).otherwise(marts.DEFAULT_INTERVAL_MINUTES).alias("interval_minutes"),
        S.symbol_list(value("symbols")).alias("symbols"),
    ).select(utc_date("moment").alias("run_date"), "monthly", "interval_minutes", "symbols")


def run_nights(spark: SparkSession, responses: DataFrame, runs: DataFrame, store: DailyStore) -> list:
    """Do the planned ``runs`` whose nights are in ``responses``.

    A monthly run lands its symbols' monthly bars under their own root.  Any
    other one lands the bars of the day before and refreshes that day in the
    daily mart, labelled with the interval of the run that loaded it.  Doing a
    run again lands and changes nothing.  Returns the refreshed dates.
    """
    asked = responses.withColumn("run_date", utc_date("requested_at")).join(
        runs.select("run_date", "monthly", F.explode("symbols").alias("symbol")), ["run_date", "symbol"]
    )
    monthly = feed.successful(asked.where(F.col("monthly") & (F.col("function") == feed.MONTHLY)))
    land_bars_csv(spark, load_jobs.landed_response_bars(monthly), store.monthly, if_exists="skip")
    intervals = runs.select(F.date_sub("run_date", 1).alias("date"), "interval_minutes")
    return load_jobs.land_and_refresh(
        spark, load_jobs.previous_day_bars(load_jobs.intraday_ok(asked.where("not monthly"))), store, intervals
    )


def nightly_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart after every nightly run, each under the settings of its night.

    Runs don't depend on each other (each keeps the bars of its own eve only),
    so they are done in monthly batches.
    """
    store = DailyStore(run_folder(spark, "nightly_runs_replay"))
    responses = read_table(spark, tables_dir, "feed_responses")
    night = utc_date("requested_at")
    staged = StagedTables(spark, "nightly-runs")
    runs = staged.put(
        planned_runs(
            read_table(spark, tables_dir, "app_settings"),
            read_table(spark, tables_dir, "settings_changes"),
            responses.select(night.alias("run_date")).distinct(),
        ),
        "runs",
    )
    months = [r.month for r in runs.select(F.trunc("run_date", "month").alias("month")).distinct().orderBy("month").collect()]
    for month in months:
        run_nights(spark, responses.where(F.trunc(night, "month") == F.lit(month)), runs, store)
    staged.drop("runs")
    return read_daily_mart(spark, store.mart)


def bars_by_first_run(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Each distinct bar once, with ``run``, the earliest run that landed it.

    Bars of loads that aren't in the manifest are left out.
    """
    landed = bars.join(loads.select("load_id", F.col("as_of").alias("run")), "load_id")
    return landed.groupBy(*BAR_COLUMNS).agg(F.min("run").alias("run"))


def publish_history(bars: DataFrame, loads: DataFrame, path: str) -> None:
    """Write the symbol mart of every run under ``path``, one folder for each ``run_date``.

    What each run brought is summarised once, and the summaries are merged
    forwards.  A symbol's mart holds until its next bars land, so it is repeated
    for the runs in between.
    """
    runs = loads.select(F.col("as_of").alias("run_date")).distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("run_date"))  # one row for each date
    )
    numbered = loads.join(runs, F.col("as_of") == F.col("run_date")).select("load_id", F.col("number").alias("as_of"))
    brought = marts.partial_marts(bars_by_first_run(bars, numbered), "run")
    last = runs.agg(F.max("number").alias("last"))
    held = marts.running_symbol_marts(brought, "run").join(F.broadcast(last), how="cross")
    until = F.coalesce(F.col("next_run") - 1, "last")
    daily = held.withColumn("number", F.explode(F.sequence("run", until))).join(runs, "number")
    daily.select(*MART_COLUMNS, "run_date").hint("rebalance", "run_date").write.partitionBy("run_date").parquet(path)


def nightly_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol mart that each nightly run published, from the bars landed by then."""
    path = f"{run_folder(spark, 'nightly_mart_history')}/gold"
    publish_history(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "feed_loads"), path)
    schema = StructType([*MART_SCHEMA.fields, StructField("run_date", DateType())])
    return spark.read.schema(schema).parquet(path).select("run_date", *MART_COLUMNS)


# Reference SQL (DuckDB) of both jobs, used by the test-suite.
NIGHTLY_RUNS_REPLAY_SQL = "SELECT * EXCLUDE (minutes) FROM (" + mart_sql(
    r"""
nights AS (SELECT DISTINCT CAST(timezone('UTC', requested_at) AS DATE) AS night FROM feed_responses),
edits AS (SELECT DISTINCT key, value, NULL::TIMESTAMPTZ AS since, NULL::BIGINT AS id FROM app_settings
          UNION ALL SELECT key, value, changed_at, change_id FROM settings_changes),
known AS (SELECT night, key, first(value ORDER BY since DESC NULLS LAST, id DESC) AS value
          FROM nights JOIN edits ON since IS NULL OR since <= timezone('UTC', CAST(night AS TIMESTAMP)) GROUP BY ALL),
runs AS (SELECT night, coalesce(max(TRY_CAST(value AS INT)) FILTER (key = 'interval_minutes'), 15) AS minutes,
         coalesce(max(upper(value)) FILTER (key = 'time_series_interval'), '') = 'MONTHLY' AS monthly,
         max(value) FILTER (key = 'symbols') AS symbols FROM known GROUP BY night),
r AS (SELECT f.*, night, minutes FROM feed_responses f JOIN runs ON CAST(timezone('UTC', requested_at) AS DATE) = night
      WHERE status = 200 AND body IS NOT NULL AND function = 'INTRADAY' AND NOT monthly
      AND list_contains(list_transform(string_split(symbols, ','), lambda item: trim(item)), symbol)),
l AS (SELECT symbol, night, minutes, unnest(string_split(body, chr(13) || chr(10))[2:]) AS line FROM r),
p AS (SELECT *, string_split(line, ',') AS fs FROM l WHERE line <> ''),
bars AS (SELECT DISTINCT timezone('UTC', strptime(trim(fs[1]), '%Y-%m-%d %H:%M:%S')) AS "timestamp",
  CAST(trim(fs[2]) AS DECIMAL(9,4)) AS open, CAST(trim(fs[3]) AS DECIMAL(9,4)) AS high,
  CAST(trim(fs[4]) AS DECIMAL(9,4)) AS low, CAST(trim(fs[5]) AS DECIMAL(9,4)) AS close,
  CAST(trim(fs[6]) AS BIGINT) AS volume, symbol, minutes FROM p
  WHERE CAST(strptime(trim(fs[1]), '%Y-%m-%d %H:%M:%S') AS DATE) = night - 1)""",
    daily=True, minutes="minutes", key="minutes",
) + ")"

NIGHTLY_MART_HISTORY_SQL = mart_sql(
    """runs AS (SELECT DISTINCT as_of AS run_date FROM feed_loads),
bars AS (SELECT DISTINCT run_date, "timestamp", open, high, low, close, volume, b.symbol
         FROM price_bars b JOIN feed_loads l USING (load_id) JOIN runs ON l.as_of <= run_date)""",
    daily=False, key="run_date",
)
