"""Jobs over raw provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_date
from tickmart.functions.stamps import bronze_file_name
from tickmart.operators import feed, marts
from tickmart.operators import settings as S
from tickmart.plans.mart_sql import mart_sql
from tickmart.session import run_folder
from tickmart.sinks.bronze import land_bars_csv
from tickmart.sources.bronze import read_bronze_typed
from tickmart.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def feed_response_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars parsed from every successful response, tagged with the requested symbol."""
    return feed.parse_responses(_responses(spark, tables_dir)).drop("requested_at")


def feed_error_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per symbol and status, with how many were retried successfully."""
    return feed.failed_requests(_responses(spark, tables_dir))


def monthly_feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly bar table from monthly responses, latest response winning."""
    return feed.monthly_bars(_responses(spark, tables_dir))


def monthly_symbol_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-symbol mart over monthly bars, as the monthly load mode publishes it."""
    return marts.symbol_mart(monthly_feed_bars(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.
_PARSE_SQL = r"""
WITH r AS (SELECT * FROM feed_responses WHERE status = 200 AND body IS NOT NULL),
l AS (SELECT request_id, symbol, function, requested_at, unnest(string_split(body, chr(13) || chr(10))) AS line,
             generate_subscripts(string_split(body, chr(13) || chr(10)), 1) AS i FROM r),
f AS (SELECT *, string_split(line, ',') AS fs FROM l WHERE i > 1 AND line <> '')
SELECT request_id, function, requested_at,
  CASE WHEN function = 'MONTHLY' THEN timezone('UTC', try_strptime(trim(fs[1]), '%Y-%m-%d'))
       ELSE timezone('UTC', try_strptime(trim(fs[1]), '%Y-%m-%d %H:%M:%S')) END AS "timestamp",
  TRY_CAST(trim(fs[2]) AS DECIMAL(9,4)) AS open, TRY_CAST(trim(fs[3]) AS DECIMAL(9,4)) AS high,
  TRY_CAST(trim(fs[4]) AS DECIMAL(9,4)) AS low, TRY_CAST(trim(fs[5]) AS DECIMAL(9,4)) AS close,
  TRY_CAST(trim(fs[6]) AS BIGINT) AS volume, symbol
FROM f
"""

FEED_RESPONSE_PARSE_SQL = f"""
SELECT request_id, function, "timestamp", open, high, low, close, volume, symbol FROM ({_PARSE_SQL})
"""

FEED_ERROR_RESPONSES_SQL = """
SELECT f.symbol, f.status, count(*) AS requests,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_responses s WHERE s.status = 200 AND s.symbol = f.symbol
     AND s.function = f.function AND s.requested_at > f.requested_at
     AND s.requested_at <= f.requested_at + INTERVAL 10 MINUTE)) AS retried
FROM feed_responses f WHERE f.status <> 200 GROUP BY 1, 2
"""

MONTHLY_FEED_BARS_SQL = f"""
SELECT symbol, "timestamp", open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY requested_at DESC, request_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM ({_PARSE_SQL}) WHERE function = 'MONTHLY') WHERE rn = 1
"""

MONTHLY_SYMBOL_MART_SQL = mart_sql(f"bars AS ({MONTHLY_FEED_BARS_SQL})", daily=False)


def latest_responses(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """The latest successful intraday response of each symbol in ``universe``."""
    answered = feed.successful(responses).where(F.col("function") == feed.INTRADAY)
    columns = [c for c in responses.columns if c != "symbol"]
    newest = F.max_by(F.struct(*columns), F.struct("requested_at", "request_id")).alias("newest")
    return answered.join(universe.select("symbol"), "symbol", "left_semi").groupBy("symbol").agg(newest).select(
        "symbol", "newest.*"
    )


def scan_quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current intraday bars of every configured symbol, from its latest
    successful response, tagged with the symbol."""
    universe = S.symbol_universe(read_table(spark, tables_dir, "app_settings"))
    latest = latest_responses(read_table(spark, tables_dir, "feed_responses"), universe)
    return feed.parse_responses(latest).drop("request_id", "requested_at")


SCAN_QUOTE_FEED_SQL = r"""
WITH u AS (SELECT DISTINCT trim(item) AS symbol FROM (
    SELECT unnest(string_split(value, ',')) AS item FROM (SELECT DISTINCT value FROM app_settings WHERE key = 'symbols'))
  WHERE trim(item) <> ''),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM feed_responses WHERE function = 'INTRADAY' AND symbol IN (SELECT symbol FROM u)
      AND status = 200 AND body IS NOT NULL) WHERE rn = 1),
l AS (SELECT symbol, function, unnest(string_split(body, chr(13) || chr(10))) AS line,
             generate_subscripts(string_split(body, chr(13) || chr(10)), 1) AS i FROM r),
f AS (SELECT *, string_split(line, ',') AS fs FROM l WHERE i > 1 AND line <> '')
SELECT function, timezone('UTC', try_strptime(trim(fs[1]), '%Y-%m-%d %H:%M:%S')) AS "timestamp",
  TRY_CAST(trim(fs[2]) AS DECIMAL(9,4)) AS open, TRY_CAST(trim(fs[3]) AS DECIMAL(9,4)) AS high,
  TRY_CAST(trim(fs[4]) AS DECIMAL(9,4)) AS low, TRY_CAST(trim(fs[5]) AS DECIMAL(9,4)) AS close,
  TRY_CAST(trim(fs[6]) AS BIGINT) AS volume, symbol
FROM f
"""


def answers_until_success(responses: DataFrame) -> DataFrame:
    """The intraday answers that a run uses: each night, a symbol's answers up to the first success.

    Returns request_id, run_date, symbol, requested_at, status and fetched
    (whether it is the success), without the bodies.
    """
    fetched = F.coalesce((F.col("status") == feed.OK) & F.col("body").isNotNull(), F.lit(False))
    night = Window.partitionBy("run_date", "symbol").orderBy("requested_at", "request_id")
    earlier = F.max("fetched").over(night.rowsBetween(Window.unboundedPreceding, -1))
    return responses.where(F.col("function") == feed.INTRADAY).select(
        "request_id", utc_date("requested_at").alias("run_date"), "symbol", "requested_at", "status", fetched.alias("fetched")
    ).withColumn("earlier", earlier).where(F.coalesce(~F.col("earlier"), F.lit(True))).drop("earlier")


def fetch_nights(spark: SparkSession, responses: DataFrame, universe: DataFrame, root: str) -> DataFrame:
    """Land what the configured symbols' answers brought each night, and report every symbol.

    The bars of the day before go to ``bronze`` under ``root``, failed answers
    to ``failures`` instead of their bodies.  Returns a row for each night and
    symbol of ``universe``: run_date, symbol, attempts, status (of the last
    answer), fetched, and bars, counted in the landed files.
    """
    used = answers_until_success(responses.join(universe, "symbol", "left_semi"))
    used.where("not fetched").drop("fetched").write.parquet(f"{root}/failures")
    answered = responses.join(used.where("fetched").select("request_id"), "request_id", "left_semi")
    bars = feed.parse_responses(answered).where(utc_date("timestamp") == F.date_sub(utc_date("requested_at"), 1))
    land_bars_csv(spark, bars.withColumn("file_name", bronze_file_name("requested_at", "symbol")), f"{root}/bronze")
    landed = read_bronze_typed(spark, f"{root}/bronze").groupBy("file_name").agg(F.count("*").alias("bars"))
    last = F.struct("requested_at", "request_id", "status", "fetched")
    outcomes = used.groupBy("run_date", "symbol").agg(F.count("*").alias("attempts"), F.max(last).alias("last"))
    nights = responses.where(F.col("function") == feed.INTRADAY).select(utc_date("requested_at").alias("run_date")).distinct()
    file_name = F.when(F.col("last.fetched"), bronze_file_name("last.requested_at", "symbol"))
    return (
        nights.crossJoin(universe)  # what the report has a row for
        .join(outcomes, ["run_date", "symbol"], "left")
        .withColumn("file_name", file_name)
        .join(landed, "file_name", "left")
        .select(
            "run_date", "symbol", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last.status",
            F.coalesce("last.fetched", F.lit(False)).alias("fetched"), F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        )
    )


def quote_fetch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every night's fetch of the configured symbols, replayed from the recorded responses."""
    universe = S.symbol_universe(read_table(spark, tables_dir, "app_settings"))
    return fetch_nights(spark, _responses(spark, tables_dir), universe, run_folder(spark, "quote_fetch_run"))


QUOTE_FETCH_RUN_SQL = r"""
WITH u AS (SELECT DISTINCT trim(item) AS symbol FROM (
    SELECT unnest(string_split(value, ',')) AS item FROM (SELECT DISTINCT value FROM app_settings WHERE key = 'symbols'))
  WHERE trim(item) <> ''),
a AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS run_date, status = 200 AND body IS NOT NULL AS ok
      FROM feed_responses WHERE function = 'INTRADAY'),
n AS (SELECT *, coalesce(sum(CAST(ok AS INT)) OVER (PARTITION BY run_date, symbol ORDER BY requested_at, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM a),
o AS (SELECT run_date, symbol, count(*) AS attempts, last(status ORDER BY requested_at, request_id) AS status,
        bool_or(ok) AS fetched, max(body) FILTER (ok) AS body FROM n WHERE earlier = 0 GROUP BY ALL)
SELECT d.run_date, u.symbol, coalesce(attempts, 0) AS attempts, status, coalesce(fetched, false) AS fetched,
  coalesce(len(list_filter(string_split(body, chr(13) || chr(10))[2:], lambda line:
    line[:10] = CAST(d.run_date - 1 AS VARCHAR))), 0) AS bars
FROM (SELECT DISTINCT run_date FROM a) d CROSS JOIN u LEFT JOIN o ON o.run_date = d.run_date AND o.symbol = u.symbol
"""
