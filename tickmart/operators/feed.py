"""Provider responses: parsing bodies into bars, failures and retries, monthly bars.

A response body is CSV with CRLF line ends: a header, then bars newest first,
without a symbol column (the request names the symbol).  Intraday bars are
stamped ``yyyy-MM-dd HH:mm:ss``, monthly bars ``yyyy-MM-dd``, both UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import MICROS_PER_MINUTE, floor_micros, micros, parse_utc, parse_utc_date
from tickmart.functions.csvtext import field, split_fields
from tickmart.schema import MEASURES, PRICE

OK = 200
INTRADAY = "INTRADAY"
MONTHLY = "MONTHLY"


def tag_symbol(rows: DataFrame, symbol: str) -> DataFrame:
    """Append the requested symbol as the last column of fetched rows."""
    return rows.withColumn("symbol", F.lit(symbol))


def successful(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("status") == OK) & F.col("body").isNotNull())


def body_lines(responses: DataFrame) -> DataFrame:
    """One row per non-empty body line after the header, with the response's metadata."""
    lines = F.split(F.col("body"), "\r\n", -1)
    return (
        responses.select("request_id", "symbol", "function", "requested_at", F.posexplode(lines).alias("_i", "_line"))
        .where((F.col("_i") > 0) & (F.col("_line") != ""))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Bars from successful responses, tagged with the requested symbol.

    No filter and no dedup across responses: overlapping responses repeat bars.
    """
    lines = body_lines(successful(responses)).withColumn("_f", split_fields("_line"))

    def text(i):
        return F.trim(field(F.col("_f"), i))

    ts = F.when(F.col("function") == MONTHLY, parse_utc_date(text(1))).otherwise(parse_utc(text(1), "yyyy-MM-dd HH:mm:ss"))
    return lines.select(
        "request_id",
        "function",
        "requested_at",
        ts.alias("timestamp"),
        *[text(i).try_cast(PRICE).alias(name) for i, name in enumerate(["open", "high", "low", "close"], start=2)],
        text(6).try_cast("long").alias("volume"),
        "symbol",
    )


def failed_requests(responses: DataFrame, retry_minutes: int = 10) -> DataFrame:
    """Failures per symbol and status, and how many were followed within
    ``retry_minutes`` by a successful request for the same symbol and function.

    The retry search is an equi-join on (symbol, function, time bucket): a
    success can only answer failures in its own bucket or the one before, so
    each failure meets a handful of candidates rather than every success of
    its symbol.
    """
    step = retry_minutes * MICROS_PER_MINUTE
    base = responses.select("request_id", "symbol", "function", "status", micros("requested_at").alias("_t"))
    failures = base.where(F.col("status") != OK).withColumn("_b", floor_micros(F.col("_t"), step))
    wins = base.where(F.col("status") == OK).select(
        F.col("symbol").alias("_s"), F.col("function").alias("_fn"), F.col("_t").alias("_ok"),
        F.explode(F.array(floor_micros(F.col("_t"), step), floor_micros(F.col("_t"), step) - F.lit(step))).alias("_wb"),
    )
    cond = (
        (F.col("symbol") == F.col("_s")) & (F.col("function") == F.col("_fn")) & (F.col("_b") == F.col("_wb"))
        & (F.col("_ok") > F.col("_t")) & (F.col("_ok") <= F.col("_t") + F.lit(step))
    )
    retried = failures.join(wins, cond, "left_semi").select("request_id", F.lit(True).alias("_retried"))
    return (
        failures.join(retried, "request_id", "left")
        .groupBy("symbol", "status")
        .agg(F.count("*").alias("requests"), F.count("_retried").alias("retried"))
    )


def monthly_bars(responses: DataFrame) -> DataFrame:
    """One monthly bar per (symbol, month-end date), from the latest response holding it."""
    bars = parse_responses(responses.where(F.col("function") == MONTHLY))
    version = F.struct("requested_at", "request_id", *MEASURES)
    return bars.groupBy("symbol", "timestamp").agg(F.max(version).alias("_w")).select(
        "symbol", "timestamp", *[F.col(f"_w.{m}").alias(m) for m in MEASURES]
    )
