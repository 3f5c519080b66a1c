"""Bars: building them from trade prints, resampling them, and time filters.

A bar covers ``[start, start + N)`` and carries its start.  Buckets are
computed from epoch microseconds, so 15-minute windows align to the UTC hour
and days, hours and months are UTC whatever the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions import scalars as K
from tickmart.functions.clock import floor_to_minutes, utc_hour_start, utc_month_start
from tickmart.operators.dedup import dedup_trades
from tickmart.schema import BAR_COLUMNS


def _utc(value: dt.datetime | dt.date) -> dt.datetime:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def bars_from_trades(trades: DataFrame, bucket: Column) -> DataFrame:
    """OHLCV bars per symbol and time bucket from trade prints.

    Copies of a trade id count once and prints without a price are left out.
    open/close are the prices of the earliest/latest print by time (ties: the
    smaller/greater trade id); volume sums non-NULL sizes.
    """
    prints = dedup_trades(trades, ["trade_id", "symbol", "ts", "price", "size"]).where(F.col("price").isNotNull())
    order = K.time_then_long(K.ts_ascending("ts"), "trade_id")
    return (
        prints.groupBy("symbol", bucket.alias("timestamp"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").cast("long").alias("volume"),
        )
        .select(*BAR_COLUMNS)
    )


def trade_bars(trades: DataFrame, minutes: int = 15) -> DataFrame:
    """``minutes``-wide bars aligned to the UTC hour."""
    return bars_from_trades(trades, floor_to_minutes("ts", minutes))


def trade_bars_monthly(trades: DataFrame) -> DataFrame:
    """Calendar-month bars (UTC); ``timestamp`` is the month's first instant."""
    return bars_from_trades(trades, utc_month_start("ts"))


def resample(bars: DataFrame, bucket: Column) -> DataFrame:
    """Roll key-unique bars up into coarser buckets.

    open/close are the earliest/latest bar's values (NULL if that value is
    NULL), high/low the extremes of non-NULL values, volume the sum of
    non-NULL volumes (NULL if none).
    """
    return (
        bars.groupBy("symbol", bucket.alias("_bucket"))
        .agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").cast("long").alias("volume"),
        )
        .withColumnRenamed("_bucket", "timestamp")
        .select(*BAR_COLUMNS)
    )


def hourly(bars: DataFrame) -> DataFrame:
    return resample(bars, utc_hour_start("timestamp"))


def monthly(bars: DataFrame) -> DataFrame:
    return resample(bars, utc_month_start("timestamp"))


def previous_day(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Bars stamped on the UTC day before ``as_of``: ``[as_of - 1 day, as_of)``.

    A range on the bare timestamp, so the predicate reaches the Parquet scan.
    """
    hi = _utc(as_of)
    lo = hi - dt.timedelta(days=1)
    ts = F.col("timestamp")
    return bars.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))


def date_range(bars: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Bars with ``lo <= timestamp <= hi`` (both ends included)."""
    ts = F.col("timestamp")
    return bars.where((ts >= F.lit(_utc(lo))) & (ts <= F.lit(_utc(hi))))
