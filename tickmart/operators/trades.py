"""Trade-print measures: lateness against bar close, approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import MICROS_PER_MINUTE, epoch_day, floor_micros, micros
from tickmart.operators.dedup import dedup_trades


def late_prints(trades: DataFrame, bar_minutes: int = 15, grace_minutes: int = 15) -> DataFrame:
    """Per symbol and UTC day: prints, and prints received more than
    ``grace_minutes`` after the end of their ``bar_minutes`` bar."""
    step = bar_minutes * MICROS_PER_MINUTE
    bar_end = floor_micros(micros("ts"), step) + F.lit(step)
    late = micros("received_at") > bar_end + F.lit(grace_minutes * MICROS_PER_MINUTE)
    prints = dedup_trades(trades, ["trade_id", "symbol", "ts", "received_at"]).select("symbol", "ts", late.alias("_late"))
    return prints.groupBy("symbol", epoch_day("ts").alias("_day")).agg(
        F.count("*").alias("trades"), F.count_if("_late").alias("late")
    ).select(
        "symbol", F.date_from_unix_date("_day").cast("string").alias("date"), "trades", "late"
    )


def approx_distinct_symbols_per_day(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per UTC day.

    The sketch merges across map tasks, so no task ever holds a day's symbols
    whole; with ``rsd`` 0.01 the estimate stays well within 5% of the count.
    """
    return trades.groupBy(epoch_day("ts").alias("_day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("est_symbols")
    ).select(F.date_from_unix_date("_day").cast("string").alias("date"), "est_symbols")


def approx_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile print size per symbol (copies once, NULL sizes out).

    ``percentile_approx`` keeps a mergeable sketch per symbol and map task; its
    answers are actual sizes whose rank is within ``1/accuracy`` of the exact one.
    """
    sizes = dedup_trades(trades, ["trade_id", "symbol", "size"]).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return sizes.groupBy("symbol").agg(q.alias("_q")).select(
        "symbol", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95")
    )
