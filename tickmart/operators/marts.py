"""The mart: a nine-column summary of bars per symbol, or per symbol and day.

Columns: total volume, the opening rate (open of the earliest bar), the
closing rate (close of the latest bar), the percent change between them, a
date, and three interval labels around the times of the largest volume, the
highest close and the lowest close.

The summary is one hash aggregation.  Each "value at the extreme" is a
``min_by``/``max_by`` over an exact packed ordering key, so map tasks combine
partial results before the shuffle and a hot symbol never lands whole in one
task's sort.

The same keys make summaries mergeable: ``partial_marts`` keeps them beside the
values, so the summaries of several batches of bars add up to the summary of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions import scalars as K
from tickmart.functions.clock import date_text, epoch_day, interval_label, utc_date_text
from tickmart.schema import MART_COLUMNS

DEFAULT_INTERVAL_MINUTES = 15


def _aggregates() -> list:
    ts = F.col("timestamp")
    t_up = K.ts_ascending(ts)
    t_down = K.ts_descending(ts)
    return [
        F.sum("volume").alias("total_volume"),
        # Earliest bar's open; at a shared time the lowest non-NULL open.
        F.min_by("open", K.time_then_price(t_up, "open", K.PRICE_NULL_LOSES_MIN)).alias("opening_rate"),
        # Latest bar's close; at a shared time the highest non-NULL close.
        F.max_by("close", K.time_then_price(t_up, "close", K.PRICE_NULL_LOSES_MAX)).alias("closing_rate"),
        F.max(ts).alias("_last_ts"),
        # Earliest time holding the largest volume / highest close / lowest close.
        F.max_by(ts, K.measure_then_time(K.long_rank("volume"), t_down)).alias("_max_volume_ts"),
        F.max_by(ts, K.measure_then_time(K.price_rank("close"), t_down)).alias("_max_close_ts"),
        F.min_by(ts, K.measure_then_time(K.price_rank("close"), t_up)).alias("_min_close_ts"),
    ]


def _finish(agg: DataFrame, date_col, interval_minutes: int | Column, *keep: str) -> DataFrame:
    n = interval_minutes
    return agg.select(
        *keep,
        "symbol",
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("opening_rate").cast("decimal(9,4)").alias("opening_rate"),
        F.col("closing_rate").cast("decimal(9,4)").alias("closing_rate"),
        K.percent_diff("opening_rate", "closing_rate").alias("percent_diff"),
        date_col.alias("date"),
        interval_label("_max_volume_ts", n).alias("max_volume_time_interval"),
        interval_label("_max_close_ts", n).alias("max_close_time_interval"),
        interval_label("_min_close_ts", n).alias("min_close_time_interval"),
    ).select(*keep, *MART_COLUMNS)


def symbol_mart(bars: DataFrame, interval_minutes: int = DEFAULT_INTERVAL_MINUTES) -> DataFrame:
    """One row per symbol over all given bars; ``date`` is the day of the latest bar.

    The input is taken as is: deduplicate first (``dedup_exact``) when bars
    may repeat.
    """
    agg = bars.groupBy("symbol").agg(*_aggregates())
    return _finish(agg, utc_date_text("_last_ts"), interval_minutes)


def daily_mart(bars: DataFrame, interval_minutes: int | DataFrame = DEFAULT_INTERVAL_MINUTES) -> DataFrame:
    """One row per symbol and UTC calendar day; ``date`` is that day.

    Where days differ in their bar interval, ``interval_minutes`` is a table of
    date and interval_minutes; days that it lacks have the default.
    """
    agg = bars.groupBy("symbol", epoch_day("timestamp").alias("_day")).agg(*_aggregates())
    if isinstance(interval_minutes, DataFrame):
        by_day = interval_minutes.select(F.unix_date("date").alias("_day"), F.col("interval_minutes").alias("_minutes"))
        agg = agg.join(by_day, "_day", "left")
        interval_minutes = F.coalesce("_minutes", F.lit(DEFAULT_INTERVAL_MINUTES))
    return _finish(agg, date_text(F.date_from_unix_date("_day")), interval_minutes)


# Each value of a partial summary, with the key that orders it against those of
# other batches, and whether the smallest or the largest key wins.
_RANKED = {
    "opening_rate": ("_open_key", F.min_by),
    "closing_rate": ("_close_key", F.max_by),
    "_max_volume_ts": ("_max_volume_key", F.max_by),
    "_max_close_ts": ("_max_close_key", F.max_by),
    "_min_close_ts": ("_min_close_key", F.min_by),
}


def partial_marts(bars: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries of the bars of each symbol and ``keys`` that :func:`merged` can add up."""
    ts, up, down = F.col("timestamp"), K.ts_ascending("timestamp"), K.ts_descending("timestamp")
    return bars.groupBy("symbol", *keys).agg(
        *_aggregates(),
        F.min(K.time_then_price(up, "open", K.PRICE_NULL_LOSES_MIN)).alias("_open_key"),
        F.max(K.time_then_price(up, "close", K.PRICE_NULL_LOSES_MAX)).alias("_close_key"),
        F.max(K.measure_then_time(K.long_rank("volume"), down)).alias("_max_volume_key"),
        F.max(K.measure_then_time(K.price_rank("close"), down)).alias("_max_close_key"),
        F.min(K.measure_then_time(K.price_rank("close"), up)).alias("_min_close_key"),
    )


def merged(*names: str) -> dict[str, Column]:
    """Aggregates that merge the named columns of partial summaries (all of them by default)."""
    found = {"total_volume": F.sum("total_volume"), "_last_ts": F.max("_last_ts")}
    found |= {name: pick(name, key) for name, (key, pick) in _RANKED.items()}
    return {name: found[name] for name in names or found}


def running_symbol_marts(partials: DataFrame, run: str, interval_minutes: int = DEFAULT_INTERVAL_MINUTES) -> DataFrame:
    """The symbol mart after each ``run`` that brought bars, and ``next_run``, the symbol's next one.

    ``partials`` holds what each run brought, by symbol and ``run``, so history
    is merged forwards once instead of being summarised again for every run.
    """
    in_order = Window.partitionBy("symbol").orderBy(run)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = partials.select(
        "symbol", run, F.lead(run).over(in_order).alias("next_run"),
        *[column.over(so_far).alias(name) for name, column in merged().items()],
    )
    return _finish(running, utc_date_text("_last_ts"), interval_minutes, run, "next_run")


def total_volume(bars: DataFrame) -> DataFrame:
    """64-bit sum of non-NULL volume per symbol (NULL if none)."""
    return bars.groupBy("symbol").agg(F.sum("volume").cast("long").alias("total_volume"))


def time_bounds(bars: DataFrame) -> DataFrame:
    """Earliest and latest bar time per symbol."""
    return bars.groupBy("symbol").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def extreme_marks(bars: DataFrame) -> DataFrame:
    """Flag every bar that holds its symbol's first or last time, largest
    volume, or highest or lowest close.  A NULL measure gives false.

    The per-symbol extremes come from one partial aggregation (one small row
    per symbol and map task) and are joined back on ``symbol``; adaptive
    execution broadcasts that side when its measured size allows, instead of
    sending every bar of a hot symbol to a single window task.
    """
    ext = bars.groupBy("symbol").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max("volume").alias("_max_volume"),
        F.max("close").alias("_max_close"),
        F.min("close").alias("_min_close"),
    )
    return bars.join(ext, "symbol").select(
        *[F.col(c) for c in ["timestamp", "open", "high", "low", "close", "volume", "symbol"]],
        _flag(F.col("timestamp") == F.col("_first")).alias("is_first"),
        _flag(F.col("timestamp") == F.col("_last")).alias("is_last"),
        _flag(F.col("volume") == F.col("_max_volume")).alias("is_max_volume"),
        _flag(F.col("close") == F.col("_max_close")).alias("is_max_close"),
        _flag(F.col("close") == F.col("_min_close")).alias("is_min_close"),
    )


def annotate_with_summary(bars: DataFrame, interval_minutes: int = DEFAULT_INTERVAL_MINUTES) -> DataFrame:
    """Every bar with its symbol's mart columns (first and last time, rates,
    percent change and the three interval labels) appended.

    This is the per-bar form of the summary.  It joins each bar to its
    symbol's single mart row instead of running a window over the whole
    symbol, so a hot symbol is never gathered into one task; adaptive
    execution broadcasts the mart side when its measured size allows.
    """
    agg = bars.groupBy("symbol").agg(*_aggregates(), F.min("timestamp").alias("first_ts"))
    summary = _finish(agg, utc_date_text("_last_ts"), interval_minutes).join(
        agg.select("symbol", "first_ts", F.col("_last_ts").alias("last_ts")), "symbol"
    )
    extra = [c for c in summary.columns if c != "symbol"]
    return bars.join(summary, "symbol").select(*bars.columns, *extra)
