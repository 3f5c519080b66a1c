"""How rates move: the deepest fall of each symbol, and the symbols that move alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions import scalars as K
from tickmart.functions.clock import epoch_day

_SPAN_DAYS = 30
# Two different ratios of decimal(9,4) prices lie at least 1e-18 apart, so whole
# multiples of this part of the peak tell them apart, and they fit a bigint.
_FALL_STEPS = 9 * 10**18


def deepest_falls(bars: DataFrame) -> DataFrame:
    """Each symbol's deepest fall of ``close`` from an earlier high, and its recovery.

    ``bars`` has one bar per symbol and time; closes that are NULL, 0 or less
    take no part.  Of equally deep falls the earliest counts.  Symbols that never
    fall have no row, and ``recovered_time`` is NULL while the high isn't reached again.

    Highs are carried from span to span of days, so the bars of one symbol are
    compared within spans and not all in one task.
    """
    # With these filters all uses below read the bars alike, so they share one shuffle.
    known = bars.where("close > 0 AND symbol IS NOT NULL AND timestamp IS NOT NULL")
    rates = known.select("symbol", "timestamp", "close", F.floor(epoch_day("timestamp") / _SPAN_DAYS).alias("span"))
    earlier = Window.partitionBy("symbol").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    highs = rates.groupBy("symbol", "span").agg(F.max("close").alias("high"))
    highs = highs.select("symbol", "span", F.max("high").over(earlier).alias("high_before"))
    so_far = Window.partitionBy("symbol", "span").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = (
        rates.withColumn("high", F.max("close").over(so_far))
        .join(highs, ["symbol", "span"])
        .withColumn("peak", F.greatest("high", "high_before"))
        .where("close < peak")
    )
    left = F.expr(f"(CAST(close * 10000 AS DECIMAL(10,0)) * {_FALL_STEPS}) div CAST(peak * 10000 AS DECIMAL(10,0))")
    depth = K.measure_then_time(left.cast(K.KEY), K.ts_ascending("timestamp"))
    troughs = falls.groupBy("symbol").agg(
        F.min_by("timestamp", depth).alias("trough_time"),
        F.min_by("close", depth).alias("trough_rate"),
        F.min_by("peak", depth).alias("peak_rate"),
    )
    at_peak = F.col("close") == F.col("peak_rate")
    back = (F.col("timestamp") > F.col("trough_time")) & (F.col("close") >= F.col("peak_rate"))
    return (
        rates.join(troughs, "symbol")
        .where("close >= peak_rate")
        .groupBy("symbol", "peak_rate", "trough_time", "trough_rate")
        .agg(F.min(F.when(at_peak, F.col("timestamp"))).alias("peak_time"), F.min(F.when(back, F.col("timestamp"))).alias("recovered_time"))
        .select(
            "symbol", "peak_time", "peak_rate", "trough_time", "trough_rate",
            K.percent_diff("peak_rate", "trough_rate").alias("percent_diff"), "recovered_time",
        )
    )


def daily_changes(mart: DataFrame) -> DataFrame:
    """(symbol, date, change): each closing rate above 0 against the symbol's one before, as a fraction."""
    before = F.lag("closing_rate").over(Window.partitionBy("symbol").orderBy("date"))
    # The quotient is a decimal, so equal ratios are equal changes.
    change = (F.col("closing_rate") / before - 1).cast("double")
    return mart.where("closing_rate > 0").select("symbol", "date", change.alias("change")).where("change is not null")


def _correlate(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Rounded correlations and common days of the rows of ``a`` and ``b``, where NaN stands for no change.

    Pairs with too few days, or where either side doesn't vary on them, have NaN.
    """
    in_a, in_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    x, y = np.nan_to_num(a), np.nan_to_num(b)
    days, sum_x, sum_y = in_a @ in_b.T, x @ in_b.T, in_a @ y.T
    squares_x, squares_y = days * (x**2 @ in_b.T), days * (in_a @ (y**2).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    # Where hardly anything varies, the sums above are too coarse: look at the changes themselves.
    flat = (days >= least_days) & ((spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y))
    for i, j in zip(*np.nonzero(flat)):
        common = (in_a[i] * in_b[j]).astype(bool)
        one, other = a[i, common], b[j, common]
        found[i, j] = np.corrcoef(one, other)[0, 1] if np.ptp(one) > 0 and np.ptp(other) > 0 else np.nan
    found[days < least_days] = np.nan
    return np.round(found, 6) + 0.0, days


def _closest(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, days: np.ndarray, top: int) -> Iterator[tuple]:
    """The ``top`` peers of each symbol by correlation, ties by name; ``peers`` is sorted."""
    for symbol, row, common in zip(symbols, found, days):
        order = np.argsort(-row, kind="stable")[: top + 1]  # NaN sorts last
        best = [j for j in order if not np.isnan(row[j]) and peers[j] != symbol]
        yield from ((symbol, peers[j], float(row[j]), int(common[j])) for j in best[:top])


def closest_movers(changes: DataFrame, top: int = 5, least_days: int = 20, block: int = 500) -> DataFrame:
    """For each symbol the ``top`` others whose changes correlate most with its own.

    ``changes`` holds (symbol, date, change).  Pairs count with at least
    ``least_days`` common dates on which both vary.  Correlations are rounded to
    six decimals before they are ranked; ties go to the smaller name.

    Symbols are dealt into blocks of about ``block``, and each task correlates two
    blocks as matrices.  It passes on only the best of each, so no table of all
    pairs or of all pairs by date ever exists.
    """
    # A symbol that always changes alike correlates with nothing.
    series = changes.groupBy("symbol").agg(
        F.collect_list(F.struct("date", "change")).alias("series"), F.min("change").alias("lowest"), F.max("change").alias("highest")
    ).where("lowest < highest")
    blocks = changes.select("symbol").distinct().count() // block + 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    dealt = series.select("symbol", "series", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.select("symbol", "series", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)
        dates = sorted({day["date"] for series in rows["series"] for day in series})
        place = {date: i for i, date in enumerate(dates)}
        table = np.full((len(rows), len(dates)), np.nan)
        for i, series in enumerate(rows["series"]):
            table[i, [place[day["date"]] for day in series]] = [day["change"] for day in series]
        names = rows["symbol"].to_numpy(dtype=object)
        in_low, in_high = (rows["own"] == key[0]).to_numpy(), (rows["own"] == key[1]).to_numpy()
        found, days = _correlate(table[in_low], table[in_high], least_days)
        best = list(_closest(names[in_low], names[in_high], found, days, top))
        if key[0] != key[1]:
            best += _closest(names[in_high], names[in_low], found.T, days.T, top)
        return pd.DataFrame(best, columns=["symbol", "peer", "correlation", "days"])

    best = dealt.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, correlation double, days long")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.select("symbol", rank.alias("rank"), "peer", "correlation", "days").where(F.col("rank") <= top)
