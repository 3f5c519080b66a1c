"""Deduplication of landed bars and of trade prints.

Exact dedup treats bars equal in all seven bar columns (NULL equal to NULL)
as one; a revised bar, differing in any value, survives next to the original.
Keyed dedup keeps one bar per (timestamp, symbol): the one from the latest
landing.  Both run as partial/final aggregations, so repeats inside one input
split are removed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_date
from tickmart.schema import BAR_COLUMNS, MEASURES, TRADE_SCHEMA


def dedup_exact(bars: DataFrame) -> DataFrame:
    """One row per distinct combination of the seven bar columns; lineage dropped."""
    return bars.select(*BAR_COLUMNS).distinct()


def attach_landing(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Add each bar's landing time from the load manifest (by ``load_id``)."""
    manifest = loads.select("load_id", "landed_at")
    return bars.join(manifest, "load_id", "left")


def latest_per_key(bars: DataFrame, version_cols: list[str]) -> DataFrame:
    """One bar per (timestamp, symbol): the greatest ``version_cols`` first,
    then the greatest (open, high, low, close, volume), NULL lowest.

    ``max`` over a struct compares field by field with NULL lowest, so the
    winning row's values come out of a single aggregation.
    """
    winner = F.max(F.struct(*[F.col(c) for c in version_cols + MEASURES])).alias("w")
    return bars.groupBy("timestamp", "symbol").agg(winner).select(
        "timestamp", *[F.col(f"w.{m}").alias(m) for m in MEASURES], "symbol"
    ).select(*BAR_COLUMNS)


def dedup_latest(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep one bar per (timestamp, symbol), from the latest landing.

    Loads order by ``landed_at``, ties by the greater ``load_id``; within the
    winning load the greatest (open, high, low, close, volume) wins.
    """
    return latest_per_key(attach_landing(bars, loads), ["landed_at", "load_id"])


def silver_bars(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Key-unique silver bars with their UTC ``date``."""
    return dedup_latest(bars, loads).withColumn("date", utc_date("timestamp"))


def dedup_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``trade_id``.

    The feed delivers a print at least once and every copy is identical in
    all columns, so removing repeated rows keeps exactly one row per id.
    Written as a plain ``distinct`` it plans as a hash aggregation that drops
    copies inside each map task before the shuffle; keying on ``trade_id``
    alone would need ``first()`` over the other columns, which plans as a
    sort-based aggregation.  ``columns`` (which must include ``trade_id``)
    narrows the rows first, so only the needed columns are read and shuffled.
    """
    cols = columns or [f.name for f in TRADE_SCHEMA.fields]
    return trades.select(*cols).distinct()
