"""Data-quality checks over landed bars and their load manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import MICROS_PER_MINUTE, epoch_day, micros, utc_date
from tickmart.schema import BAR_COLUMNS, MEASURES, PRICES

GRID_MINUTES = 15


def grid_gaps(bars: DataFrame, minutes: int = GRID_MINUTES) -> DataFrame:
    """Symbol-days whose bar grid has holes between the day's first and last bar.

    Failed-fetch bars at the epoch (1970-01-01 00:00:00) are left out.
    """
    step = minutes * MICROS_PER_MINUTE
    stamps = bars.select("symbol", "timestamp").where(micros("timestamp") != 0).distinct()
    per_day = stamps.groupBy("symbol", epoch_day("timestamp").alias("_day")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("bars")
    )
    span = F.floor((micros("last_ts") - micros("first_ts")) / F.lit(step)).cast("long")
    return (
        per_day.select(
            "symbol",
            F.date_from_unix_date("_day").cast("string").alias("date"),
            "first_ts",
            "last_ts",
            "bars",
            (span + F.lit(1) - F.col("bars")).alias("missing"),
        )
        .where(F.col("missing") > 0)
    )


def revisions(bars: DataFrame) -> DataFrame:
    """Bar keys that landed with conflicting values: versions and loads per key."""
    version = F.struct(*MEASURES)
    return (
        bars.groupBy("timestamp", "symbol")
        .agg(F.count_distinct(version).alias("versions"), F.count_distinct("load_id").alias("loads"))
        .where(F.col("versions") >= 2)
    )


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def sanity_reasons(bars: DataFrame, minutes: int = GRID_MINUTES) -> DataFrame:
    """Every landed row with the array ``reasons`` of the bar rules it breaks."""
    p = {c: F.col(c) for c in PRICES}
    null_measure = _any([F.col(c).isNull() for c in MEASURES])
    zero_bar = _all([F.coalesce(p[c] == 0, F.lit(False)) for c in PRICES])
    all_prices = _all([p[c].isNotNull() for c in PRICES])
    out_of_range = all_prices & (
        (p["high"] < F.greatest(p["open"], p["close"])) | (p["low"] > F.least(p["open"], p["close"]))
    )
    negative = _any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in MEASURES])
    off_grid = F.pmod(micros("timestamp"), F.lit(minutes * MICROS_PER_MINUTE)) != 0
    reasons = F.array_compact(
        F.array(
            F.when(null_measure, F.lit("null_measure")),
            F.when(zero_bar, F.lit("zero_bar")),
            F.when(out_of_range, F.lit("range")),
            F.when(negative, F.lit("negative")),
            F.when(off_grid, F.lit("off_grid")),
        )
    )
    return bars.withColumn("reasons", reasons)


def violations(checked: DataFrame) -> DataFrame:
    """One row per landed row and rule it breaks (repeated rows repeat)."""
    return checked.select(*[c for c in checked.columns if c != "reasons"], F.explode("reasons").alias("reason"))


def clean(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def load_audit(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: rows brought, keys new to it, bars repeated from earlier
    loads, and keys revised (seen earlier, with a bar never seen earlier).

    Loads order by (landed_at, load_id).  Each distinct bar and each key is
    tagged with the first load that brought it, by a window partitioned by
    the bar or key (so no partition is larger than the repeats of one key),
    and the counts are taken per load.  Rows are dealt by key once, which
    serves the removal of repeats and both windows.
    """
    order = loads.select("load_id", F.struct("landed_at", "load_id").alias("_o"))
    key = ["timestamp", "symbol"]
    landed = bars.join(order, "load_id").select("_o", "load_id", *BAR_COLUMNS).repartition(*key).distinct()
    tagged = landed.withColumn("_first_bar", F.min("_o").over(Window.partitionBy(*BAR_COLUMNS))).withColumn(
        "_first_key", F.min("_o").over(Window.partitionBy(*key))
    )
    k = F.struct(*key)
    stats = tagged.groupBy("load_id").agg(
        F.count_distinct(F.when(F.col("_first_key") == F.col("_o"), k)).alias("new_keys"),
        F.count(F.when(F.col("_first_bar") < F.col("_o"), F.lit(1))).alias("repeated_bars"),
        F.count_distinct(
            F.when((F.col("_first_key") < F.col("_o")) & (F.col("_first_bar") == F.col("_o")), k)
        ).alias("revised_keys"),
    )
    rows = bars.groupBy("load_id").agg(F.count("*").alias("rows"))
    zero = F.lit(0).cast("long")
    return (
        loads.select("load_id")
        .join(rows, "load_id", "left")
        .join(stats, "load_id", "left")
        .select(
            "load_id",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ["rows", "new_keys", "repeated_bars", "revised_keys"]],
        )
    )


def late_loads(bars: DataFrame, loads: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Loads that landed more than ``max_lag_days`` after the last bar they carry
    (bars stamped on 1970-01-01, failed fetches, are ignored)."""
    last = (
        bars.where(epoch_day("timestamp") > 0)
        .groupBy("load_id")
        .agg(F.max("timestamp").alias("_last"))
        .select("load_id", utc_date("_last").alias("last_bar_date"))
    )
    return (
        loads.select("load_id", "symbol", "landed_at")
        .join(last, "load_id")
        .select(
            "load_id",
            "symbol",
            "last_bar_date",
            "landed_at",
            F.datediff(utc_date("landed_at"), F.col("last_bar_date")).cast("int").alias("lag_days"),
        )
        .where(F.col("lag_days") > max_lag_days)
    )
