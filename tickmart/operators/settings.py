"""Job settings: a (key, value) table, ordered edits to it, and what jobs read from it.

Keys match exactly (case and spaces count) and values are never trimmed.  A
key stored twice with the same value counts once; a key stored with two
different values is ambiguous.  Jobs that need an unambiguous table fail
inside the Spark plan (``raise_error``), so the check costs no extra pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Keys the jobs know, and the defaults laid under the stored settings.
REQUIRED_FOR_LOADS = ["symbols", "interval_minutes", "object_storage"]
KNOWN_KEYS = ["symbols", "interval_minutes", "object_storage", "jar_path", "time_series_interval"]
DEFAULTS = {"interval_minutes": "15", "object_storage": "hdfs", "symbols": "", "jar_path": ""}
MART_REQUIRED = ["interval_minutes", "object_storage"]
STORAGE_KINDS = ["hdfs", "s3", "elastic_search"]


def conflicting_keys(settings: DataFrame) -> DataFrame:
    """Keys stored with two or more different values."""
    return settings.groupBy("key").agg(F.count_distinct("value").alias("_n")).where(F.col("_n") > 1).select("key")


def single_valued(settings: DataFrame) -> DataFrame:
    """One row per key; the plan fails if a key holds two different values."""
    return settings.groupBy("key").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).select(
        "key",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.raise_error(F.concat(F.lit("setting stored with two different values: "), F.col("key"))))
        .cast("string")
        .alias("value"),
    )


def _without_conflicts(settings: DataFrame) -> DataFrame:
    """Single-valued keys only; ambiguous keys count as absent."""
    return settings.groupBy("key").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).where(
        F.col("_lo") == F.col("_hi")
    ).select("key", F.col("_lo").alias("value"))


def apply_changes(base: DataFrame, changes: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Final settings after applying edits in (changed_at, change_id) order.

    Only each key's last edit matters: a value sets the key (adding it if
    new), NULL removes it.  With ``until``, only edits made at or before it
    apply.  Applying the same edits twice gives the same table.
    """
    if until is not None:
        if until.tzinfo is None:
            until = until.replace(tzinfo=dt.timezone.utc)
        changes = changes.where(F.col("changed_at") <= F.lit(until))
    last = changes.groupBy("key").agg(F.max(F.struct("changed_at", "change_id", "value")).alias("_c")).select(
        "key", F.lit(True).alias("_edited"), F.col("_c.value").alias("_new")
    )
    return (
        base.join(last, "key", "full")
        .select("key", F.when(F.col("_edited"), F.col("_new")).otherwise(F.col("value")).alias("value"))
        .where(F.col("value").isNotNull())
    )


def in_force(base: DataFrame, changes: DataFrame, moments: DataFrame, keys: list[str]) -> DataFrame:
    """(moment, key, value): what each of ``keys`` was set to at each of ``moments``, NULL if absent.

    The stored settings, the edits and the moments are put on one time line for
    each key, on which every moment takes the last value before it, edits of the
    same instant included.
    """
    no_time, no_id = F.lit(None).cast("timestamp"), F.lit(None).cast("long")
    stored = single_valued(base.where(F.col("key").isin(keys))).select(
        "key", no_time.alias("at"), F.lit(False).alias("asked"), no_id.alias("change_id"), F.struct("value").alias("edit")
    )
    edits = changes.where(F.col("key").isin(keys)).select(
        "key", F.col("changed_at").alias("at"), F.lit(False).alias("asked"), "change_id", F.struct("value").alias("edit")
    )
    asked = moments.select(
        F.explode(F.array(*map(F.lit, keys))).alias("key"), F.col("moment").alias("at"), F.lit(True).alias("asked"),
        no_id.alias("change_id"), F.lit(None).cast("struct<value:string>").alias("edit"),
    )
    before = Window.partitionBy("key").orderBy("at", "asked", "change_id")
    latest = F.last("edit", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stored.union(edits).union(asked).withColumn("edit", latest).where("asked").select(
        F.col("at").alias("moment"), "key", "edit.value"
    )


def upsert(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Set the keys in ``updates`` to their new values, adding new keys and
    leaving every other key alone (an update by key, never of all rows)."""
    return settings.join(updates.select("key"), "key", "left_anti").unionByName(updates.select("key", "value"))


def defaults_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(DEFAULTS.items()), "key string, default string")


def resolve(spark: SparkSession, settings: DataFrame) -> DataFrame:
    """Every default key plus every stored key, stored values laid over defaults."""
    return single_valued(settings).join(defaults_frame(spark), "key", "full").select(
        "key", F.coalesce("value", "default").alias("value")
    )


def lookup(spark: SparkSession, settings: DataFrame, keys: list[str] = MART_REQUIRED) -> DataFrame:
    """The required keys with their values; the plan fails if one is missing or ambiguous."""
    wanted = spark.createDataFrame([(k,) for k in keys], "key string")
    found = single_valued(settings.where(F.col("key").isin(keys)))
    return wanted.join(found, "key", "left").select(
        "key",
        F.when(F.col("value").isNotNull(), F.col("value"))
        .otherwise(F.raise_error(F.concat(F.lit("required setting missing: "), F.col("key"))))
        .cast("string")
        .alias("value"),
    )


def symbol_list(value: str | Column) -> Column:
    """The symbols in a comma-separated list: trimmed of spaces, empty items dropped, each once."""
    return F.array_distinct(F.filter(F.transform(F.split(value, ",", -1), lambda item: F.trim(item)), lambda item: item != ""))


def symbol_universe(settings: DataFrame) -> DataFrame:
    """The configured symbols: the ``symbols`` value split on commas, items
    trimmed of spaces, empty items dropped, each symbol once (case kept)."""
    stored = single_valued(settings.where(F.col("key") == "symbols"))
    return stored.select(F.explode(symbol_list("value")).alias("symbol"))


def restrict_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars whose symbol is in the universe, repeats kept.

    The universe comes from one settings value, so adaptive execution finds it
    small enough to broadcast and the bars are not shuffled.
    """
    return bars.join(universe, "symbol", "left_semi").select(*bars.columns)


def outside_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Symbols delivering bars that are not configured, with their row counts."""
    counts = bars.groupBy("symbol").agg(F.count("*").alias("bar_rows"))
    return counts.join(universe, "symbol", "left_anti")


def validate(spark: SparkSession, base: DataFrame, changes: DataFrame) -> DataFrame:
    """Problems of the final settings: one row per (key, problem).

    ``duplicate_key`` marks a stored key with two different values, which
    then counts as absent before the edits apply.
    """
    final = apply_changes(_without_conflicts(base), changes)
    dup = conflicting_keys(base).select("key", F.lit("duplicate_key").alias("problem"))
    required = spark.createDataFrame([(k,) for k in REQUIRED_FOR_LOADS], "key string")
    missing = required.join(final, "key", "left_anti").select("key", F.lit("missing").alias("problem"))
    interval_ok = F.col("value").rlike(r"^[0-9]+\z") & (F.col("value").try_cast("decimal(38,0)") >= 1)
    bad_interval = final.where((F.col("key") == "interval_minutes") & ~F.coalesce(interval_ok, F.lit(False))).select(
        "key", F.lit("bad_interval").alias("problem")
    )
    bad_storage = final.where((F.col("key") == "object_storage") & ~F.col("value").isin(STORAGE_KINDS)).select(
        "key", F.lit("bad_storage").alias("problem")
    )
    unknown = final.where(~F.col("key").isin(KNOWN_KEYS)).select("key", F.lit("unknown_key").alias("problem"))
    return dup.unionByName(missing).unionByName(bad_interval).unionByName(bad_storage).unionByName(unknown)


def interval_minutes(settings: DataFrame) -> int:
    """The bar interval N from the settings (a single small value read by the driver)."""
    row = single_valued(settings.where(F.col("key") == "interval_minutes")).first()
    return int(row.value) if row is not None else int(DEFAULTS["interval_minutes"])
