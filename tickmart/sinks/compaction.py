"""Combining the small files of many landings.

Nightly runs land one small file per symbol.  Compaction combines those of one
store, symbol and month of landing into one file in a new bronze root.  There
each line also names the file that it landed in, so readers of bronze get the
same columns and rows from either root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_date_text
from tickmart.schema import BAR_COLUMNS
from tickmart.sinks.bronze import write_csv_files
from tickmart.sinks.files import write_text_files
from tickmart.sinks.stage import StagedTables
from tickmart.sources.bronze import read_bronze_typed

_COLUMNS = [*BAR_COLUMNS, "file_name"]
# The symbol of the landing has a folder name of its own: ``symbol`` is a column of the files.
_FOLDERS = ("store", "month", "listing")


class CompactionMismatch(RuntimeError):
    """Compacted files don't hold the same rows as the files that they should replace."""


def _places(loads: DataFrame) -> DataFrame:
    """Where each landed file belongs."""
    month = F.substring(utc_date_text("landed_at"), 1, 7).alias("month")
    return loads.select("file_name", "store", month, F.col("symbol").alias("listing"))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, each as often."""
    both = one.withColumn("_times", F.lit(1)).unionAll(other.withColumn("_times", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_times").alias("_times")).where("_times <> 0").isEmpty()


def compact_files(spark: SparkSession, landed: str, loads: DataFrame, root: str) -> None:
    """Combine the files under ``landed``, which ``loads`` describes, into larger ones under the new ``root``.

    Landings without bars count too: a month that has no others becomes a file
    with only a header.  The new files are read back and compared with the landed
    ones; :class:`CompactionMismatch` tells that they must not replace them, also
    where a landed file is missing in ``loads``.  Nothing is removed here: the
    landed files belong to the caller, who then points readers at ``root``.
    The small files are opened only once: what they hold is stored for all steps.
    """
    staged = StagedTables(spark, "compaction")
    try:
        _compact(spark, staged.put(read_bronze_typed(spark, landed).select(*_COLUMNS), "bars"), landed, loads, root)
    finally:
        staged.drop("bars")


def _compact(spark: SparkSession, bars: DataFrame, landed: str, loads: DataFrame, root: str) -> None:
    places = _places(loads)
    write_csv_files(bars.join(places, "file_name").select(*_COLUMNS, *_FOLDERS), root, list(_FOLDERS))
    filled = places.join(bars.select("file_name").distinct(), "file_name").select(*_FOLDERS)
    empty = places.select(*_FOLDERS).distinct().join(filled, list(_FOLDERS), "left_anti")
    header = F.lit(",".join(_COLUMNS)).alias("line")
    write_text_files(empty.select(*_FOLDERS, F.lit(0).alias("row"), header), root, list(_FOLDERS), "row")
    if not same_rows(bars, read_bronze_typed(spark, root).select(*_COLUMNS)):
        raise CompactionMismatch(f"{root} doesn't hold the rows of {landed}")


def compacted_files(spark: SparkSession, root: str, loads: DataFrame) -> DataFrame:
    """What each compacted file holds: landed files combined, bars and their volume."""
    held = read_bronze_typed(spark, root, folders=_FOLDERS).groupBy(*_FOLDERS).agg(
        F.count("*").alias("bars"), F.sum("volume").cast("long").alias("total_volume")
    )
    files = _places(loads).groupBy(*_FOLDERS).agg(F.count("*").alias("files"))
    return files.join(held, list(_FOLDERS), "left").select(
        "store", F.col("listing").alias("symbol"), "month", "files", F.coalesce("bars", F.lit(0)).alias("bars"), "total_volume"
    )
