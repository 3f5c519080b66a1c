"""Parquet table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_date


def write_partitioned_by_date(
    df: DataFrame, path: str, ts_col: str = "timestamp", mode: str = "errorifexists", order: list[str] | None = None
) -> None:
    """Write ``df`` as Parquet partitioned by the UTC ``date`` of ``ts_col``.

    Rows are clustered by date before the write, so each task writes few
    partition folders rather than a small file for every date it holds.  The
    rebalance hint lets adaptive execution split a large date over several
    tasks (and files) and merge small ones, so no date lands in one task whole.
    """
    dated = df if "date" in df.columns else df.withColumn("date", utc_date(ts_col))
    (
        dated.hint("rebalance", "date")
        .sortWithinPartitions("date", *(order or [c for c in ("symbol", ts_col) if c in dated.columns]))
        .write.mode(mode)
        .partitionBy("date")
        .parquet(path)
    )


def replace_date_partitions(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Overwrite only the ``date`` partitions present in ``df`` (dynamic overwrite).

    With ``order``, rows are sorted by these columns within each file.
    """
    dealt = df.hint("rebalance", "date")
    (
        (dealt.sortWithinPartitions("date", *order) if order else dealt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def touched_dates(df: DataFrame, date_col: str = "date") -> list:
    """Distinct dates of a batch, for partition pruning (bounded by the calendar)."""
    dates = df.select(F.col(date_col)).where(F.col(date_col).isNotNull()).distinct()
    return [r[0] for r in dates.collect()]
