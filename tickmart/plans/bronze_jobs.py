"""Jobs over raw bronze lines: scans, classification, typing and file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators import lines as L
from tickmart.session import run_folder
from tickmart.sinks.bronze import land_lines
from tickmart.sinks.stage import StagedTables
from tickmart.sinks.text import read_totals_text, write_totals_text
from tickmart.sources.bronze import read_bronze_lines
from tickmart.sources.tables import read_table
from tickmart.schema import BAR_COLUMNS

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def landed_lines(spark: SparkSession, tables_dir: str, staged: StagedTables) -> DataFrame:
    """Land the bronze lines as files under a fresh folder and read them back as lines."""
    root = f"{run_folder(spark, 'landed_lines')}/bronze"
    land_lines(spark, _lines(spark, tables_dir), root)
    return read_bronze_lines(spark, root, staged)


def bronze_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every bronze file (header dropped), carriage return removed."""
    return L.data_lines(_lines(spark, tables_dir))


def bronze_raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines read as headed CSV, every bar column kept as text."""
    return L.raw_columns(_lines(spark, tables_dir))


def line_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(symbol, volume) per raw line, ``unknown`` for anything that is not a bar."""
    return L.classify(_lines(spark, tables_dir))


def raw_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per symbol straight from the raw files, written as tab-separated text.

    The bronze lines are landed as files, read back as text lines, classified
    and summed; the totals are written without a header and read back.
    """
    staged = StagedTables(spark, "raw-volume-totals")
    path = f"{run_folder(spark, 'raw_volume_totals')}/totals"
    write_totals_text(L.raw_volume_totals(landed_lines(spark, tables_dir, staged)), path)
    staged.drop("lines")
    return read_totals_text(spark, path)


def ingest_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Type raw lines and store them under ``path``, split by verdict.

    ``lines/verdict=accepted`` holds the bars and ``lines/verdict=rejected`` the
    rejects with file, line number, text and reason; ``counts`` says how many
    lines of each there are.
    """
    verdict = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    L.typed(lines).withColumn("verdict", verdict).write.partitionBy("verdict").parquet(f"{path}/lines")
    counts = spark.read.parquet(f"{path}/lines").groupBy("verdict").agg(F.count("*").alias("lines"))
    counts.coalesce(1).write.parquet(f"{path}/counts")


def accepted(spark: SparkSession, path: str) -> DataFrame:
    """The bars stored by :func:`ingest_lines`."""
    return L.accepted_bars(spark.read.parquet(f"{path}/lines").where(F.col("verdict") == "accepted"))


def rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines stored by :func:`ingest_lines`."""
    return L.rejected_lines(spark.read.parquet(f"{path}/lines").where(F.col("verdict") == "rejected"))


def typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars from raw bronze files; rejected lines and counts are stored beside them."""
    path, staged = run_folder(spark, "typed_ingest"), StagedTables(spark, "typed-ingest")
    ingest_lines(spark, landed_lines(spark, tables_dir, staged), path)
    staged.drop("lines")
    return accepted(spark, path)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines typed ingestion rejects, per file and reason."""
    return L.reject_summary(L.typed(_lines(spark, tables_dir)))


def bronze_file_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing time and symbol recovered from each file name, with its data-line count."""
    return L.file_stamps(_lines(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier file's data lines exactly."""
    return L.duplicate_files(_lines(spark, tables_dir))


def volume_totals_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol volume before dedup, after exact dedup and after keyed dedup."""
    return L.volume_reconcile(L.typed(_lines(spark, tables_dir)))


# Reference SQL (DuckDB) of the jobs above, used by the test-suite.  The CSV
# split is the same regular expression the jobs use.
_LINES_CTE = r"""l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines WHERE line_no > 0),
f AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fs,
             len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n
      FROM l WHERE line <> '')"""


def _field_sql(i: int) -> str:
    x = f"fs[{i}]"
    return (
        f"(CASE WHEN {x} LIKE '\"%\"' AND length({x}) >= 2 "
        f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)"
    )


def _typed_sql() -> str:
    t = {i: f"nullif(trim({_field_sql(i)}), '')" for i in range(1, 8)}
    ts = (
        f"coalesce(timezone('UTC', try_strptime({t[1]}, '%Y-%m-%d %H:%M:%S')), "
        f"try_strptime({t[1]}, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime({t[1]}, '%Y-%m-%dT%H:%M:%S%z'), "
        f"timezone('UTC', try_strptime({t[1]}, '%Y-%m-%d')))"
    )
    prices = [f"TRY_CAST({t[i]} AS DECIMAL(9,4))" for i in range(2, 6)]
    vol = f"CASE WHEN regexp_full_match({t[6]}, '[0-9]+') THEN TRY_CAST({t[6]} AS BIGINT) END"
    bad = " OR ".join(
        [f"({t[1]} IS NOT NULL AND {ts} IS NULL)"]
        + [f"({t[i]} IS NOT NULL AND {p} IS NULL)" for i, p in zip(range(2, 6), prices)]
        + [f"({t[6]} IS NOT NULL AND {vol} IS NULL)"]
    )
    return f"""WITH {_LINES_CTE},
typed AS (SELECT {ts} AS "timestamp", {prices[0]} AS open, {prices[1]} AS high, {prices[2]} AS low,
  {prices[3]} AS close, {vol} AS volume, {t[7]} AS symbol, file_name, line_no, line,
  CASE WHEN n <> 7 THEN 'field_count' WHEN {bad} THEN 'bad_value' END AS reason FROM f)"""


BRONZE_LINE_SCAN_SQL = r"""
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines WHERE line_no > 0
"""

BRONZE_RAW_SCAN_SQL = f"""WITH {_LINES_CTE}
SELECT {', '.join(f"nullif({_field_sql(i)}, '') AS \"{c}\"" for i, c in enumerate(BAR_COLUMNS, 1))}, file_name, line_no FROM f
"""

_CLASSIFY = f"""(n = 7 AND regexp_full_match({_field_sql(6)}, '-?[0-9]+') AND TRY_CAST({_field_sql(6)} AS BIGINT) IS NOT NULL)"""

LINE_CLASSIFY_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, CASE WHEN {_CLASSIFY} THEN {_field_sql(7)} ELSE 'unknown' END AS symbol,
  CASE WHEN {_CLASSIFY} THEN TRY_CAST({_field_sql(6)} AS BIGINT) ELSE 0 END AS volume FROM f
"""

RAW_VOLUME_TOTALS_SQL = f"""
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM ({LINE_CLASSIFY_SQL}) GROUP BY symbol
"""

TYPED_INGEST_SQL = _typed_sql() + """
SELECT "timestamp", open, high, low, close, volume, symbol, file_name, line_no FROM typed WHERE reason IS NULL
"""

REJECT_SUMMARY_SQL = _typed_sql() + """
SELECT file_name, reason, count(*) AS lines FROM typed WHERE reason IS NOT NULL GROUP BY ALL
"""

VOLUME_RECONCILE_SQL = _typed_sql() + """,
acc AS (SELECT * FROM typed WHERE reason IS NULL),
r AS (SELECT symbol, CAST(sum(volume) AS BIGINT) AS raw_volume FROM acc GROUP BY symbol),
x AS (SELECT symbol, CAST(sum(volume) AS BIGINT) AS exact_volume
      FROM (SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol FROM acc) GROUP BY symbol),
k AS (SELECT symbol, CAST(sum(volume) AS BIGINT) AS keyed_volume FROM (
        SELECT *, row_number() OVER (PARTITION BY "timestamp", symbol ORDER BY
          CAST(split_part(file_name, '_', 1) AS BIGINT) DESC, file_name DESC, open DESC NULLS LAST,
          high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM acc) WHERE rn = 1 GROUP BY symbol)
SELECT symbol, raw_volume, exact_volume, keyed_volume FROM r
  FULL JOIN x USING (symbol) FULL JOIN k USING (symbol)
"""

FILE_STAMPS_SQL = r"""
SELECT file_name, to_timestamp(CAST(regexp_extract(file_name, '^([0-9]+)_', 1) AS BIGINT)) AS landed_at,
  regexp_extract(file_name, '^[0-9]+_(.*)\.csv$', 1) AS symbol,
  count(*) FILTER (WHERE line_no > 0 AND regexp_replace(line, '\r$', '') <> '') AS data_lines
FROM feed_lines GROUP BY file_name
"""

DUPLICATE_FILES_SQL = r"""
WITH c AS (SELECT file_name, string_agg(regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS content
           FROM feed_lines WHERE line_no > 0 GROUP BY file_name),
o AS (SELECT *, first(file_name ORDER BY CAST(split_part(file_name, '_', 1) AS BIGINT), file_name)
        OVER (PARTITION BY content) AS same_as FROM c)
SELECT file_name, same_as FROM o WHERE file_name <> same_as
"""
