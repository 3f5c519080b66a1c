import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import bars as B
from tickmart.plans import upkeep_jobs as U
from tickmart.schema import BAR_SCHEMA
from tickmart.sinks.paths import path_exists
from tickmart.sinks.stage import StagedTables
from tickmart.sources.tables import read_table

CASES = [(U.bronze_compact, U.BRONZE_COMPACT_SQL), (U.bars_backfill_from_trades, U.BARS_BACKFILL_SQL)]
UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), sql, tables(scale))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_small_files_go_once_they_are_combined(spark, monkeypatch):
    made = []
    folder = StagedTables.folder
    monkeypatch.setattr(StagedTables, "folder", lambda self, label: made.append(folder(self, label)) or made[-1])
    U.bronze_compact(spark, tables("sf0.001"))
    assert made and not any(path_exists(spark, path) for path in made)


def test_repairing_again_changes_nothing(spark):
    trade_bars = B.trade_bars(read_table(spark, tables("sf0.001"), "trades"))
    repaired = U.bars_backfill_from_trades(spark, tables("sf0.001"))
    assert {r.source for r in repaired.select("source").distinct().collect()} == {"feed", "trades"}
    assert rows(U.fill_holes(repaired, trade_bars)) == rows(repaired)


def test_landed_bars_without_values_are_no_holes(spark):
    noon = dt.datetime(2024, 1, 2, 12, tzinfo=UTC)
    landed = spark.createDataFrame([(noon, None, None, None, None, None, "A")], BAR_SCHEMA)
    traded = spark.createDataFrame([(noon, *[Decimal(3)] * 4, 1, symbol) for symbol in ("A", "a")], BAR_SCHEMA)
    assert [(r.symbol, r.close, r.source) for r in U.fill_holes(landed, traded).orderBy("symbol").collect()] == [("A", None, "feed"), ("a", 3, "trades")]
