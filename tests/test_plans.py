"""The physical plans the jobs rely on for large inputs."""

import datetime as dt

import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import bars as B
from tickmart.operators import dedup, marts
from tickmart.plans import bar_jobs, feed_jobs, quality_jobs, trade_jobs
from tickmart.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, node: str) -> int:
    return plan.count(node)


def test_mart_over_stored_bars_is_one_hash_aggregation(spark):
    bars = read_table(spark, tables("sf0.01"), "price_bars")
    plan = _plan(marts.symbol_mart(bars))
    assert _count(plan, "Exchange") == 1
    assert "SortAggregate" not in plan and "Window" not in plan and "Python" not in plan


def test_deduplicated_mart_shuffles_twice_and_stays_hash_based(spark):
    bars = read_table(spark, tables("sf0.01"), "price_bars")
    plan = _plan(marts.daily_mart(dedup.dedup_exact(bars)))
    assert _count(plan, "Exchange") == 2
    assert "SortAggregate" not in plan and "Window" not in plan


def test_trade_bars_are_hash_aggregations(spark):
    plan = _plan(B.trade_bars(read_table(spark, tables("sf0.01"), "trades"), 15))
    assert "SortAggregate" not in plan and "Python" not in plan
    assert "ReadSchema: struct<trade_id:bigint,symbol:string,ts:timestamp,price:decimal(9,4),size:bigint>" in plan


def test_previous_day_filter_reaches_the_scan(spark):
    plan = _plan(bar_jobs.bars_previous_day(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_time_bounds_read_two_columns(spark):
    plan = _plan(bar_jobs.symbol_time_bounds(spark, tables("sf0.01")))
    assert "ReadSchema: struct<timestamp:timestamp,symbol:string>" in plan


def test_touched_dates_prune_partitions(spark):
    from tickmart.session import run_folder
    from tickmart.sinks.tables import write_partitioned_by_date

    path = f"{run_folder(spark, 'pruning_test')}/silver"
    write_partitioned_by_date(read_table(spark, tables("sf0.001"), "price_bars"), path)
    df = spark.read.parquet(path).where("date IN (DATE'2024-02-14', DATE'2024-02-15')")
    plan = _plan(df)
    assert "PartitionFilters: [date#" in plan and "IN (2024-02-14,2024-02-15)]" in plan


@pytest.mark.parametrize(
    "job,sql",
    [
        (bar_jobs.symbols_per_day, bar_jobs.SYMBOLS_PER_DAY_SQL),
        (bar_jobs.hourly_bars_rollup, bar_jobs.HOURLY_ROLLUP_SQL),
        (quality_jobs.bar_gaps, quality_jobs.BAR_GAPS_SQL),
        (quality_jobs.late_loads, quality_jobs.LATE_LOADS_SQL),
        (feed_jobs.feed_response_parse, feed_jobs.FEED_RESPONSE_PARSE_SQL),
        (trade_jobs.daily_mart_from_trades, trade_jobs.DAILY_MART_FROM_TRADES_SQL),
        (trade_jobs.trade_bars_monthly, trade_jobs.TRADE_BARS_MONTHLY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_are_utc_in_a_non_utc_session(spark, job, sql):
    d = tables("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, d)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same(spark.createDataFrame(rows, df.schema), sql, d)


def test_range_literals_are_instants(spark):
    lo = dt.datetime(2024, 2, 14, tzinfo=dt.timezone.utc)
    df = B.date_range(read_table(spark, tables("sf0.001"), "price_bars"), lo, lo + dt.timedelta(days=1))
    assert all(lo <= r.timestamp.replace(tzinfo=dt.timezone.utc) <= lo + dt.timedelta(days=1) for r in df.collect())
