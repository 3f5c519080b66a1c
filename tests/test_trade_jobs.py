import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_rows
from tests.conftest import tables
from tickmart.plans import trade_jobs

CASES = [
    (trade_jobs.trades_dedup, trade_jobs.TRADES_DEDUP_SQL),
    (trade_jobs.trade_bars_15m, trade_jobs.TRADE_BARS_15M_SQL),
    (trade_jobs.trade_bars_monthly, trade_jobs.TRADE_BARS_MONTHLY_SQL),
    (trade_jobs.daily_mart_from_trades, trade_jobs.DAILY_MART_FROM_TRADES_SQL),
    (trade_jobs.symbol_mart_from_trades, trade_jobs.SYMBOL_MART_FROM_TRADES_SQL),
    (trade_jobs.late_trades, trade_jobs.LATE_TRADES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def test_distinct_symbols_estimate_within_five_percent(spark):
    d = tables("sf0.01")
    _, exact = duck_rows(
        "SELECT CAST(CAST(timezone('UTC', ts) AS DATE) AS VARCHAR), count(DISTINCT symbol) FROM trades GROUP BY 1", d
    )
    est = {r.date: r.est_symbols for r in trade_jobs.approx_distinct_symbols_per_day(spark, d).collect()}
    assert set(est) == {day for day, _ in exact}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_size_quantiles_within_rank_tolerance(spark):
    d = tables("odd")
    _, rows = duck_rows(
        "SELECT symbol, list(size ORDER BY size) FROM (SELECT DISTINCT trade_id, symbol, size FROM trades) "
        "WHERE size IS NOT NULL GROUP BY symbol", d
    )
    got = {r.symbol: (r.p50, r.p95) for r in trade_jobs.approx_trade_size_quantiles(spark, d).collect()}
    assert set(got) == {s for s, _ in rows}
    for symbol, sizes in rows:
        n = len(sizes)
        tol = max(1, 0.01 * n)
        for q, value in zip((0.5, 0.95), got[symbol]):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= tol, (symbol, q, value)


def test_bars_written_partitioned_by_date(spark):
    df = trade_jobs.trade_bars_15m(spark, tables("sf0.001"))
    files = df.select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("/date=" in r.f for r in files)
