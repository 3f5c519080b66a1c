import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.plans import bar_jobs, mart_jobs

CASES = [
    (bar_jobs.bars_previous_day, bar_jobs.PREVIOUS_DAY_SQL),
    (bar_jobs.bars_date_range, bar_jobs.DATE_RANGE_SQL),
    (bar_jobs.bars_dedup_exact, bar_jobs.DEDUP_EXACT_SQL),
    (bar_jobs.bars_dedup_latest, bar_jobs.DEDUP_LATEST_SQL),
    (bar_jobs.symbol_total_volume, bar_jobs.TOTAL_VOLUME_SQL),
    (bar_jobs.symbol_time_bounds, bar_jobs.TIME_BOUNDS_SQL),
    (bar_jobs.bar_extreme_marks, bar_jobs.EXTREME_MARKS_SQL),
    (bar_jobs.hourly_bars_rollup, bar_jobs.HOURLY_ROLLUP_SQL),
    (bar_jobs.bars_monthly_rollup, bar_jobs.MONTHLY_ROLLUP_SQL),
    (bar_jobs.symbols_per_day, bar_jobs.SYMBOLS_PER_DAY_SQL),
    (mart_jobs.symbol_mart, mart_jobs.SYMBOL_MART_SQL),
    (mart_jobs.daily_mart, mart_jobs.DAILY_MART_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)
