import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import rates
from tickmart.plans import rate_jobs as R
from tickmart.schema import BAR_SCHEMA

CASES = [(R.rate_drawdowns, R.RATE_DRAWDOWNS_SQL), (R.rate_correlations, R.RATE_CORRELATIONS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), sql, tables(scale))


def falls(spark, **closes):
    """The falls of made-up symbols with one close every ten days."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    bars = [
        (start + dt.timedelta(10 * n), *[None if close is None else Decimal(str(close))] * 4, 1, symbol)
        for symbol, series in closes.items() for n, close in enumerate(series)
    ]
    number = lambda t: None if t is None else (t.replace(tzinfo=dt.timezone.utc) - start).days // 10
    found = rates.deepest_falls(spark.createDataFrame(bars, BAR_SCHEMA)).orderBy("symbol").collect()
    return {r.symbol: (number(r.peak_time), float(r.peak_rate), number(r.trough_time), float(r.trough_rate), float(r.percent_diff), number(r.recovered_time)) for r in found}


def test_falls_run_across_months_and_gaps(spark):
    assert falls(
        spark,
        A=[10, 12, 12, None, 9, 0, 6, 11, 12, 6, 13],  # equally deep twice
        B=[1, 2, 2, 3],  # never falls
        C=[None, 0, None],
        D=[5, 4],
        E=[99999.9999, 99999.9998, 99999.9999, 99999.9997],
    ) == {
        "A": (1, 12, 6, 6, -50, 8),
        "D": (0, 5, 1, 4, -20, None),
        "E": (0, 99999.9999, 3, 99999.9997, 0, None),
    }


def test_no_bars_no_falls(spark):
    assert falls(spark, A=[None]) == {}


@pytest.mark.parametrize("block", [4, 500])
def test_closest_movers_equal_pairwise_correlations(spark, block):
    pick = random.Random(5)
    series = {f"S{n:02}": {day: pick.gauss(0, 0.01) for day in range(60) if pick.random() < 0.7} for n in range(18)}
    series["FLAT"] = dict.fromkeys(range(60), 0.01)
    series["NEARLY"] = {day: 0.5 + 1e-9 * (day % 3) for day in range(60)}  # varies in far decimals only
    series["SHORT"] = {day: float(day) for day in range(19)}
    series["TWIN"] = dict(series["S03"])
    table = [(symbol, f"{day:03}", change) for symbol, days in series.items() for day, change in days.items()]
    expected = []
    for symbol, own in series.items():
        peers = []
        for peer, other in series.items():
            common = sorted(own.keys() & other.keys())
            a, b = [own[d] for d in common], [other[d] for d in common]
            if peer != symbol and len(common) >= 20 and len(set(a)) > 1 and len(set(b)) > 1:
                peers.append((-round(float(np.corrcoef(a, b)[0, 1]), 6), peer, len(common)))
        expected += [(symbol, rank, peer, -r, days) for rank, (r, peer, days) in enumerate(sorted(peers)[:5], 1)]
    found = rates.closest_movers(spark.createDataFrame(table, "symbol string, date string, change double"), block=block)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {"FLAT", "SHORT"}.isdisjoint(row[0] for row in expected) and "NEARLY" in {row[0] for row in expected}


def test_no_changes_no_movers(spark):
    assert rates.closest_movers(spark.createDataFrame([], "symbol string, date string, change double")).count() == 0
