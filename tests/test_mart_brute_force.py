"""The mart against a direct Python computation on random bars.

Each random symbol is its own small case (ties on time, volume and close,
NULL measures, negative values, volumes large enough to fill the packed
ordering keys while ten-bar sums stay within 64 bits), so one Spark run
checks hundreds of cases.
"""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickmart.operators import marts
from tickmart.schema import BAR_SCHEMA

BASE = dt.datetime(2024, 3, 4, 22, 0, tzinfo=dt.timezone.utc)


def _random_bars(seed: int, symbols: int = 300):
    rng = random.Random(seed)
    rows = []
    for s in range(symbols):
        n = rng.randint(1, 10)
        for _ in range(n):
            ts = BASE + dt.timedelta(minutes=15 * rng.randint(0, 12))

            def price():
                if rng.random() < 0.12:
                    return None
                return Decimal(rng.choice([rng.randint(-3, 3), rng.randint(0, 999_999_999)])) / 10_000

            volume = None if rng.random() < 0.12 else rng.choice([rng.randint(-5, 5), rng.randint(0, 2**59)])
            rows.append((ts, price(), price(), price(), price(), volume, f"S{s:03d}"))
    return rows


def _label(t: dt.datetime, n: int = 15) -> str:
    lo, hi = t - dt.timedelta(minutes=n), t + dt.timedelta(minutes=n)
    return f"{lo:%Y-%m-%d %H:%M:%S} - {hi:%H:%M:%S}"


def _expected(rows, daily: bool):
    groups = {}
    for r in rows:
        key = (r[6], r[0].date()) if daily else (r[6],)
        groups.setdefault(key, []).append(r)
    out = {}
    for key, g in groups.items():
        vols = [r[5] for r in g if r[5] is not None]
        first, last = min(r[0] for r in g), max(r[0] for r in g)
        opens = [r[1] for r in g if r[0] == first and r[1] is not None]
        closes = [r[4] for r in g if r[0] == last and r[4] is not None]
        o = min(opens) if opens else None
        c = max(closes) if closes else None
        pct = None
        if o is not None and c is not None and o != 0:
            pct = (c * 100 / o).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) - 100

        def at(measure, best):
            cands = [(r[measure], r[0]) for r in g if r[measure] is not None]
            if not cands:
                return None
            v = best(x for x, _ in cands)
            return _label(min(t for x, t in cands if x == v))

        date = key[1] if daily else last.date()
        out[(key[0], date.isoformat())] = (
            sum(vols) if vols else None, o, c, pct, at(5, max), at(4, max), at(4, min),
        )
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("daily", [False, True])
def test_mart_matches_direct_computation(spark, seed, daily):
    rows = _random_bars(seed)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    mart = marts.daily_mart(bars) if daily else marts.symbol_mart(bars)
    got = {
        (r.symbol, r.date): (
            r.total_volume, r.opening_rate, r.closing_rate, r.percent_diff,
            r.max_volume_time_interval, r.max_close_time_interval, r.min_close_time_interval,
        )
        for r in mart.collect()
    }
    assert got == _expected(rows, daily)
