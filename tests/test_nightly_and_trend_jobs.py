import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import dedup, marts
from tickmart.plans import nightly_jobs as N
from tickmart.plans import trend_jobs as T
from tickmart.plans.load_jobs import DailyStore
from tickmart.schema import LANDED_BAR_SCHEMA, MART_COLUMNS
from tickmart.session import run_folder
from tickmart.sources.tables import read_table

CASES = [
    (N.nightly_runs_replay, N.NIGHTLY_RUNS_REPLAY_SQL),
    (N.nightly_mart_history, N.NIGHTLY_MART_HISTORY_SQL),
    (T.daily_rate_trend, T.DAILY_RATE_TREND_SQL),
    (T.mart_restatements, T.MART_RESTATEMENTS_SQL),
    (T.trade_bar_crosscheck, T.TRADE_BAR_CROSSCHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), sql, tables(scale))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


UTC = dt.timezone.utc
BODY = "timestamp,open,high,low,close,volume\r\n{day} 10:00:00,1,2,1,2,10\r\n{before} 10:00:00,5,5,5,5,5\r\n"
MONTHS = "timestamp,open,high,low,close,volume\r\n2024-01-31,1,2,1,2,10\r\n"


def made_up_nights(spark):
    """Four nights of three symbols, with edits between and exactly at the starts of nights."""
    settings = spark.createDataFrame([("symbols", "A, B"), ("interval_minutes", "15")], "key string, value string")
    at = lambda day, hour=0: dt.datetime(2024, 2, day, hour, tzinfo=UTC)
    changes = spark.createDataFrame(
        [
            (2, at(2), "interval_minutes", "60"), (1, at(2), "interval_minutes", "5"),  # the larger id comes later
            (3, at(2, 12), "time_series_interval", "Monthly"), (4, at(3, 12), "time_series_interval", None),
            (5, at(3, 13), "interval_minutes", None), (6, at(3, 14), "symbols", "C,,A"),
        ],
        "change_id long, changed_at timestamp, key string, value string",
    )
    responses, number = [], 0
    for night in (1, 2, 3, 4):
        for symbol in "ABC":
            for function in ("INTRADAY", "MONTHLY"):
                number += 1
                days = [(at(night) - dt.timedelta(n)).date() for n in (1, 2)]
                body = MONTHS if function == "MONTHLY" else BODY.format(day=days[0], before=days[1])
                asked = at(night) + dt.timedelta(minutes=number)
                responses.append((number, symbol, function, None, asked, 200, body))
    schema = "request_id long, symbol string, function string, interval string, requested_at timestamp, status int, body string"
    return settings, changes, spark.createDataFrame(responses, schema)


def test_settings_without_symbols_load_nothing(spark):
    settings, changes, responses = made_up_nights(spark)
    nights = responses.select(F.to_date("requested_at").alias("run_date")).distinct()
    runs = N.planned_runs(settings.where("key <> 'symbols'"), changes.where("key <> 'symbols'"), nights)
    assert runs.count() == 4
    assert N.run_nights(spark, responses, runs, DailyStore(run_folder(spark, "no_symbols_test"))) == []


def test_history_equals_marts_computed_run_by_run(spark):
    d = tables("odd")
    bars, loads = read_table(spark, d, "price_bars"), read_table(spark, d, "feed_loads")
    history = N.nightly_mart_history(spark, d)
    runs = [r.as_of for r in loads.select("as_of").distinct().orderBy("as_of").collect()]
    for run in (runs[0], runs[len(runs) // 2], runs[-1]):
        seen = bars.join(loads.where(F.col("as_of") <= F.lit(run)), "load_id", "left_semi")
        one = marts.symbol_mart(dedup.dedup_exact(seen))
        assert rows(history.where(F.col("run_date") == F.lit(run)).select(*MART_COLUMNS)) == rows(one)


def bar(day, close, load, volume=10, symbol="A", hour=10):
    price = None if close is None else Decimal(close)
    return (dt.datetime(2024, 2, day, hour, tzinfo=UTC), price, price, price, price, volume, symbol, load)


def test_only_changed_figures_are_restatements(spark):
    loads = spark.createDataFrame([(n, dt.date(2024, 2, n)) for n in range(2, 6)], "load_id long, as_of date")
    landed = [
        bar(1, 5, 2), bar(1, 5, 3),  # landed again
        bar(1, 5, 2, symbol="B"), bar(1, 6, 4, symbol="B"),  # revised
        bar(1, None, 2, None, "C"), bar(1, 7, 5, None, "C", 11),  # a later bar of the day
        bar(1, 5, 9, symbol="D"),  # not in the manifest
    ]
    [b, c] = T.restated_days(spark.createDataFrame(landed, LANDED_BAR_SCHEMA), loads).orderBy("symbol").collect()
    assert (b.symbol, b.date, b.first_run) == ("B", "2024-02-01", dt.date(2024, 2, 2))
    assert (b.first_total_volume, b.final_total_volume, b.first_closing_rate, b.final_closing_rate) == (10, 20, 5, 6)
    assert (c.first_opening_rate, c.final_opening_rate, c.first_closing_rate, c.final_closing_rate) == (None, None, None, 7)


def test_trend_spans_gaps_between_trading_days(spark):
    landed = [bar(day, close, 1) for day, close in [(1, 10), (2, 0), (9, 5), (10, None), (20, 6), (21, 7), (22, 8)]]
    mart = marts.daily_mart(spark.createDataFrame(landed, LANDED_BAR_SCHEMA))
    trend = T.rate_trend(mart).orderBy("date").collect()
    assert [(int(r.date[-2:]), r.previous_closing_rate, r.change_percent, r.average_rate) for r in trend] == [
        (1, None, None, 10), (2, 10, -100, 5), (9, 0, None, 5), (20, 5, 20, 5.25), (21, 6, Decimal("16.67"), 5.6), (22, 7, Decimal("14.29"), 5.2),
    ]
