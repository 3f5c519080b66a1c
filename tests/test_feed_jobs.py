import io
import urllib.error

import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import feed
from tickmart.plans import feed_jobs as J
from tickmart.session import run_folder
from tickmart.sources import quote_feed

CASES = [
    (J.feed_response_parse, J.FEED_RESPONSE_PARSE_SQL),
    (J.feed_error_responses, J.FEED_ERROR_RESPONSES_SQL),
    (J.monthly_feed_bars, J.MONTHLY_FEED_BARS_SQL),
    (J.monthly_symbol_mart, J.MONTHLY_SYMBOL_MART_SQL),
    (J.quote_fetch_run, J.QUOTE_FETCH_RUN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def test_quote_feed_replay_matches_recorded_responses(spark):
    d = tables("sf0.01")
    assert_same(J.scan_quote_feed(spark, d), J.SCAN_QUOTE_FEED_SQL, d)


# Made-up provider bodies.
BODY = "timestamp,open,high,low,close,volume\r\n2024-01-02 10:00:00,1,2,1,2,{volume}\r\n"


def fetch(spark, symbols, url, **options):
    reader = spark.read.format("quote_feed").option("symbols", symbols).option("url", url).option("wait", 0)
    rows = reader.options(**options).load().orderBy("symbol", "requested_at").collect()
    return [(r.symbol, r.function, r.status, r.body) for r in rows]


def test_source_reads_local_files_and_records_missing_ones(spark, tmp_path):
    (tmp_path / "INTRADAY-AAA.csv").write_bytes(BODY.format(volume=5).encode())
    (tmp_path / "INTRADAY-B B.csv").write_bytes(BODY.format(volume=6).encode())
    quote_feed.register(spark)
    found = fetch(spark, "AAA, B B,,CCC,AAA", f"file://{tmp_path}/{{function}}-{{symbol}}.csv", attempts=2)
    assert found == [
        ("AAA", "INTRADAY", 200, BODY.format(volume=5)), ("B B", "INTRADAY", 200, BODY.format(volume=6)),
        ("CCC", "INTRADAY", quote_feed.NO_ANSWER, None), ("CCC", "INTRADAY", quote_feed.NO_ANSWER, None),
    ]


def test_failed_requests_are_made_again(spark):
    made = []

    def provider(url, timeout):
        made.append(url)
        failures = {"up": 0, "limited": 1, "refused": 1, "down": 9}[url]
        if len(made) > failures:
            return io.BytesIO(BODY.format(volume=len(made)).encode())
        if url == "refused":
            raise ConnectionRefusedError
        raise urllib.error.HTTPError(url, 429 if url == "limited" else 503, "", None, None)

    quote_feed.register(spark, provider)
    try:
        found = fetch(spark, "down,limited,refused,up", "{symbol}", function="MONTHLY")
    finally:
        quote_feed.register(spark)
    assert [(symbol, status) for symbol, _, status, _ in found] == [
        ("down", 503), ("down", 503), ("down", 503), ("limited", 429), ("limited", 200), ("refused", 0), ("refused", 200), ("up", 200),
    ]
    assert found[4][3] == BODY.format(volume=2)


def test_nights_use_the_first_success_and_report_every_symbol(spark):
    at = "2024-01-0{} 00:0{}:00"
    body = BODY.format(volume=5) + "2024-01-03 10:00:00,1,1,1,1,1\r\n"
    rows = [
        (1, "A", at.format(3, 1), 429, "{}"), (2, "A", at.format(3, 2), 200, None), (3, "A", at.format(3, 3), 200, body),
        (4, "A", at.format(3, 4), 200, body), (5, "B", at.format(3, 1), 503, None), (6, "C", at.format(3, 1), 200, body),
        (7, "A", at.format(4, 1), 200, body),
    ]
    responses = spark.createDataFrame(
        [(i, s, feed.INTRADAY, t, status, b) for i, s, t, status, b in rows],
        "request_id long, symbol string, function string, requested_at string, status int, body string",
    ).selectExpr("request_id", "symbol", "function", "null interval", "timestamp(requested_at) requested_at", "status", "body")
    universe = spark.createDataFrame([("A",), ("B",)], "symbol string")
    root = run_folder(spark, "fetch_test")
    found = J.fetch_nights(spark, responses, universe, root).orderBy("run_date", "symbol").collect()
    assert [(r.run_date.day, *r[1:]) for r in found] == [
        (3, "A", 3, 200, True, 1), (3, "B", 1, 503, False, 0), (4, "A", 1, 200, True, 1), (4, "B", 0, None, False, 0),
    ]
    assert sorted(r.request_id for r in spark.read.parquet(f"{root}/failures").collect()) == [1, 2, 5]
