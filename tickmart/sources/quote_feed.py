"""The quote provider as a Spark data source.

One input partition per configured symbol, so symbols are fetched in
parallel on executors rather than one after another on one machine.  Each
response comes from a URL built from a template, and a failed request is made
again a few times.  Every answer is a row, failures included, so a symbol that
fails never stops the others and can be reported.  Task retries repeat requests,
so land the result before reusing it; jobs then read the landed responses.

Register once per session with :func:`register`, then::

    spark.read.format("quote_feed").option("symbols", "AAA,BBB")
         .option("function", "INTRADAY")
         .option("url", "https://host/query?f={function}&s={symbol}").load()

``attempts`` (3), ``wait`` (60 seconds between them) and ``timeout`` (30 seconds)
are options too.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = "symbol string, function string, requested_at timestamp, status int, body string"


class SymbolPartition(InputPartition):
    def __init__(self, symbol: str):
        super().__init__(symbol)
        self.symbol = symbol


OK, NO_ANSWER = 200, 0


def answers(
    url: str, attempts: int, wait: float, timeout: float, open_url: Callable = urllib.request.urlopen
) -> Iterator[tuple[dt.datetime, int, str | None]]:
    """(time, status, body) of each request for ``url``, up to the first success.

    A refused or broken connection has the status ``NO_ANSWER``.  ``open_url`` is
    what carries the requests.
    """
    for attempt in range(attempts):
        if attempt:
            time.sleep(wait)
        requested_at, body = dt.datetime.now(dt.timezone.utc), None
        try:
            with open_url(url, timeout=timeout) as answer:
                # Only HTTP answers have a status.
                status, body = getattr(answer, "status", None) or OK, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            status = error.code
        except (OSError, http.client.HTTPException):
            status = NO_ANSWER
        yield requested_at, status, body
        if status == OK:
            return


class QuoteFeedReader(DataSourceReader):
    def __init__(self, options: dict, open_url: Callable):
        self.options, self.open_url = dict(options), open_url
        self.symbols = [s.strip() for s in self.options.get("symbols", "").split(",") if s.strip()]
        self.function = self.options.get("function", "INTRADAY")

    def partitions(self):
        return [SymbolPartition(s) for s in dict.fromkeys(self.symbols)]

    def read(self, partition):
        quoted = {"symbol": urllib.parse.quote(partition.symbol), "function": urllib.parse.quote(self.function)}
        attempts, wait, timeout = (self.options.get(k, v) for k, v in (("attempts", 3), ("wait", 60), ("timeout", 30)))
        url = self.options["url"].format(**quoted)
        for answer in answers(url, int(attempts), float(wait), float(timeout), self.open_url):
            yield (partition.symbol, self.function, *answer)


class QuoteFeedDataSource(DataSource):
    open_url = staticmethod(urllib.request.urlopen)

    @classmethod
    def name(cls) -> str:
        return "quote_feed"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return QuoteFeedReader(self.options, self.open_url)


def register(spark: SparkSession, open_url: Callable = urllib.request.urlopen) -> None:
    """Register the source; its classes travel to executors by value, so
    workers need no installed copy of this package.

    ``open_url`` replaces what carries the requests; it takes a URL and a
    ``timeout`` and returns an open response.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = type("QuoteFeedDataSource", (QuoteFeedDataSource,), {"open_url": staticmethod(open_url)})
    spark.dataSource.register(source)
