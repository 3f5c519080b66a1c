import pytest

from tests.compare import duck_rows
from tests.conftest import tables
from tickmart.plans.bronze_jobs import RAW_VOLUME_TOTALS_SQL
from tickmart.plans.mart_jobs import DAILY_MART_SQL
from tickmart.plans.trade_jobs import TRADE_BARS_15M_SQL, TRADES_DEDUP_SQL
from tickmart.streaming import  trade_streams


def test_watermarked_bars_do_not_depend_on_the_number_of_files(spark, tmp_path):
    source = spark.read.parquet(f"{tables('sf0.001')}/trades.parquet")
    emitted = []
    for files in (1, 8):
        folder = str(tmp_path / str(files))
        source.repartition(files).write.parquet(f"{folder}/trades.parquet")
        rows = trade_streams.streaming_trade_bars_watermarked(spark, folder).collect()
        assert len({(r.symbol, r.timestamp) for r in rows}) == len(rows)
        emitted.append(sorted(rows, key=lambda r: (r.symbol, r.timestamp)))
    assert emitted[0] == emitted[1]
    _, batch = duck_rows(
        f"SELECT symbol, timezone('UTC', \"timestamp\") AS t, volume FROM ({TRADE_BARS_15M_SQL})", tables("sf0.001")
    )
    volumes = {(s, t): v for s, t, v in batch}
    same = sum(volumes[r.symbol, r.timestamp] == r.volume for r in emitted[0])
    # Only prints later than the watermark are missing, and only across arrivals.
    assert same >= 0.99 * len(emitted[0]) and len(emitted[0]) >= 0.97 * len(volumes)
