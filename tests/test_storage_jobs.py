import pytest
from tests.conftest import tables
from tickmart.plans import silver_jobs
from tickmart.session import run_folder
from tickmart.sources.tables import read_table


@pytest.mark.parametrize("merge", [False, True])
def test_silver_files_are_sorted(spark, merge):
    bars, loads = (read_table(spark, tables("sf0.01"), name) for name in ("price_bars", "feed_loads"))
    root = run_folder(spark, "silver_order_test")
    if merge:
        for mode in ("<", ">="):  # the second batch changes dates of the first one
            silver_jobs.merge_loads(spark, bars, loads.where(f"load_id % 2 {mode} 1"), f"{root}/silver", f"{root}/ledger")
    else:
        silver_jobs.materialize(bars, loads, f"{root}/silver")
    files = spark.read.parquet(f"{root}/silver").inputFiles()
    assert len(files) > 20
    for file in files[:20]:
        rows = [(r.timestamp, r.symbol) for r in spark.read.parquet(file).coalesce(1).collect()]
        assert rows == sorted(rows)


def test_merging_loads_one_by_one_equals_batches(spark):
    loads = read_table(spark, tables("sf0.01"), "feed_loads").orderBy("load_id").limit(12)
    bars = read_table(spark, tables("sf0.01"), "price_bars").join(loads, "load_id", "left_semi")
    results = []
    for size in (3, 12):
        root = run_folder(spark, "merge_test")
        ids = [r.load_id for r in loads.select("load_id").collect()]
        for i in range(0, len(ids), size):
            silver_jobs.merge_loads(spark, bars, loads.where(loads.load_id.isin(ids[i : i + size])), f"{root}/silver", f"{root}/ledger")
        results.append(sorted(map(tuple, silver_jobs.read_silver(spark, f"{root}/silver").collect()), key=repr))
    assert results[0] == results[1]
