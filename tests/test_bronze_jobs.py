import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.plans import bronze_jobs as J
from tickmart.session import run_folder

CASES = [
    (J.bronze_line_scan, J.BRONZE_LINE_SCAN_SQL),
    (J.bronze_raw_scan, J.BRONZE_RAW_SCAN_SQL),
    (J.line_classify, J.LINE_CLASSIFY_SQL),
    (J.raw_volume_totals, J.RAW_VOLUME_TOTALS_SQL),
    (J.typed_ingest, J.TYPED_INGEST_SQL),
    (J.reject_summary, J.REJECT_SUMMARY_SQL),
    (J.bronze_file_stamps, J.FILE_STAMPS_SQL),
    (J.duplicate_files, J.DUPLICATE_FILES_SQL),
    (J.volume_totals_reconcile, J.VOLUME_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def test_rejected_lines_and_counts_are_stored(spark):
    path = run_folder(spark, "ingest_test")
    lines = ["header", "2024-01-02 10:00:00,1,1,1,1,5,AAA", "", "2024-01-02,1,1,1,1,many,AAA", "too,short"]
    table = spark.createDataFrame([("1_AAA.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    J.ingest_lines(spark, table, path)
    assert [(r.symbol, r.volume) for r in J.accepted(spark, path).collect()] == [("AAA", 5)]
    assert sorted(map(tuple, J.rejects(spark, path).collect())) == [
        ("1_AAA.csv", 3, lines[3], "bad_value"), ("1_AAA.csv", 4, lines[4], "field_count"),
    ]
    assert sorted(map(tuple, spark.read.parquet(f"{path}/counts").collect())) == [("accepted", 1), ("rejected", 2)]
