import uuid

import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.plans import load_jobs as J

CASES = [
    (J.full_load, J.FULL_LOAD_SQL),
    (J.incremental_load, J.INCREMENTAL_LOAD_SQL),
    (J.catch_up_load, J.CATCH_UP_LOAD_SQL),
    (J.monthly_load, J.MONTHLY_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def most_tasks(spark, job):
    """The number of tasks in the largest stage that ``job`` runs."""
    group = f"tasks-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "")
    job()
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds}
    return max(found.numTasks for found in map(tracker.getStageInfo, stages) if found)


def one_bar_responses(spark, n):
    body = "timestamp,open,high,low,close,volume\r\n2024-01-01 10:00:00,1,1,1,1,5"
    return spark.range(n).selectExpr(
        "id AS request_id", "concat('S', id) AS symbol", "'INTRADAY' AS function", "'15min' AS interval",
        "timestamp '2024-01-02 01:00:00' AS requested_at", "200 AS status", f"'{body}' AS body",
    )


def test_a_full_load_reads_landed_files_many_to_a_task(spark, tmp_path):
    one_bar_responses(spark, 700).write.parquet(f"{tmp_path}/feed_responses.parquet")
    settings = spark.createDataFrame([("interval_minutes", "15")], "key string, value string")
    settings.write.parquet(f"{tmp_path}/app_settings.parquet")
    assert most_tasks(spark, lambda: J.full_load(spark, str(tmp_path))) <= 16  # folders are listed by 16


def test_a_daily_load_reads_landed_files_many_to_a_task(spark, tmp_path):
    responses = one_bar_responses(spark, 700)
    assert most_tasks(spark, lambda: J.run_incremental(spark, responses, J.DailyStore(str(tmp_path)), 15)) <= 16
