import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import settings as S
from tickmart.plans import settings_jobs as J

CASES = [
    (J.settings_apply_changes, J.SETTINGS_APPLY_CHANGES_SQL),
    (J.settings_upsert, J.SETTINGS_UPSERT_SQL),
    (J.settings_as_of, J.SETTINGS_AS_OF_SQL),
    (J.settings_resolve, J.SETTINGS_RESOLVE_SQL),
    (J.settings_lookup, J.SETTINGS_LOOKUP_SQL),
    (J.settings_validate, J.SETTINGS_VALIDATE_SQL),
    (J.symbol_universe, J.SYMBOL_UNIVERSE_SQL),
    (J.bars_in_universe, J.BARS_IN_UNIVERSE_SQL),
    (J.unconfigured_symbols, J.UNCONFIGURED_SYMBOLS_SQL),
    (J.settings_driven_daily_mart, J.SETTINGS_DRIVEN_DAILY_MART_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def _settings(spark, rows):
    return spark.createDataFrame(rows, "key string, value string")


def test_ambiguous_key_fails_lookup(spark):
    s = _settings(spark, [("interval_minutes", "15"), ("object_storage", "hdfs"), ("object_storage", "s3")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        S.lookup(spark, s).collect()


def test_missing_key_fails_lookup(spark):
    s = _settings(spark, [("interval_minutes", "15")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        S.lookup(spark, s).collect()


def test_repeated_identical_key_is_fine(spark):
    s = _settings(spark, [("interval_minutes", "15"), ("object_storage", "hdfs"), ("object_storage", "hdfs")])
    assert sorted(tuple(r) for r in S.lookup(spark, s).collect()) == [("interval_minutes", "15"), ("object_storage", "hdfs")]


def test_universe_trims_and_keeps_case(spark):
    s = _settings(spark, [("symbols", "AAA, bbb,,AAA ,BBB, ")])
    assert sorted(r.symbol for r in S.symbol_universe(s).collect()) == ["AAA", "BBB", "bbb"]


def test_missing_symbols_key_gives_empty_universe(spark):
    assert S.symbol_universe(_settings(spark, [("interval_minutes", "15")])).count() == 0


def test_applying_changes_twice_changes_nothing(spark):
    d = tables("sf0.01")
    base = S.single_valued(J._settings(spark, d))
    once = S.apply_changes(base, J._changes(spark, d))
    twice = S.apply_changes(once, J._changes(spark, d))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_changes_only_the_given_keys(spark):
    s = _settings(spark, [("interval_minutes", "15"), ("object_storage", "hdfs")])
    out = S.upsert(s, _settings(spark, [("object_storage", "s3"), ("jar_path", "/x.jar")]))
    assert sorted(map(tuple, out.collect())) == [("interval_minutes", "15"), ("jar_path", "/x.jar"), ("object_storage", "s3")]
