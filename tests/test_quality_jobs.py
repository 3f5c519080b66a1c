import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tickmart.operators import quality as Q
from tickmart.plans import quality_jobs as J
from tickmart.sources.tables import read_table

CASES = [
    (J.bar_gaps, J.BAR_GAPS_SQL),
    (J.bar_revisions, J.BAR_REVISIONS_SQL),
    (J.bar_sanity_violations, J.BAR_SANITY_VIOLATIONS_SQL),
    (J.late_loads, J.LATE_LOADS_SQL),
    (J.load_audit, J.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables(scale)
    assert_same(job(spark, d), sql, d)


def test_clean_bars_are_those_without_a_reason(spark):
    checked = Q.sanity_reasons(read_table(spark, tables("odd"), "price_bars"))
    clean, total = Q.clean(checked), read_table(spark, tables("odd"), "price_bars").count()
    assert 0 < clean.count() < total
    assert Q.violations(Q.sanity_reasons(clean)).count() == 0
    assert clean.count() + checked.where("size(reasons) > 0").count() == total
