import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import fields as FD

CASES = [
    (FD.missing_fields, FD.MISSING_FIELDS_SQL),
    (FD.type_mismatches, FD.TYPE_MISMATCHES_SQL),
    (FD.plan_schema_drift, FD.PLAN_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
