"""The plan catalog, repaired benefits and beaten plans, compared with their SQL."""
import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import catalog

JOBS = [(catalog.clean_benefits, catalog.CLEAN_BENEFITS_SQL), (catalog.dominated_plans, catalog.DOMINATED_PLANS_SQL),
        (catalog.build_plan_catalog, catalog.BUILD_PLAN_CATALOG_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_agrees_with_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def test_catalog_tables_are_linked_and_replaced(spark, scratch_dir):
    for _ in range(2):
        plans = catalog.build_plan_catalog(spark, sf_dir("odd"), scratch_dir)
    tables = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in ("offers", "cost_sharings", "deductibles")}
    for table in tables.values():
        assert table.join(plans, catalog.PLAN, "left_anti").count() == 0
    totals = plans.selectExpr("sum(n_places)", "sum(n_cost_sharings)", "sum(n_deductibles)").first()
    assert tuple(totals) == tuple(t.count() for t in tables.values())
