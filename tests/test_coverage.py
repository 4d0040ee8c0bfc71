import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import coverage as C

CASES = [
    (C.mental_health_benefits, C.MENTAL_HEALTH_BENEFITS_SQL),
    (C.plan_by_id, C.PLAN_BY_ID_SQL),
    (C.standard_design_plans, C.STANDARD_DESIGN_PLANS_SQL),
    (C.mental_health_report, C.MENTAL_HEALTH_REPORT_SQL),
    (C.mental_health_parity_gaps, C.MENTAL_HEALTH_PARITY_GAPS_SQL),
    (C.mental_health_coverage_by_state, C.MENTAL_HEALTH_COVERAGE_BY_STATE_SQL),
    (C.mental_health_cost_pivot, C.MENTAL_HEALTH_COST_PIVOT_SQL),
    (C.mental_health_cost_by_metal, C.MENTAL_HEALTH_COST_BY_METAL_SQL),
    (C.benefit_coverage_rates, C.BENEFIT_COVERAGE_RATES_SQL),
    (C.out_of_network_mental_health, C.OUT_OF_NETWORK_MENTAL_HEALTH_SQL),
    (C.affordable_mental_health_plans, C.AFFORDABLE_MENTAL_HEALTH_PLANS_SQL),
    (C.mental_health_cost_by_issuer, C.MENTAL_HEALTH_COST_BY_ISSUER_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
