import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import collection as C

CASES = [
    (C.land_responses, C.LAND_RESPONSES_SQL),
    (C.decode_pages, C.DECODE_PAGES_SQL),
    (C.split_failed_pages, C.SPLIT_FAILED_PAGES_SQL),
    (C.page_progress, C.PAGE_PROGRESS_SQL),
    (C.collection_summary, C.COLLECTION_SUMMARY_SQL),
    (C.collection_plan_gaps, C.COLLECTION_PLAN_GAPS_SQL),
    (C.total_drift, C.TOTAL_DRIFT_SQL),
    (C.duplicate_plans_in_collection, C.DUPLICATE_PLANS_SQL),
    (C.sort_order_violations, C.SORT_ORDER_VIOLATIONS_SQL),
    (C.late_landings, C.LATE_LANDINGS_SQL),
    (C.collection_duration, C.COLLECTION_DURATION_SQL),
    (C.retry_outcomes, C.RETRY_OUTCOMES_SQL),
    (C.collection_run_report, C.COLLECTION_RUN_REPORT_SQL),
    (C.places_never_collected, C.PLACES_NEVER_COLLECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_bodies_are_sorted_in_shares(spark):
    """Copies are dropped after the shuffle only: before it, a task would sort all the text that it reads."""
    from planscope.operators.responses import one_per_response
    from planscope.sources.tables import plan_responses
    plan = one_per_response(plan_responses(spark, sf_dir("odd")))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning")[-1]
