import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import premiums as P

CASES = [
    (P.search_plans, P.SEARCH_PLANS_SQL),
    (P.state_year_rollup, P.STATE_YEAR_ROLLUP_SQL),
    (P.premium_stats_by_state, P.PREMIUM_STATS_BY_STATE_SQL),
    (P.premium_outliers, P.PREMIUM_OUTLIERS_SQL),
    (P.second_lowest_silver_premium, P.SECOND_LOWEST_SILVER_PREMIUM_SQL),
    (P.cheapest_plans_per_county, P.CHEAPEST_PLANS_PER_COUNTY_SQL),
    (P.premium_rank_within_county, P.PREMIUM_RANK_WITHIN_COUNTY_SQL),
    (P.year_over_year_premium_change, P.YEAR_OVER_YEAR_PREMIUM_CHANGE_SQL),
    (P.plan_churn_by_county, P.PLAN_CHURN_BY_COUNTY_SQL),
    (P.plan_offer_history, P.PLAN_OFFER_HISTORY_SQL),
    (P.premium_corrections, P.PREMIUM_CORRECTIONS_SQL),
    (P.issuer_market_share, P.ISSUER_MARKET_SHARE_SQL),
    (P.deductible_summary, P.DEDUCTIBLE_SUMMARY_SQL),
    (P.moop_deductible_check, P.MOOP_DEDUCTIBLE_CHECK_SQL),
    (P.deductible_pivot, P.DEDUCTIBLE_PIVOT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_corrections_match_sql_on_larger_tables(spark):
    d = sf_dir("sf0.1")
    got = P.premium_corrections(spark, d)
    assert got.count() > 0
    assert_same(got, duck(d), P.PREMIUM_CORRECTIONS_SQL)


def test_offer_history_matches_sql_on_larger_tables(spark):
    d = sf_dir("sf0.1")
    assert_same(P.plan_offer_history(spark, d), duck(d), P.PLAN_OFFER_HISTORY_SQL)
