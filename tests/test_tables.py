import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import tables as T


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_flatten_benefits_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(T.flatten_benefits(spark, d), duck(d), T.BENEFIT_ROWS_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_flatten_deductibles_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(T.flatten_deductibles(spark, d), duck(d), T.DEDUCTIBLE_ROWS_SQL)


def test_plans_table_discovers_keys_in_service_order(spark):
    df = T.plans_table(spark, sf_dir("sf0.01"))
    assert df.columns == ["run_id", "countyfips", "state", "zipcode", "year", "position", "id", "name", "premium",
                          "ehb_premium", "metal_level", "type", "design_type", "plan_state", "issuer", "hsa_eligible",
                          "market", "benefits", "deductibles", "moops", "has_national_network", "quality_rating",
                          "disease_mgmt_programs", "brochure_url"]
    assert df.count() == T.concat_pages(spark, sf_dir("sf0.01")).count()


def test_unknown_plan_keys_become_typed_columns(spark):
    from pyspark.sql import functions as F
    # Made-up plans with keys the service does not send.
    docs = ['{"id": "A", "zeta": 1.5, "alpha": true, "mixed": 1}', '{"id": "B", "zeta": null, "alpha": false, "mixed": "x"}']
    rows = spark.createDataFrame([(d,) for d in docs], "j string").select(F.parse_json("j").alias("plan"))
    spec = T.plan_key_columns(rows)
    assert spec == [("id", "string"), ("alpha", "boolean"), ("mixed", "string"), ("zeta", "double")]


def test_plan_json_round_trips(spark):
    import json
    rows = T.concat_pages(spark, sf_dir("odd")).collect()
    assert rows and all(isinstance(json.loads(r.plan_json), dict) for r in rows)


def test_plans_are_sorted_in_shares(spark):
    """Pages are chosen after the shuffle only: before it, a task would sort all the plans that it reads."""
    plan = T.concat_pages(spark, sf_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning")[-1]
