"""Costs and changes of mental-health benefits, over plans made up for the test."""
import json
from datetime import datetime

from planscope.functions.codes import MH_INPATIENT, MH_OUTPATIENT
from planscope.plans import coverage
from planscope.sources.fetch import LANDED_SCHEMA


def made_up_plan(pid, premium, display, copay=30, rate=0, covered=True, deductible=1000, kind=MH_OUTPATIENT):
    amount = lambda value: [{"network_tier": "In-Network", "family_cost": "Individual", "type": "x", "amount": value}]
    entry = {"network_tier": "In-Network", "copay_amount": copay, "coinsurance_rate": rate, "display_string": display}
    return {"id": pid, "premium": premium, "deductibles": amount(deductible), "moops": amount(5000),
            "benefits": [{"type": kind, "name": "b", "covered": covered, "cost_sharings": [entry]}]}


def landed(spark, folder, plans_by_year):
    t = datetime(2025, 1, 1)
    rows = [(year, 1, "00001", "S1", "00100", year, 0, 25, 1, 200, json.dumps({"plans": plans, "total": len(plans)}), t, t)
            for year, plans in plans_by_year.items()]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{folder}/plan_responses.parquet")
    return folder


def test_yearly_cost_of_weekly_therapy(spark, scratch_dir):
    plans = [made_up_plan("a", 100, "$30"), made_up_plan("b", 100, "$30 Copay After Deductible"), made_up_plan("c", 0, None, 0, 1),
             made_up_plan("d", 100, "$30"), made_up_plan("e", 1, "Not Covered"), made_up_plan("f", 1, "$30", covered=False),
             made_up_plan("g", 1, "$30", copay="30"), made_up_plan("h", None, "$30"), {"id": "i", "premium": 5}]
    rows = coverage.yearly_mental_health_cost(spark, landed(spark, scratch_dir, {2025: plans})).collect()
    assert {r.plan_id: (r.care_cost, r.yearly_cost, r.cost_rank) for r in rows} == {
        "a": (1560.0, 2760.0, 1), "d": (1560.0, 2760.0, 1), "b": (2360.0, 3560.0, 3), "c": (5000.0, 5000.0, 4)}


def test_changes_between_consecutive_years(spark, scratch_dir):
    years = {2023: [made_up_plan("gap", 1, "$10")], 2024: [made_up_plan("a", 1, "$10"), made_up_plan("same", 1, "$10")],
             2025: [made_up_plan("a", 1, "$20", kind=MH_INPATIENT), made_up_plan("same", 2, "$10"), made_up_plan("gap", 1, "$20")]}
    rows = coverage.mental_health_benefit_changes(spark, landed(spark, scratch_dir, years)).collect()
    assert sorted(map(tuple, rows)) == [(2025, "a", MH_INPATIENT, None, True, None, "$20"), (2025, "a", MH_OUTPATIENT, True, None, "$10", None)]


def test_plan_key_named_like_a_request_column_gets_a_name_of_its_own(spark, scratch_dir):
    from planscope.plans.tables import plans_table
    table = plans_table(spark, landed(spark, scratch_dir, {2025: [{"id": "a", "year": 7}]}))
    assert table.select("year", "plan_year").collect() == [(2025, 7.0)]
