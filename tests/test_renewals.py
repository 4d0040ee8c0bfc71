"""Renewal costs against plain lookups, and on a few offers made up for the test."""
from helpers import duck, rows_of, sf_dir
from planscope.plans import sql_fragments as Q
from planscope.plans.coverage import yearly_mental_health_cost
from planscope.plans.renewals import renewal_savings, savings
from planscope.plans.successors import plan_successors


def test_kept_replaced_and_ended_plans(spark):
    costs = spark.createDataFrame(
        [("c", 2024, "kept", 100.0), ("c", 2024, "old", 90.0), ("c", 2024, "gone", 80.0), ("c", 2024, "unpriced", 70.0), ("c", 2025, "kept", 120.5), ("c", 2025, "new", 110.25), ("d", 2024, "kept", 1.0)],
        "countyfips string, year int, plan_id string, yearly_cost double")
    offered = spark.createDataFrame([("c", 2025, p) for p in ("kept", "new", "unpriced")] + [("d", 2024, "kept"), ("e", 2025, "far")], "countyfips string, year int, plan_id string")
    replaced = spark.createDataFrame([(2025, "old", "new"), (2025, "gone", "far"), (2025, "none", None)], "year int, plan_id string, successor_id string")
    assert {r.plan_id: tuple(r)[3:] for r in savings(costs, offered, replaced).collect()} == {
        "kept": (100.0, "kept", 120.5, "new", 110.25, 10.25), "old": (90.0, "new", 110.25, "new", 110.25, 0.0),
        "gone": (80.0, None, None, "new", 110.25, None), "unpriced": (70.0, "unpriced", None, "new", 110.25, None)}


def test_received_plans(spark):
    folder = sf_dir("sf0.01")
    costs = {(r.countyfips, r.year, r.plan_id): r.yearly_cost for r in yearly_mental_health_cost(spark, folder).collect()}
    followed = {(r.year, r.plan_id): r.successor_id for r in plan_successors(spark, folder).collect()}
    offered = set(duck(folder).execute(f"WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE} SELECT DISTINCT countyfips, year, {Q.text('plan', 'id')} FROM good_plans").fetchall())
    sold = {(county, year) for county, year, plan in offered if plan}
    expected = {}
    for (county, year, plan), cost in costs.items():
        if (county, year + 1) in sold:
            renewed = next((p for p in (plan, followed.get((year + 1, plan))) if p and (county, year + 1, p) in offered), None)
            after = costs.get((county, year + 1, renewed))
            best, best_id = min(((c, p) for (x, y, p), c in costs.items() if (x, y) == (county, year + 1)), default=(None, None))
            saving = None if after is None else float(f"{round(after - best, 2):.9g}")
            expected[county, year + 1, plan, cost, renewed, after, best_id, best, saving] = 1
    found = rows_of(renewal_savings(spark, folder))
    assert found == expected and len(found) > 0 and all(row[-1] is None or row[-1] >= 0 for row in found)
