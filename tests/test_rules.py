"""Plan rules against a plain check of each plan; plans with odd values are made up for the tests."""
import json

from helpers import rows_of, sf_dir
from planscope.plans.rules import PLAN_RULES, Rule, check_plan_rules, check_plans
from planscope.plans.tables import concat_pages

TYPES = {"string": str, "number": (int, float), "boolean": bool}


def broken(rule, holder):
    value = holder.get(rule.field.split(".")[-1]) if isinstance(holder, dict) else None
    if value is None:
        return rule.required
    if not isinstance(value, TYPES[rule.type]) or isinstance(value, bool) and rule.type != "boolean":
        return True
    return any([rule.above is not None and value <= rule.above, rule.minimum is not None and value < rule.minimum,
                rule.maximum is not None and value > rule.maximum, rule.allowed is not None and value not in rule.allowed])


def expected(plans, rules):
    rows = {}
    for rule in rules:
        found = []
        for plan in plans:
            holders = [plan]
            for name in rule.field.split(".")[:-1]:
                lists = [h.get(name) if isinstance(h, dict) else None for h in holders]
                holders = [x for inner in lists if isinstance(inner, list) for x in inner]
            found.append([broken(rule, h) for h in holders])
        rows[rule.field, sum(map(len, found)), sum(map(sum, found)), sum(map(any, found))] = 1
    return rows


def test_received_plans(spark):
    for name in ("odd", "sf0.001"):
        plans = [json.loads(r.plan_json) for r in concat_pages(spark, sf_dir(name)).collect()]
        assert rows_of(check_plan_rules(spark, sf_dir(name))) == expected(plans, PLAN_RULES)


ODD = [
    {"id": "a", "premium": 1, "design_type": "DESIGN1", "benefits": [{"type": "t", "covered": True, "cost_sharings": [{"copay_amount": 0, "coinsurance_rate": 1}]}], "deductibles": [{"amount": 0}]},
    {"id": 5, "premium": 0, "design_type": "design1", "benefits": [{"type": None, "covered": "true", "cost_sharings": [{"copay_amount": "30.0", "coinsurance_rate": 1.01}, 7, None]}, 3], "deductibles": {"amount": -1}},
    {"premium": True, "benefits": None, "deductibles": [{}, {"amount": -0.5}, [1]]},
    {"id": "", "premium": 1e300, "benefits": []},
]


def test_odd_plans_and_their_quarantine(spark, scratch_dir):
    plans = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(ODD)], "i int, text string").selectExpr("i", "parse_json(text) AS plan")
    assert rows_of(check_plans(plans, PLAN_RULES, f"{scratch_dir}/a")) == expected(ODD, PLAN_RULES)
    written = {r.i: r for r in spark.read.parquet(f"{scratch_dir}/a").selectExpr("i", "accepted", "broken", "to_json(plan) AS text").collect()}
    assert [written[i].accepted for i in range(4)] == ["true", "false", "false", "true"]
    assert [json.loads(written[i].text) for i in range(4)] == ODD
    assert written[2].broken == ["id", "premium", "deductibles.amount"]


def test_rules_from_a_table_and_no_plans(spark, scratch_dir):
    table = spark.createDataFrame([("premium", "number", 500.0, None), ("name", "string", None, ["x"])], "field string, type string, maximum double, allowed array<string>")
    plans = spark.createDataFrame([('{"premium": 501, "name": "x"}',), ('{"premium": 500, "name": "y"}',), ("{}",)], "text string").selectExpr("parse_json(text) AS plan")
    assert rows_of(check_plans(plans, table, f"{scratch_dir}/a")) == {("premium", 3, 1, 1): 1, ("name", 3, 1, 1): 1}
    assert rows_of(check_plans(plans.limit(0), [Rule("id", "string")], f"{scratch_dir}/b")) == {("id", 0, 0, 0): 1}
