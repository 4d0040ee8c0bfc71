"""The merged schema of nested plans against a plain walk over them; plans with conflicting types are made up."""
import json
from collections import defaultdict

from helpers import rows_of, sf_dir
from planscope.plans.nesting import merged_schema, nested_plan_schema, typed_plans, value_kinds
from planscope.plans.tables import concat_pages

NAMES = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}


def expected(plans):
    found = defaultdict(list)

    def walk(path, value):
        found[path].append(value)
        if isinstance(value, dict):
            for key, inner in value.items():
                walk(f"{path}.{key}" if path else key, inner)
        if isinstance(value, list):
            for inner in value:
                walk(f"{path}[]", inner)

    for plan in plans:
        walk("", plan)
    del found[""]
    rows = {}
    for path, values in found.items():
        types = tuple(sorted({NAMES[type(v)] for v in values if v is not None}))
        rows[path, len(values), values.count(None), types, types[0] if len(types) == 1 else "string" if types else "null"] = 1
    return rows


def test_received_plans(spark, scratch_dir):
    plans = [json.loads(r.plan_json) for r in concat_pages(spark, sf_dir("odd")).collect()]
    assert rows_of(nested_plan_schema(spark, sf_dir("odd"), scratch_dir)) == expected(plans)
    written = spark.read.parquet(f"{scratch_dir}/plans")
    assert sum(len(p.get("benefits") or []) for p in plans) == written.selectExpr("sum(size(coalesce(plan.benefits, array())))").first()[0]


def test_conflicting_types_keep_every_value(spark, scratch_dir):
    texts = [
        '{"a": 1, "b": {"x": [1, 2.5]}, "it\'s": "q", "k": {}, "n": null, "big": 9007199254740993}', '{"a": "1", "b": {"x": [], "y": true}, "A": 7, "n": null, "big": 1}',
        '{"a": {"d.e": [null, "\\u00e9"]}, "": 3, "long": 0.12345678901234567890123, "k": {}}', "{}"]
    plans = spark.createDataFrame(list(enumerate(texts)), "i int, plan_json string")
    kinds = value_kinds(plans)
    schema = {r.path: (r.n_values, r.n_null, r.json_types, r.merged_type) for r in merged_schema(kinds).collect()}
    assert schema["a"] == (3, 0, ["number", "object", "string"], "string") and schema["n"] == (2, 2, [], "null")
    assert schema['a."d.e"[]'] == (2, 1, ["string"], "string") and schema['""'][3] == "number" and schema["b.x[]"] == (2, 0, ["number"], "number")
    typed_plans(plans, kinds).write.parquet(f"{scratch_dir}/typed")
    rows = [r.plan.asDict(True) for r in spark.read.parquet(f"{scratch_dir}/typed").orderBy("i").collect()]
    assert [r["a_2"] for r in rows] == ["1", '"1"', '{"d.e":[null,"é"]}', None] and rows[1]["A"] == 7
    assert rows[0]["b"] == {"x": [1.0, 2.5], "y": None} and rows[1]["b"] == {"x": [], "y": True}
    assert rows[0]["big"] == 9007199254740993 and rows[2]["long"] == "0.12345678901234567890123" and rows[0]["k"] == "{}" and rows[0]["it's"] == "q"


def test_no_plans(spark, scratch_dir):
    none = spark.createDataFrame([], "plan_json string")
    assert merged_schema(value_kinds(none)).count() == 0 and typed_plans(none, value_kinds(none)).count() == 0


def test_more_plans_than_are_parsed_at_once(spark):
    texts = [None if i % 7 == 0 else "" if i % 7 == 1 else '{"i": %d, "b": %s}' % (i, '[{"x": %d}, null]' % i if i % 2 else "null") for i in range(1001)]
    plans = spark.createDataFrame(list(enumerate(texts)), "i int, plan_json string").coalesce(1)
    kinds = value_kinds(plans)
    found = {r.i: r.plan and r.plan.asDict(True) for r in typed_plans(plans, kinds).collect()}
    assert found == {i: json.loads(text) if text else None for i, text in enumerate(texts)}
