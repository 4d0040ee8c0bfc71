"""Bodies, plans and benefits are read once each: Spark copies a JSON value key by key whenever it is read as VARIANT."""
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators.responses import with_outcome
from planscope.operators.versions import good_plan_rows
from planscope.plans import confidence, coverage
from planscope.plans.tables import concat_pages
from planscope.sources.fetch import LANDED_SCHEMA

T = datetime(2025, 1, 1)


def landed(spark, bodies):
    return spark.createDataFrame([(i, 1, "00001", "TX", None, 2025, 0, 25, 1, 200, body, T, T) for i, body in enumerate(bodies)], LANDED_SCHEMA)


def copies(df, kind):
    """How often the optimized plan reads a value as ``kind``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(kind)


def test_outcomes_of_unusual_bodies(spark):
    expected = {'{}': "ok", '{"id": 1}': "ok", '{"id": true, "plans": null}': "ok", ' {"id": {}} ': "ok", '{"error": null}': "error_body", '{"id": 1, "error": 0}': "error_body",
                '{} {}': "invalid_json", '{},{}': "invalid_json", '{},0': "invalid_json", '{}]': "invalid_json", '[{}]': "invalid_json", '[]': "invalid_json", 'null': "invalid_json",
                '"{}"': "invalid_json", '0': "invalid_json", '': "invalid_json", '{': "invalid_json", '{}],[{}': "invalid_json"}
    found = {r.body: r.outcome for r in with_outcome(landed(spark, [*expected])).select("body", "outcome").collect()}
    assert found == expected


def test_a_body_and_its_plans_are_copied_once(spark):
    rows = good_plan_rows(landed(spark, ['{"plans": [{"id": "a"}]}']), lambda p: J.text(p, "id"))
    assert [r.plan for r in rows.collect()] == ["a"]
    assert copies(rows, "MapType(StringType,VariantType") == 0
    assert copies(rows, "ArrayType(VariantType") == 1


@pytest.mark.parametrize("job", [coverage.mental_health_benefit_changes, confidence.mental_health_confidence])
def test_benefits_are_read_once_for_all_services(spark, scratch_dir, job):
    landed(spark, ["{}"]).write.parquet(f"{scratch_dir}/plan_responses.parquet")
    assert copies(job(spark, scratch_dir), "$['benefits']") == 1


@pytest.mark.parametrize("as_sent", [True, False])
def test_plans_are_listed_as_text_without_a_copy_of_the_body(spark, scratch_dir, as_sent):
    made_up = ['{"id": "a", "n": [1.50, null, "\\"é\\n"], "o": {}}', '"{text}"', "null", "7", "[]"]
    long = ['{"id": "b", "n": 0.12345678901234567890123}', '{"id": 3, "n": 123456789012345678901234567890}']
    landed(spark, ['{"plans": [%s]}' % ", ".join(plans) for plans in (made_up, long)] + ['{"plans": {}}', '{"plans": null}', "{}"]).withColumn(
        "page_offset", F.col("response_id") * 25).write.parquet(f"{scratch_dir}/plan_responses.parquet")
    rows = concat_pages(spark, scratch_dir, as_sent)
    found = [(r.plan_id, json.loads(r.plan_json, parse_float=str)) for r in rows.orderBy("position").collect()]
    assert [(i, v) for i, v in found[1:]] == [(None, "{text}"), (None, None), (None, 7), (None, []), ("b", {"id": "b", "n": "0.12345678901234567890123"}), (None, {"id": 3, "n": 123456789012345678901234567890})]
    assert found[0][0] == "a" and float(found[0][1]["n"][0]) == 1.5 and found[0][1]["n"][1:] == [None, '"é\n'] and found[0][1]["o"] == {}
    assert copies(rows, "$[0], VariantType") == 0 and ("from_json" in rows._jdf.queryExecution().optimizedPlan().toString()) == as_sent


def test_all_plans_are_listed_without_a_copy_of_the_body(spark):
    assert copies(good_plan_rows(landed(spark, ["{}"]), lambda p: J.text(p, "id")), "$[0], VariantType") == 0
