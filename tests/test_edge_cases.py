"""Edge cases of landed responses, built by the test (all values are made up)."""
import json
from datetime import datetime, timedelta

import pytest

from planscope.operators import paging as P
from planscope.plans import tables as T
from planscope.plans.collection import _collection_summary
from planscope.sources.fetch import LANDED_SCHEMA

T0 = datetime(2025, 11, 1)


def plan(pid, entries=1, **extra):
    p = {"id": pid, "name": f"Plan {pid}", "premium": 100.0,
         "benefits": [{"type": "X", "name": "b", "covered": True,
                       "cost_sharings": [{"network_tier": "In-Network", "copay_amount": 10, "coinsurance_rate": 0,
                                          "display_string": "$10"}] * entries}],
         "deductibles": [{"network_tier": "In-Network", "type": "D", "amount": 500, "family_cost": "Individual",
                          "display_string": "d"}]}
    p.update(extra)
    return p


def responses(spark, pages):
    """``pages``: (county, offset, attempt, status, body) in landing order."""
    rows = []
    for i, (county, offset, attempt, status, body) in enumerate(pages):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        t = T0 + timedelta(minutes=i)
        rows.append((i + 1, 1, county, "S1", "00100", 2025, offset, 25, attempt, status, text, t, t))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def counts(spark, pages):
    r = responses(spark, pages)
    return (T.plan_rows_table(r).count(), T.benefits_table(r).count(), T.deductibles_table(r).count())


def test_each_plan_feeds_its_children_once_including_the_last_page(spark):
    pages = [("c", 0, 1, 200, {"total": 60, "plans": [plan(f"a{i}") for i in range(25)]}),
             ("c", 25, 1, 200, {"total": 60, "plans": [plan(f"b{i}") for i in range(25)]}),
             ("c", 50, 1, 200, {"total": 60, "plans": [plan(f"c{i}") for i in range(10)]})]
    assert counts(spark, pages) == (60, 60, 60)


def test_single_page_still_gives_children(spark):
    assert counts(spark, [("c", 0, 1, 200, {"total": 25, "plans": [plan(f"a{i}") for i in range(25)]})]) == (25, 25, 25)


def test_absent_null_and_empty_children_give_no_rows_but_keep_the_plan(spark):
    plans = [plan("a", benefits=None), plan("b", deductibles=[]), plan("c"), {"id": "d", "name": "n", "premium": 1.0}]
    assert counts(spark, [("c", 0, 1, 200, {"total": 4, "plans": plans})]) == (4, 2, 2)


def test_error_key_even_null_and_bad_bodies_are_failed_pages(spark):
    pages = [("e1", 0, 1, 200, {"error": None, "plans": [plan("a")]}), ("e2", 0, 1, 500, None),
             ("e3", 0, 1, 200, '{"plans": [{"id": "x"'), ("e4", 0, 1, 200, "[1, 2]"),
             ("e5", 0, 1, 200, '{"total": 1, "plans": []} trailing')]
    r = responses(spark, pages)
    assert T.plan_rows_table(r).count() == 0
    outcomes = {x.countyfips: x.outcome for x in P.response_facts(r).collect()}
    assert outcomes == {"e1": "error_body", "e2": "http_error", "e3": "invalid_json", "e4": "invalid_json",
                        "e5": "invalid_json"}


def test_retry_recovers_and_the_greatest_attempt_wins(spark):
    pages = [("c", 0, 1, 503, None), ("c", 0, 2, 200, {"total": 1, "plans": [plan("old")]}),
             ("c", 0, 3, 200, {"total": 1, "plans": [plan("new")]})]
    rows = T.benefits_table(responses(spark, pages)).collect()
    assert [r.plan_id for r in rows] == ["new"]


def test_values_of_the_wrong_type_become_null_and_display_defaults(spark):
    p = plan("a")
    p["benefits"][0]["cost_sharings"] = [{"network_tier": "In-Network", "copay_amount": "30.0", "coinsurance_rate": None,
                                          "display_string": 7}]
    p["deductibles"] = [{"network_tier": "In-Network", "type": "D", "amount": 1, "family_cost": "Family"},
                        {"network_tier": "In-Network", "type": "D", "amount": 2, "family_cost": "Family", "display_string": None}]
    p["premium"] = "100"
    r = responses(spark, [("c", 0, 1, 200, {"total": 1, "plans": [p]})])
    b = T.benefits_table(r).collect()[0]
    assert (b.premium, b.copay, b.coinsurance_rate, b.display_string) == (None, None, None, None)
    assert sorted((d.deductible_amount, d.display_string) for d in T.deductibles_table(r).collect()) == [(1.0, ""), (2.0, None)]


def test_repeated_plan_is_kept_and_summary_flags_gaps(spark):
    pages = [("c", 0, 1, 200, {"total": 3, "plans": [plan("a"), plan("b")]}),
             ("c", 2, 1, 200, {"total": 3, "plans": [plan("b")]})]
    r = responses(spark, pages)
    assert T.plan_rows_table(r).count() == 3
    s = _collection_summary(r).collect()[0]
    assert (s.n_pages, s.n_plans, s.n_distinct_plans, s.last_total, s.failed_offsets, s.complete) == (2, 3, 2, 3, 0, True)


@pytest.mark.parametrize("body,complete", [({"plans": [plan("a")]}, False), ({"total": 1, "plans": [plan("a")]}, True)])
def test_absent_total_counts_as_zero(spark, body, complete):
    s = _collection_summary(responses(spark, [("c", 0, 1, 200, body)])).collect()[0]
    assert s.complete is complete


def test_only_one_json_object_is_a_good_body(spark):
    """Bodies made up for this test: text after the object makes it invalid."""
    from planscope.operators.responses import with_outcome
    bodies = ['{"plans":[]}', ' {"plans":[]}\n', '{"plans":[]}}', '{"plans":[]} {"a":1}', '{"plans":[]},{"a":1}', '{"plans":[]}]', '[]', '', None, '{"error":null}']
    rows = with_outcome(spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, status int, body string")).orderBy("i").collect()
    assert [r.outcome for r in rows] == ["ok", "ok", *["invalid_json"] * 7, "error_body"]


def test_drop_columns_by_exact_name(spark):
    from planscope.operators.flatten import drop_columns
    assert drop_columns(spark.createDataFrame([(1, 2, 3)], "premium int, Premium int, x int"), ["Premium"]).columns == ["premium", "x"]


def test_store_goes_on_after_a_stopped_merge(spark, scratch_dir):
    import os
    from planscope.plans.incremental import OfferStore
    store = OfferStore(spark, scratch_dir)
    os.makedirs(f"{scratch_dir}/v=0")  # a version without its end marker
    spark.range(3).write.parquet(store.next_path())
    assert store.current().count() == 3
