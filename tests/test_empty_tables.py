"""Every job that writes a store or learns a model also runs when nothing was landed."""
import pytest

from helpers import sf_dir
from planscope.plans import incremental, rules
from planscope.sources.tables import read_table
from planscope.streaming import jobs

STORES = [
    jobs.stream_land_responses, jobs.stream_collection_progress, jobs.stream_failure_windows, jobs.stream_upsert_plan_offers, jobs.stream_flatten_benefits,
    incremental.incremental_flatten_benefits, incremental.upsert_plan_offers]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("plan_responses", "collection_runs", "search_places"):
        read_table(spark, sf_dir("sf0.001"), table).limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", STORES, ids=lambda job: job.__name__)
def test_empty_stores_have_all_columns(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert result.count() == 0 and result.dtypes == job(spark, sf_dir("sf0.001")).dtypes


def test_rules_without_plans(spark, empty_dir):
    assert [(r.n_checked, r.n_violations, r.n_plans) for r in rules.check_plan_rules(spark, empty_dir).collect()] == [(0, 0, 0)] * len(rules.PLAN_RULES)
