import random

from pyspark.sql import functions as F

from helpers import rows_of, sf_dir
from planscope.plans import collection, premiums
from planscope.sources.tables import plan_responses


def test_history_merged_run_by_run_equals_one_pass(spark, scratch_dir):
    resp = plan_responses(spark, sf_dir("sf0.1"))
    runs = [r.run_id for r in resp.select("run_id").distinct().collect()]
    random.Random(5).shuffle(runs)
    store = premiums.HistoryStore(spark, f"{scratch_dir}/history")
    for run in runs[:6]:
        store.merge(resp.where(F.col("run_id") == run))
    store.merge(resp.where(~F.col("run_id").isin(runs[:6])))
    assert rows_of(store.periods()) == rows_of(premiums.plan_offer_history(spark, sf_dir("sf0.1")))


def test_landing_twice_changes_neither_store(spark, scratch_dir):
    resp = plan_responses(spark, sf_dir("odd"))
    land, quar = f"{scratch_dir}/landing", f"{scratch_dir}/quarantine"
    collection.land_to_stores(resp, land, quar)
    first = rows_of(spark.read.parquet(land)), rows_of(spark.read.parquet(quar))
    collection.land_to_stores(resp, land, quar)
    assert (rows_of(spark.read.parquet(land)), rows_of(spark.read.parquet(quar))) == first
    n_ok = spark.read.parquet(land).count()
    n_bad = spark.read.parquet(quar).count()
    assert n_ok + n_bad == resp.select("response_id").distinct().count()
    assert spark.read.parquet(quar).where("outcome = 'ok'").count() == 0


def test_approximate_counts_within_tolerance(spark):
    from planscope.operators.versions import good_plan_rows
    from planscope.functions import json as J
    d = sf_dir("sf0.1")
    approx = {(r.state, r.year): (r.approx_plans, r.approx_offers) for r in premiums.approx_distinct_plans_by_state(spark, d).collect()}
    rows = good_plan_rows(plan_responses(spark, d), lambda p: J.text(p, "id")).where(F.col("plan").isNotNull())
    exact = rows.groupBy("state", "year").agg(F.count_distinct("plan").alias("p"),
                                             F.count_distinct(F.struct("countyfips", "zipcode", "plan")).alias("o"))
    for r in exact.collect():
        a = approx[(r.state, r.year)]
        assert abs(a[0] - r.p) <= 0.05 * r.p and abs(a[1] - r.o) <= 0.05 * r.o


def test_approximate_quantiles_rank_condition(spark):
    from planscope.operators.versions import good_plan_rows, without_copies
    from planscope.functions import json as J
    d = sf_dir("sf0.1")
    q = premiums.approx_premium_quantiles(spark, d).collect()
    rows = good_plan_rows(plan_responses(spark, d), lambda p: F.struct(
        J.num(p, "premium").alias("premium"), J.text(p, "metal_level").alias("metal_level")))
    vals = {}
    for r in without_copies(rows.select("response_id", "position", "state", "year", "plan.*")).where("premium is not null").collect():
        vals.setdefault((r.state, r.year, r.metal_level), []).append(r.premium)
    for r in q:
        v = vals[(r.state, r.year, r.metal_level)]
        n = len(v)
        assert r.n == n
        for p, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(y < x for y in v) <= (p + 0.01) * n and sum(y <= x for y in v) >= (p - 0.01) * n


def test_running_a_job_twice_leaves_its_stores_unchanged(spark, scratch_dir):
    from planscope.plans import incremental
    from planscope.sources import requests
    jobs = {"responses": (collection.land_responses, ["landed", "quarantine"]),
            "places": (requests.validate_search_places, ["places", "quarantine"])}
    for name, (job, folders) in jobs.items():
        counts = []
        for _ in range(2):
            n = job(spark, sf_dir("odd"), f"{scratch_dir}/{name}").count()
            counts.append([spark.read.parquet(f"{scratch_dir}/{name}/{f}").count() for f in folders])
        assert counts[0] == counts[1] and sum(counts[0]) == n
    merges = {"offers": incremental.upsert_plan_offers, "history": premiums.plan_offer_history,
              "benefits": incremental.incremental_flatten_benefits}
    for name, job in merges.items():
        first = rows_of(job(spark, sf_dir("odd"), f"{scratch_dir}/{name}"))
        assert rows_of(job(spark, sf_dir("odd"), f"{scratch_dir}/{name}")) == first
