import random

from helpers import rows_of, sf_dir
from planscope.plans import incremental as I
from planscope.plans.tables import benefits_table
from planscope.sources.tables import plan_responses
from pyspark.sql import functions as F


def test_increments_add_up_to_a_full_run(spark, scratch_dir):
    resp = plan_responses(spark, sf_dir("sf0.01"))
    cuts = sorted(r[0] for r in resp.select("landed_at").distinct().collect())
    job = I.IncrementalBenefits(spark, f"{scratch_dir}/benefits", f"{scratch_dir}/state")
    for cut in (cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3], None):
        part = resp if cut is None else resp.where(F.col("landed_at") <= F.lit(cut))
        job.run(part)
    assert rows_of(job.table()) == rows_of(benefits_table(resp))


def test_rerun_after_stop_repeats_no_rows(spark, scratch_dir):
    resp = plan_responses(spark, sf_dir("odd"))
    job = I.IncrementalBenefits(spark, f"{scratch_dir}/b", f"{scratch_dir}/s")
    start = job.checkpoint()
    rows = I.benefits_since(resp, start).withColumn("increment_from", F.lit("start"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("increment_from").parquet(
        f"{scratch_dir}/b")
    job.run(resp)
    job.run(resp)
    assert rows_of(job.table()) == rows_of(benefits_table(resp))


def test_merging_runs_in_any_order_gives_the_same_offers(spark, scratch_dir):
    resp = plan_responses(spark, sf_dir("sf0.01"))
    full = I.upsert_plan_offers(spark, sf_dir("sf0.01"))
    runs = [r.run_id for r in resp.select("run_id").distinct().collect()]
    random.Random(3).shuffle(runs)
    store = I.OfferStore(spark, f"{scratch_dir}/offers")
    for run in runs:
        store.merge(I.offer_versions(resp.where(F.col("run_id") == run)))
    got = store.current().select(*I.OFFER_KEY, *I.OFFER_COLUMNS)
    assert rows_of(got) == rows_of(full)


def test_upsert_matches_sql(spark):
    from helpers import assert_same, duck
    for sf in ("sf0.01", "odd"):
        d = sf_dir(sf)
        assert_same(I.upsert_plan_offers(spark, d), duck(d), I.UPSERT_PLAN_OFFERS_SQL)
