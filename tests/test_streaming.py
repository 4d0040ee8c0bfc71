"""Streaming jobs over the landed responses split into several files (batches)."""
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, sf_dir
from planscope.sources.tables import plan_responses
from planscope.streaming import jobs
from planscope.streaming import responses as S


def _split(spark, data_dir, out, parts):
    """Write the responses as ``parts`` files in landing order; return the stream schema."""
    r = plan_responses(spark, data_dir)
    cuts = list(r.select(F.percentile_approx("landed_at", [i / parts for i in range(1, parts)]).alias("q"))
                .collect()[0]["q"]) if parts > 1 else []
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = r
        if bounds[i] is not None:
            part = part.where(F.col("landed_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("landed_at") <= bounds[i + 1])
        part.orderBy("landed_at").coalesce(1).write.mode("overwrite").parquet(f"{out}/part={i:03d}")
    return r.schema


def _paths(out, parts):
    return [f"{out}/part={i:03d}" for i in range(parts)]


JOBS = {
    "land": (lambda root, spark: S.LandResponses(root), jobs.STREAM_LAND_RESPONSES_SQL, lambda j, s: j.table(s)),
    "progress": (lambda root, spark: S.CollectionProgress(root), jobs.STREAM_COLLECTION_PROGRESS_SQL, lambda j, s: j.table(s)),
    "windows": (lambda root, spark: S.FailureWindows(root), jobs.STREAM_FAILURE_WINDOWS_SQL, lambda j, s: j.table(s)),
    "offers": (lambda root, spark: S.UpsertOffers(spark, root), jobs.STREAM_UPSERT_PLAN_OFFERS_SQL, lambda j, s: j.table()),
    "benefits": (lambda root, spark: S.FlattenBenefits(root), jobs.STREAM_FLATTEN_BENEFITS_SQL, lambda j, s: j.table(s)),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batches_and_restart_give_the_final_result(spark, scratch_dir, name):
    d = sf_dir("sf0.01")
    schema = _split(spark, d, f"{scratch_dir}/in", 4)
    make, sql, table = JOBS[name]
    job = make(f"{scratch_dir}/out", spark)
    # First run sees two files, one per batch; the restart picks up the rest.
    import shutil
    import os
    os.makedirs(f"{scratch_dir}/feed")
    for i, p in enumerate(_paths(f"{scratch_dir}/in", 4)):
        shutil.copytree(p, f"{scratch_dir}/feed/part={i:03d}")
        if i in (1, 3):
            job.run(S.response_stream(spark, f"{scratch_dir}/feed/*", schema, files_per_batch=1))
    assert_same(table(job, spark), duck(d), sql)


@pytest.mark.parametrize("job", [jobs.stream_land_responses, jobs.stream_collection_progress, jobs.stream_failure_windows,
                                 jobs.stream_upsert_plan_offers, jobs.stream_flatten_benefits])
def test_registered_stream_jobs_match_sql(spark, job):
    d = sf_dir("odd")
    sql = {jobs.stream_land_responses: jobs.STREAM_LAND_RESPONSES_SQL,
           jobs.stream_collection_progress: jobs.STREAM_COLLECTION_PROGRESS_SQL,
           jobs.stream_failure_windows: jobs.STREAM_FAILURE_WINDOWS_SQL,
           jobs.stream_upsert_plan_offers: jobs.STREAM_UPSERT_PLAN_OFFERS_SQL,
           jobs.stream_flatten_benefits: jobs.STREAM_FLATTEN_BENEFITS_SQL}[job]
    assert_same(job(spark, d), duck(d), sql)


def test_landing_holds_no_batch_in_memory(spark, scratch_dir, monkeypatch):
    """A batch of all responses is kept on disk between the two sinks."""
    spark.catalog.clearCache()  # tables that other tests left in memory
    held, write = [], S.write_batch

    def watched(df, path, batch_id):
        write(df, path, batch_id)
        held.extend((r.memSize(), r.diskSize()) for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    monkeypatch.setattr(S, "write_batch", watched)
    r = plan_responses(spark, sf_dir("odd"))
    S.LandResponses(scratch_dir).run(S.response_stream(spark, f"{sf_dir('odd')}/plan_responses*.parquet", r.schema))
    assert held and max(memory for memory, _ in held) == 0 < max(disk for _, disk in held)
