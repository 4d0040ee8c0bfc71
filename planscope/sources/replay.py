"""Collect plan pages again from landed responses instead of the live service.

A request for a place, an offset and a page size is answered by the newest good
response that any run has landed for it; without one it fails. This repeats a
collection without calling the service, and fills the gaps of stopped runs with
pages that other runs hold.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, PAGE, PLACE, good_responses, null_safe_join, one_per_response, plans_of
from planscope.plans.pipeline import run_collection
from planscope.session import shared_folder
from planscope.sources.fetch import LANDED_SCHEMA, land
from planscope.sources.paging import walk_pages
from planscope.sources.requests import PAGE_SIZE, place_checks
from planscope.sources.tables import collection_runs, plan_responses, search_places

REQUEST = [*PLACE, "page_offset", "page_limit"]
NO_ANSWER = 404  # status landed for a request that nothing answers


def recorded_pages(responses: DataFrame) -> DataFrame:
    """The answer to each possible request, without its plans: source_id (the response), n_plans and total."""
    answer = F.struct(F.col("response_id").alias("source_id"), F.coalesce(F.array_size(plans_of()), F.lit(0)).alias("n_plans"),
                      F.coalesce(J.as_long(J.get(F.col("doc"), "total")), F.lit(0)).alias("total"))
    pages = good_responses(responses).select(*REQUEST, "fetched_at", "response_id", answer.alias("answer"))
    newest = F.max_by("answer", F.struct("fetched_at", "response_id"))
    return pages.groupBy(*REQUEST).agg(newest.alias("answer")).select(*REQUEST, "answer.*")


def answered(requests: DataFrame, recorded: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed rows for ``requests`` (page key, page_limit, attempt), each with a response_id of its own."""
    return landed_answers(null_safe_join(requests, recorded.select(*REQUEST, "source_id"), REQUEST, "left"), responses)


def landed_answers(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed rows for requests whose answer is the response ``source_id``; a null one is a failure.

    Bodies are many times larger than the compressed files that Spark judges them by, so they are never broadcast.
    """
    bodies = one_per_response(responses.select("response_id", "body")).withColumnRenamed("response_id", "source_id").hint("merge")
    now = F.current_timestamp()
    own_id = F.shiftrightunsigned(F.xxhash64(*PAGE, "attempt"), 1)
    status = F.when(F.col("source_id").isNull(), NO_ANSWER).otherwise(200)
    return sources.join(bodies, "source_id", "left").select(
        own_id.alias("response_id"), *PAGE, "page_limit", "attempt", status.alias("status"), "body",
        now.alias("fetched_at"), now.alias("landed_at"))


def fetch_plan_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page through each place of each run again, land every page, and return the requests made.

    A request is answered by the run's own good response for that place and offset, and fails without one. Responses
    are landed in ``out_dir``/responses; the result is read from there.
    """
    folder = f"{out_dir or shared_folder(spark, 'fetched-pages')}/responses"
    responses = plan_responses(spark, data_dir)
    facts = P.response_facts(responses).withColumn("source_id", F.col("response_id"))
    pages = P.page_states(facts, ["n_plans", "total", "source_id"])
    limits = responses.groupBy(*COLLECTION).agg(F.max("page_limit").alias("page_limit"))
    requests = null_safe_join(walk_pages(pages).select(*PAGE), limits, COLLECTION).withColumn("attempt", F.lit(1))
    landed = landed_answers(null_safe_join(requests, pages.where("has_good").select(*PAGE, "source_id"), PAGE, "left"), responses)
    landed.write.mode("overwrite").partitionBy("year", "state").parquet(folder)
    return walk_pages(P.page_states(P.response_facts(spark.read.schema(LANDED_SCHEMA).parquet(folder))))


def replay_places(places: DataFrame, responses: DataFrame, run_id: int) -> DataFrame:
    """Landed responses of a new run that pages through every place, one request after the other."""
    recorded = recorded_pages(responses).where(F.col("page_limit") == PAGE_SIZE)
    pages = null_safe_join(places.select(*PLACE), recorded, PLACE, "left").select(
        F.lit(run_id).cast("long").alias("run_id"), *PLACE, "page_offset", "n_plans", "total",
        F.col("source_id").isNotNull().alias("has_good"))
    requests = walk_pages(pages).select(*PAGE, F.lit(PAGE_SIZE).alias("page_limit"), F.lit(1).alias("attempt"))
    return answered(requests, recorded, responses)


def collect_recorded_places(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: int = 0) -> DataFrame:
    """Whole run over the valid places to search, answered from landed responses.

    Lands every response under ``out_dir``/responses, writes the benefit, deductible and plan tables and the failed
    pages as CSV folders, and returns for each place how many pages, plans, benefit and deductible rows it gave.
    """
    out = out_dir or shared_folder(spark, "collected-places")
    places = place_checks(search_places(spark, data_dir)).where("valid")
    replay_places(places, plan_responses(spark, data_dir), run_id).write.mode("overwrite").parquet(f"{out}/responses")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/responses")
    tables = run_collection(spark, landed, out, on_error="keep")
    result = P.collection_states(P.page_states(P.response_facts(landed)))
    for name in ("benefits", "deductibles"):
        counts = tables[name].groupBy(*PLACE).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        result = null_safe_join(result, counts, PLACE, "left")
    return result.select(*PLACE, "n_pages", "n_plans", "last_total", F.coalesce("n_benefits", F.lit(0)).alias("n_benefits"),
                         F.coalesce("n_deductibles", F.lit(0)).alias("n_deductibles"), "complete")


def missing_requests(responses: DataFrame, runs: DataFrame, recorded: DataFrame) -> DataFrame:
    """Requests that complete the places which stopped runs left unfinished.

    Pages that a run already holds are followed without a request. One row per request: page key, page_limit,
    attempt (numbered on from the run's last try), n_plans and ok.
    """
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id", F.col("page_size").alias("page_limit"))
    own = P.page_states(P.response_facts(responses.join(stopped.select("run_id"), "run_id", "left_semi")))
    offered = null_safe_join(own.select(*COLLECTION).distinct().join(stopped, "run_id"), recorded, [*PLACE, "page_limit"])
    known = own.select(*PAGE, "has_good", "n_plans", "total", F.lit(True).alias("own")).unionByName(
        offered.select(*PAGE, F.lit(True).alias("has_good"), "n_plans", "total", F.lit(False).alias("own")))
    # At each offset the run's own good page comes first, then what the service offers.
    page = F.max_by(F.struct("has_good", "n_plans", "total"), F.struct("has_good", "own"))
    walked = walk_pages(known.groupBy(*PAGE).agg(page.alias("page")).select(*PAGE, "page.*"))
    tried = null_safe_join(walked, own.select(*PAGE, F.col("has_good").alias("held"), "last_attempt"), PAGE, "left")
    return tried.where(~F.coalesce("held", F.lit(False))).join(stopped, "run_id").select(
        *PAGE, "page_limit", (F.coalesce("last_attempt", F.lit(0)) + 1).alias("attempt"), "n_plans", "ok")


def resume_from_recorded(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete stopped runs from landed responses and mark those with no place left as finished.

    New responses are added to ``out_dir``/responses and the updated runs replace ``out_dir``/runs. Responses landed
    there by an earlier call count as held. Returns one row per request, and one for each stopped run that needed none.
    """
    out = out_dir or shared_folder(spark, "resumed-runs")
    runs, responses = collection_runs(spark, data_dir), plan_responses(spark, data_dir)
    # An empty batch creates the folder, so that a first call reads it like any later one.
    land(spark.createDataFrame([], LANDED_SCHEMA), f"{out}/responses")
    before = spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/responses").select(*responses.columns)
    recorded = recorded_pages(responses)
    requests = missing_requests(responses.unionByName(before), runs, recorded).checkpoint()
    land(answered(requests, recorded, responses), f"{out}/responses")

    unfinished = requests.where(~F.col("ok")).select("run_id", F.lit(True).alias("unfinished")).distinct()
    marked = runs.join(unfinished, "run_id", "left")
    now_done = F.col("finished_at").isNull() & F.col("unfinished").isNull()
    marked.withColumn("finished_at", F.when(now_done, F.current_timestamp().cast(runs.schema["finished_at"].dataType)).otherwise(
        F.col("finished_at"))).select(*runs.columns).write.mode("overwrite").parquet(f"{out}/runs")
    return marked.where(F.col("finished_at").isNull()).select("run_id", F.col("unfinished").isNull().alias("run_finished")).join(
        requests, "run_id", "left").select(*PAGE, "n_plans", "ok", "run_finished")
