"""Paging through the plan search: follow offsets by plans received.

A collection starts at offset 0; after a good page the next offset is the
offset plus the plans on that page. It stops when the next offset reaches the
page's reported total (absent: 0), when a page has no plans, or when a
request fails. :func:`walk_pages` follows that rule over a table of known
pages: a collection's pages come together in one shuffle, without their plans,
and are followed in offset order.
"""
from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, null_safe_join
from planscope.sources.fetch import Transport, fetch_pages, land
from planscope.sources.tables import collection_runs, plan_responses

_REQUESTS = "array<struct<page_offset:bigint,n_plans:int,total:bigint>>"


def _follow(state: Column, page: Column) -> Column:
    """The state after ``page``: the offset to request next (NULL: done) and the requests made."""
    after = page["page_offset"] + page["n_plans"]
    following = F.when((page["n_plans"] > 0) & (after < page["total"]), after)
    taken = F.struct(following.alias("next"), F.concat(state["made"], F.array(page)).alias("made"))
    return F.when(page["page_offset"] == state["next"], taken).otherwise(state)


def _with_failure(state: Column) -> Column:
    """The requests made; an offset that no good page answers is a failed one."""
    failed = F.array(F.struct(state["next"].alias("page_offset"), F.lit(0).alias("n_plans"), F.lit(None).cast("long").alias("total")))
    return F.when(state["next"].isNull(), state["made"]).otherwise(F.concat(state["made"], failed))


def walk_pages(pages: DataFrame) -> DataFrame:
    """Requests made for each collection, following the paging rule over its page states.

    ``pages`` comes from :func:`planscope.operators.paging.page_states`. Returns one
    row per request: collection key, page_number, page_offset, n_plans (0 on
    failure), total (NULL on failure), ok.
    """
    good = F.when(F.col("has_good"), F.struct("page_offset", F.col("n_plans").cast("int").alias("n_plans"),
                                              F.coalesce("total", F.lit(0)).cast("long").alias("total")))
    start = F.struct(F.lit(0).cast("long").alias("next"), F.array().cast(_REQUESTS).alias("made"))
    made = pages.groupBy(*COLLECTION).agg(F.array_sort(F.collect_list(good)).alias("pages")).select(
        *COLLECTION, F.posexplode(F.aggregate("pages", start, _follow, _with_failure)).alias("place", "r"))
    return made.select(*COLLECTION, (F.col("place") + 1).alias("page_number"), "r.page_offset", "r.n_plans", "r.total",
                       F.col("r.total").isNotNull().alias("ok"))


def resume_points(walked: DataFrame) -> DataFrame:
    """Per collection not done: the offset where paging resumes and good pages followed.

    A collection is done when its last request succeeded (it stopped on the
    total or an empty page); otherwise it resumes at its failed offset.
    """
    last = walked.groupBy(*COLLECTION).agg(
        F.max_by(F.struct("page_offset", "ok"), F.col("page_number")).alias("last"),
        F.count_if("ok").cast("int").alias("pages_done"))
    return last.where(~F.col("last.ok")).select(*COLLECTION, F.col("last.page_offset").alias("next_offset"), "pages_done")


def _stopped_pages(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Page states of the runs that have not finished."""
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id")
    return P.page_states(P.response_facts(responses.join(stopped, "run_id", "left_semi")))


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place a stopped run began but did not finish, the offset where paging resumes."""
    return resume_points(walk_pages(_stopped_pages(plan_responses(spark, data_dir), collection_runs(spark, data_dir))))


def _sql():
    from planscope.plans import sql_fragments as Q

    keys = " AND ".join(f"w.{k} IS NOT DISTINCT FROM r.{k}" for k in Q.COLLECTION_COLS) + " AND w.page_offset = r.page_offset"
    wcols = ", ".join(f"w.{k}" for k in Q.COLLECTION_COLS)
    walk = f"""{Q.RESPONSES_CTE},
r0 AS (SELECT {Q.PAGEK}, {Q.N_PLANS} AS n_plans, coalesce({Q.whole('body', 'total')}, 0) AS total FROM pages),
starts AS (SELECT DISTINCT {Q.COLL} FROM plan_responses {{where}}),
walk AS (
  WITH RECURSIVE w({Q.COLL}, page_number, page_offset) AS (
    SELECT {Q.COLL}, 1, CAST(0 AS BIGINT) FROM starts
    UNION ALL
    SELECT {wcols}, w.page_number + 1, w.page_offset + r.n_plans
    FROM w JOIN r0 r ON {keys} WHERE r.n_plans > 0 AND w.page_offset + r.n_plans < r.total)
  SELECT {wcols}, CAST(w.page_number AS INTEGER) AS page_number, w.page_offset,
         CAST(coalesce(r.n_plans, 0) AS INTEGER) AS n_plans, r.total, r.n_plans IS NOT NULL AS ok
  FROM w LEFT JOIN r0 r ON {keys})"""
    fetch = f"WITH {walk.format(where='')} SELECT * FROM walk"
    stopped = "WHERE run_id IN (SELECT run_id FROM collection_runs WHERE finished_at IS NULL)"
    resume = f"""WITH {walk.format(where=stopped)},
last AS (SELECT {Q.COLL}, arg_max(page_offset, page_number) AS next_offset, arg_max(ok, page_number) AS last_ok,
                CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS pages_done FROM walk GROUP BY ALL)
SELECT {Q.COLL}, next_offset, pages_done FROM last WHERE NOT last_ok"""
    return fetch, resume


FETCH_PLAN_PAGES_SQL, RESUME_STOPPED_RUNS_SQL = _sql()


def resume_requests(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Places to fetch again for stopped runs, with the run's page size and the resume offset.

    ``landed_pages`` lists, as JSON, the pages the run already holds or tried.
    """
    pages = _stopped_pages(responses, runs)
    landed = pages.groupBy(*COLLECTION).agg(F.to_json(F.collect_list(F.struct(
        "page_offset", "has_good", "last_attempt", F.coalesce("n_plans", F.lit(0)).alias("n_plans"),
        F.coalesce("total", F.lit(0)).alias("total")))).alias("landed_pages"))
    points = null_safe_join(resume_points(walk_pages(pages)), landed, COLLECTION)
    return points.join(runs.select("run_id", "page_size"), "run_id").withColumnRenamed("next_offset", "start_offset")


def resume_runs(spark: SparkSession, responses: DataFrame, runs: DataFrame, transport: Transport, landing_path: str,
                runs_path: str, partitions: int | None = None) -> DataFrame:
    """Fetch the unfinished places of stopped runs from where they stopped, land the pages, and
    write the runs table with ``finished_at`` set for runs that have no place left.

    Pages already landed are not requested again: each place restarts at its
    first offset without a good response, and attempts there are numbered on
    from the last. Returns the updated runs table.
    """
    land(fetch_pages(resume_requests(responses, runs), transport, partitions=partitions), landing_path)
    landed = spark.read.parquet(landing_path).select(*responses.columns)
    left = resume_requests(responses.unionByName(landed), runs).select("run_id").distinct()
    now = datetime.now(timezone.utc)
    done = runs.join(left.withColumn("__left", F.lit(True)), "run_id", "left")
    updated = done.withColumn("finished_at", F.when(F.col("finished_at").isNull() & F.col("__left").isNull(),
                                                    F.lit(now)).otherwise(F.col("finished_at"))).drop("__left")
    updated.write.mode("overwrite").parquet(runs_path)
    return spark.read.parquet(runs_path)
