"""Jobs that audit landing and paging: outcomes, failures, totals, completeness."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import paging as P
from planscope.operators.responses import (
    COLLECTION, ERROR_BODY, OK, PAGE, PLACE, null_safe_join, one_per_response, with_outcome,
)
from planscope.plans import sql_fragments as Q
from planscope.plans.tables import page_plans
from planscope.operators.responses import explode_plans
from planscope.session import shared_folder
from planscope.sources.tables import collection_runs, plan_responses, search_places

REASONS = {"http_error": "http_status", "invalid_json": "invalid_json", "error_body": "error_key"}


def land_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct response with its outcome and number of landed copies.

    Good responses are added to ``out_dir``/landed and all others to ``out_dir``/quarantine, each once.
    """
    out, responses = out_dir or shared_folder(spark, "responses"), plan_responses(spark, data_dir)
    land_to_stores(responses, f"{out}/landed", f"{out}/quarantine")
    facts = P.response_facts(responses)
    cols = ["run_id", "countyfips", "state", "zipcode", "year", "page_offset", "attempt", "status",
            "outcome", "fetched_at", "landed_at"]
    return (
        facts.groupBy("response_id")
        .agg(*[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).cast("int").alias("n_copies"))
        .select("response_id", *cols[:9], "n_copies", "fetched_at", "landed_at")
    )


def land_to_stores(responses: DataFrame, landing_dir: str, quarantine_dir: str) -> None:
    """Write ok responses (with bodies) to the landing store and the rest, with outcome, to quarantine.

    Only response ids not yet in either store are appended, so re-running on
    the same input changes neither store.
    """
    spark = responses.sparkSession
    r = with_outcome(responses).drop("doc")
    for path, chosen in ((landing_dir, F.col("outcome") == OK), (quarantine_dir, F.col("outcome") != OK)):
        rows = one_per_response(r.where(chosen))
        try:
            seen = spark.read.parquet(path).select("response_id")
            rows = rows.join(seen, "response_id", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        rows.write.mode("append").partitionBy("year").parquet(path)


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported total and plan count of each distinct status-200 JSON-object body."""
    r = with_outcome(plan_responses(spark, data_dir)).where(F.col("outcome").isin(OK, ERROR_BODY))
    doc = F.col("doc")
    total = J.get(doc, "total")
    return one_per_response(r.select(
        "response_id",
        J.has_key(doc, "error").alias("has_error"),
        total.isNotNull().alias("has_total"),
        F.coalesce(J.as_long(total), F.lit(0)).alias("total"),
        F.coalesce(F.array_size(J.items(doc, "plans")), F.lit(0)).alias("n_plans"),
    ))


def split_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed response with its reason and whether a later attempt of its page succeeded."""
    facts = P.distinct_within_pages(P.response_facts(plan_responses(spark, data_dir)))
    best = F.max(F.when(F.col("good"), F.col("attempt"))).over(Window.partitionBy(*PAGE))
    reason = F.create_map(*[F.lit(x) for kv in REASONS.items() for x in kv])[F.col("outcome")]
    return (
        facts.withColumn("best_good", best).where(~F.col("good"))
        .select("response_id", *COLLECTION, "page_offset", "attempt", "status", reason.alias("reason"),
                F.coalesce(F.col("best_good") > F.col("attempt"), F.lit(False)).alias("retried_ok"))
    )


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen page: its number in the collection, plans, running count and total.

    Numbers and running counts are computed per block of offsets and carried
    between blocks, so even a huge collection is spread over many tasks.
    """
    from planscope.operators.ordered import rank_and_running_sum
    pages = P.page_states(P.response_facts(plan_responses(spark, data_dir))).where("has_good")
    ranked = rank_and_running_sum(pages, COLLECTION, "page_offset", "n_plans", "page_number", "running_plans")
    return ranked.select(
        *COLLECTION, "page_offset", "page_number", F.col("n_plans").cast("int").alias("n_plans"),
        F.col("running_plans").cast("long").alias("running_plans"), F.col("total").cast("long").alias("total"))


def _collection_summary(responses: DataFrame) -> DataFrame:
    facts = P.response_facts(responses, with_ids=True)
    pages = P.page_states(facts, ["n_plans", "total", "ids"])
    states = P.collection_states(pages)
    distinct_ids = (
        pages.where("has_good").select(*COLLECTION, F.explode("ids").alias("plan_id"))
        .groupBy(*COLLECTION).agg(F.count_distinct("plan_id").alias("n_distinct_plans"))
    )
    out = null_safe_join(states, distinct_ids, COLLECTION, "left")
    return out.select(
        *COLLECTION, "n_pages", "n_plans",
        F.coalesce("n_distinct_plans", F.lit(0)).cast("long").alias("n_distinct_plans"),
        "last_total", "failed_offsets", "complete",
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: plans collected against the last reported total, and completeness."""
    return _collection_summary(plan_responses(spark, data_dir))


def collection_plan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections that received fewer distinct plans than the service reported."""
    s = _collection_summary(plan_responses(spark, data_dir)).where(F.col("n_pages") > 0)
    return s.where(F.col("n_distinct_plans") < F.col("last_total")).select(
        *COLLECTION, "last_total", F.col("n_distinct_plans").alias("n_distinct"),
        (F.col("last_total") - F.col("n_distinct_plans")).alias("n_missing"))


def total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections whose chosen pages report more than one distinct total."""
    pages = P.page_states(P.response_facts(plan_responses(spark, data_dir))).where("has_good")
    return (
        pages.where(F.col("total").isNotNull()).groupBy(*COLLECTION)
        .agg(F.min("total").alias("min_total"), F.max("total").alias("max_total"),
             F.count(F.lit(1)).cast("int").alias("n_pages"))
        .where(F.col("min_total") != F.col("max_total"))
    )


def _page_plan_rows(spark: SparkSession, data_dir: str, payload) -> DataFrame:
    pages = page_plans(plan_responses(spark, data_dir), payload)
    return explode_plans(pages.select(*PAGE, "plans"))


def duplicate_plans_in_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans returned on more than one plan row of one collection, with their positions."""
    rows = _page_plan_rows(spark, data_dir, lambda p: J.text(p, "id"))
    return (
        rows.where(F.col("plan").isNotNull()).groupBy(*COLLECTION, F.col("plan").alias("plan_id"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_times"), F.sort_array(F.collect_list("position")).alias("positions"))
        .where(F.col("n_times") > 1)
    )


def sort_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows whose premium is below the previous numeric premium of their collection.

    The previous premium is found per block of positions and carried between
    blocks, so a huge collection does not land in one task.
    """
    from planscope.operators.ordered import previous_value
    rows = _page_plan_rows(spark, data_dir, lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium")))
    rows = rows.select(*COLLECTION, "position", "plan.plan_id", "plan.premium").where(F.col("premium").isNotNull())
    with_prev = previous_value(rows, COLLECTION, "position", "premium", "previous_premium")
    return with_prev.where(F.col("premium") < F.col("previous_premium")).select(
        *COLLECTION, "position", "plan_id", "premium", "previous_premium")


def late_landings(spark: SparkSession, data_dir: str, max_delay_s: float = 3600.0) -> DataFrame:
    """Distinct responses that landed more than ``max_delay_s`` seconds after their fetch."""
    r = plan_responses(spark, data_dir).select("response_id", "run_id", "year", "status", "fetched_at", "landed_at")
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = r.withColumn("delay_s", delay / F.lit(1e6)).where(F.col("delay_s") > max_delay_s)
    return one_per_response(late)


def collection_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: first and last fetch, seconds between, responses and good responses."""
    facts = P.distinct_within_pages(P.response_facts(plan_responses(spark, data_dir)))
    return (
        facts.groupBy(*COLLECTION)
        .agg(F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
             F.count(F.lit(1)).cast("int").alias("n_responses"), F.count_if("good").cast("int").alias("n_good"))
        .withColumn("seconds", (F.unix_micros("last_fetch") - F.unix_micros("first_fetch")) / F.lit(1e6))
        .select(*COLLECTION, "first_fetch", "last_fetch", "seconds", "n_responses", "n_good")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tries per plan year and status, and how many of their pages a later attempt recovered."""
    facts = P.distinct_within_pages(P.response_facts(plan_responses(spark, data_dir)))
    best = F.max(F.when(F.col("good"), F.col("attempt"))).over(Window.partitionBy(*PAGE))
    failed = facts.withColumn("best_good", best).where(F.col("status") != 200)
    per_page = failed.groupBy("year", "status", *PAGE).agg(
        F.count(F.lit(1)).alias("n_tries"), F.min("attempt").alias("first_attempt"), F.first("best_good").alias("best_good"))
    return per_page.groupBy("year", "status").agg(
        F.sum("n_tries").cast("long").alias("n_tries"),
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("best_good") > F.col("first_attempt")).alias("n_recovered"),
        F.count_if(F.col("best_good").isNull()).alias("n_abandoned"),
    )


def collection_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection run: places, pages, failures, completeness, plans and duration."""
    responses = plan_responses(spark, data_dir)
    summary = _collection_summary(responses)
    per_run = summary.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_places"),
        F.count_if("complete").cast("int").alias("n_complete"),
        F.sum("n_plans").cast("long").alias("n_plans"))
    facts = P.distinct_within_pages(P.response_facts(responses))
    resp = facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_if(~F.col("good")).alias("n_failed"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    runs = collection_runs(spark, data_dir).select(
        "run_id", "year", F.col("finished_at").isNull().alias("stopped"),
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)).alias("duration_s"))
    out = runs.join(per_run, "run_id", "left").join(resp, "run_id", "left")
    return out.select(
        "run_id", "year", "stopped",
        F.coalesce("n_places", F.lit(0)).alias("n_places"), F.coalesce("n_complete", F.lit(0)).alias("n_complete"),
        F.coalesce("n_responses", F.lit(0)).alias("n_responses"), F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        F.coalesce("n_plans", F.lit(0)).alias("n_plans"), "first_fetch", "last_fetch", "duration_s",
    )


def places_never_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places to search that no run collected completely, with runs tried and the last status."""
    places = search_places(spark, data_dir).select(*PLACE).distinct()
    responses = plan_responses(spark, data_dir)
    complete = _collection_summary(responses).where("complete").select(*PLACE).distinct()
    open_places = null_safe_join(places, complete, PLACE, "left_anti")
    r = responses.select(*PLACE, "run_id", "response_id", "fetched_at", "status")
    tried = r.groupBy(*PLACE).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"))
    out = null_safe_join(open_places, tried, PLACE, "left")
    return out.select(*PLACE, F.coalesce("n_runs", F.lit(0)).cast("int").alias("n_runs"), "last_status")


LAND_RESPONSES_SQL = f"""
WITH {Q.RESPONSES_CTE}, copies AS (SELECT response_id, count(*) AS n FROM plan_responses GROUP BY 1)
SELECT c.response_id, run_id, countyfips, state, zipcode, year, page_offset, attempt, status, outcome,
       CAST(n AS INTEGER) AS n_copies, fetched_at, landed_at
FROM classified c JOIN copies USING (response_id)
"""

DECODE_PAGES_SQL = f"""
WITH {Q.RESPONSES_CTE}
SELECT response_id, {Q.has('body', 'error')} AS has_error, {Q.has('body', 'total')} AS has_total,
       coalesce({Q.whole('body', 'total')}, 0) AS total, CAST({Q.N_PLANS} AS INTEGER) AS n_plans
FROM classified WHERE outcome IN ('ok', 'error_body')
"""

SPLIT_FAILED_PAGES_SQL = f"""
WITH {Q.RESPONSES_CTE}
SELECT c.response_id, {', '.join('c.' + x for x in Q.COLLECTION_COLS)}, c.page_offset, c.attempt, c.status,
       CASE c.outcome WHEN 'http_error' THEN 'http_status' WHEN 'invalid_json' THEN 'invalid_json'
                      ELSE 'error_key' END AS reason,
       EXISTS (SELECT 1 FROM good g WHERE {Q.on('g', 'c', Q.PAGE_COLS)} AND g.attempt > c.attempt) AS retried_ok
FROM classified c WHERE c.outcome <> 'ok'
"""

PAGE_PROGRESS_SQL = f"""
WITH {Q.RESPONSES_CTE}
SELECT {Q.PAGEK},
       CAST(row_number() OVER w AS INTEGER) AS page_number, CAST({Q.N_PLANS} AS INTEGER) AS n_plans,
       CAST(sum({Q.N_PLANS}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_plans,
       {Q.whole('body', 'total')} AS total
FROM pages WINDOW w AS (PARTITION BY {Q.COLL} ORDER BY page_offset)
"""

COLLECTION_SUMMARY_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE}
SELECT * FROM summary
"""

COLLECTION_PLAN_GAPS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE}
SELECT {Q.COLL}, last_total, n_distinct_plans AS n_distinct, last_total - n_distinct_plans AS n_missing
FROM summary WHERE n_pages > 0 AND n_distinct_plans < last_total
"""

TOTAL_DRIFT_SQL = f"""
WITH {Q.RESPONSES_CTE}, t AS (SELECT {Q.COLL}, {Q.whole('body', 'total')} AS total FROM pages)
SELECT {Q.COLL}, min(total) AS min_total, max(total) AS max_total, CAST(count(*) AS INTEGER) AS n_pages
FROM t WHERE total IS NOT NULL GROUP BY ALL HAVING min(total) <> max(total)
"""

DUPLICATE_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, ids AS (SELECT {Q.COLL}, position, {Q.text('plan', 'id')} AS plan_id FROM page_plans)
SELECT {Q.COLL}, plan_id, CAST(count(*) AS INTEGER) AS n_times, list_sort(list(position)) AS positions
FROM ids WHERE plan_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

SORT_ORDER_VIOLATIONS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
p AS (SELECT {Q.COLL}, position, {Q.text('plan', 'id')} AS plan_id, {Q.num('plan', 'premium')} AS premium FROM page_plans),
l AS (SELECT *, lag(premium) OVER (PARTITION BY {Q.COLL} ORDER BY position) AS previous_premium FROM p WHERE premium IS NOT NULL)
SELECT * FROM l WHERE premium < previous_premium
"""

LATE_LANDINGS_SQL = """
WITH r AS (SELECT * FROM plan_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
SELECT response_id, run_id, year, status, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay_s
FROM r WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 > 3600
"""

COLLECTION_DURATION_SQL = f"""
WITH {Q.RESPONSES_CTE}
SELECT {Q.COLL}, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS seconds,
       CAST(count(*) AS INTEGER) AS n_responses, CAST(count(*) FILTER (WHERE outcome = 'ok') AS INTEGER) AS n_good
FROM classified GROUP BY ALL
"""

RETRY_OUTCOMES_SQL = f"""
WITH {Q.RESPONSES_CTE},
f AS (SELECT year, status, {Q.PAGEK}, count(*) AS n, min(attempt) AS first_attempt
      FROM classified WHERE status <> 200 GROUP BY ALL),
b AS (SELECT {Q.PAGEK}, max(attempt) AS best FROM good GROUP BY ALL)
SELECT f.year, f.status, CAST(sum(n) AS BIGINT) AS n_tries, count(*) AS n_pages,
       count(*) FILTER (WHERE b.best > f.first_attempt) AS n_recovered,
       count(*) FILTER (WHERE b.best IS NULL) AS n_abandoned
FROM f LEFT JOIN b ON {Q.on('b', 'f', Q.PAGE_COLS)} GROUP BY f.year, f.status
"""

COLLECTION_RUN_REPORT_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE},
s AS (SELECT run_id, count(*) AS n_places, count(*) FILTER (WHERE complete) AS n_complete, sum(n_plans) AS n_plans
      FROM summary GROUP BY 1),
r AS (SELECT run_id, count(*) AS n_responses, count(*) FILTER (WHERE outcome <> 'ok') AS n_failed,
             min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM classified GROUP BY 1)
SELECT cr.run_id, cr.year, cr.finished_at IS NULL AS stopped,
       CAST(coalesce(s.n_places, 0) AS INTEGER) AS n_places, CAST(coalesce(s.n_complete, 0) AS INTEGER) AS n_complete,
       coalesce(r.n_responses, 0) AS n_responses, coalesce(r.n_failed, 0) AS n_failed,
       CAST(coalesce(s.n_plans, 0) AS BIGINT) AS n_plans, r.first_fetch, r.last_fetch,
       (epoch_us(cr.finished_at) - epoch_us(cr.started_at)) / 1e6 AS duration_s
FROM collection_runs cr LEFT JOIN s USING (run_id) LEFT JOIN r USING (run_id)
"""

PLACES_NEVER_COLLECTED_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE},
places AS (SELECT DISTINCT {Q.PLACEK} FROM search_places),
done AS (SELECT DISTINCT {Q.PLACEK} FROM summary WHERE complete),
tried AS (SELECT {Q.PLACEK}, count(DISTINCT run_id) AS n_runs,
                 arg_max(status, (fetched_at, response_id)) AS last_status FROM plan_responses GROUP BY ALL)
SELECT {', '.join('p.' + c for c in Q.PLACE_COLS)}, CAST(coalesce(t.n_runs, 0) AS INTEGER) AS n_runs, t.last_status
FROM places p LEFT JOIN tried t ON {Q.on('t', 'p', Q.PLACE_COLS)}
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE {Q.on('d', 'p', Q.PLACE_COLS)})
"""
