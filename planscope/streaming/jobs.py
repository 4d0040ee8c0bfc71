"""Streaming jobs over a landing folder, run to the end of the available input.

Each job takes the folder of the landed tables, streams ``plan_responses``
through its streaming query into sinks under a new folder in the shared
checkpoint folder, and returns the sink read back as a table.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planscope.session import shared_folder
from planscope.sources.tables import plan_responses
from planscope.streaming import responses as S


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = plan_responses(spark, data_dir).schema
    return S.response_stream(spark, f"{data_dir.rstrip('/')}/plan_responses*.parquet", schema)


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving responses once each, ok pages and failures apart; return both, classified."""
    job = S.LandResponses(shared_folder(spark, "stream-land"))
    job.run(_stream(spark, data_dir))
    return job.table(spark)


def stream_collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-collection summary kept up to date as responses arrive."""
    job = S.CollectionProgress(shared_folder(spark, "stream-progress"))
    job.run(_stream(spark, data_dir))
    return job.table(spark)


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and failed fetches per hour of fetch time, accepting arrivals up to a day late."""
    job = S.FailureWindows(shared_folder(spark, "stream-windows"))
    job.run(_stream(spark, data_dir))
    return job.table(spark)


def stream_upsert_plan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-offers table merged batch by batch from the response stream."""
    job = S.UpsertOffers(spark, shared_folder(spark, "stream-offers"))
    job.run(_stream(spark, data_dir))
    return job.table()


def stream_flatten_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit rows appended as pages arrive, each page key flattened once."""
    job = S.FlattenBenefits(shared_folder(spark, "stream-benefits"))
    job.run(_stream(spark, data_dir))
    return job.table(spark)


def _sql():
    from planscope.plans import sql_fragments as Q
    from planscope.plans.collection import COLLECTION_SUMMARY_SQL, LAND_RESPONSES_SQL
    from planscope.plans.incremental import UPSERT_PLAN_OFFERS_SQL

    land = f"SELECT * EXCLUDE (n_copies) FROM ({LAND_RESPONSES_SQL})"
    progress = f"SELECT * EXCLUDE (n_distinct_plans) FROM ({COLLECTION_SUMMARY_SQL})"
    first_pages = Q.RESPONSES_CTE.replace(
        "ORDER BY attempt DESC, response_id DESC", "ORDER BY landed_at ASC, response_id ASC")
    from planscope.plans.tables import BENEFIT_ROWS_SQL
    flatten = BENEFIT_ROWS_SQL.replace(Q.RESPONSES_CTE, first_pages)
    windows = """
WITH c AS (SELECT response_id, min(landed_at) AS first_landed, any_value(fetched_at) AS fetched_at FROM plan_responses GROUP BY 1),
k AS (SELECT r.response_id, r.outcome = 'ok' AS good, date_trunc('hour', c.fetched_at) AS window_start
      FROM (""" + f"WITH {Q.RESPONSES_CTE} SELECT * FROM classified" + """) r JOIN c USING (response_id)
      WHERE c.first_landed < date_trunc('hour', c.fetched_at) + INTERVAL 25 HOUR)
SELECT window_start, count(*) AS n_responses, count(*) FILTER (WHERE good) AS n_good,
       count(*) FILTER (WHERE NOT good) AS n_failed
FROM k GROUP BY 1
"""
    return land, progress, windows, UPSERT_PLAN_OFFERS_SQL, flatten


(STREAM_LAND_RESPONSES_SQL, STREAM_COLLECTION_PROGRESS_SQL, STREAM_FAILURE_WINDOWS_SQL,
 STREAM_UPSERT_PLAN_OFFERS_SQL, STREAM_FLATTEN_BENEFITS_SQL) = _sql()
