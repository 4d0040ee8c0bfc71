"""The whole collection job from landed responses to exported tables.

Pages are chosen and their plan documents materialized once (a reliable
checkpoint in the shared folder); the benefit, deductible and plan tables are
all derived from that one copy, so the bodies are parsed a single time.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.operators import flatten as FL
from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, PAGE, explode_plans
from planscope.plans.collection import _collection_summary
from planscope.plans.tables import page_plans, plan_key_columns
from planscope.session import checkpoint_dir, shared_folder
from planscope.sources.csv_tables import export_tables, write_csv
from planscope.sources.fetch import LANDED_SCHEMA, Transport, fetch_pages, land
from planscope.sources.tables import plan_responses


class FailedPages(RuntimeError):
    """Raised in ``fail`` mode when some page has responses but no good one."""


def failed_pages(responses: DataFrame) -> DataFrame:
    """Page keys with responses but no good one, with the outcome of their last try."""
    facts = P.response_facts(responses)
    last = facts.groupBy(*PAGE).agg(
        F.bool_or("good").alias("has_good"),
        F.max_by(F.struct("outcome", "status", "attempt"), F.struct("attempt", "response_id")).alias("last"))
    return last.where(~F.col("has_good")).select(
        *PAGE, F.col("last.outcome").alias("reason"), F.col("last.status").alias("status"),
        F.col("last.attempt").alias("attempts"))


def plan_tables_from_pages(pages: DataFrame) -> dict[str, DataFrame]:
    """Benefit, deductible and plan tables from chosen pages holding raw plan documents."""
    rows = explode_plans(pages.select(*PAGE, "plans"))
    plans = F.col("plan")
    benefits = FL.benefit_rows(rows.select(*COLLECTION, F.array(FL.benefit_payload(plans)).alias("plans")))
    deductibles = FL.deductible_rows(rows.select(*COLLECTION, F.array(FL.deductible_payload(plans)).alias("plans")))
    wide = rows.select(*COLLECTION, "position", *FL.plans_columns(plans, plan_key_columns(rows)))
    return {"benefits": benefits, "deductibles": deductibles, "plans": wide}


def run_collection(spark: SparkSession, responses: DataFrame, out_dir: str, run_ids: Sequence[int] | None = None,
                   on_error: str = "fail") -> dict[str, DataFrame]:
    """Turn runs' landed responses into the three tables, write them, and report failures.

    ``on_error="fail"`` raises :class:`FailedPages` before writing anything
    when a page failed; ``"keep"`` uses every good page and writes the
    failures next to the tables. Returns the tables plus ``failures`` and
    ``summary`` (per collection, with its complete flag).
    """
    if on_error not in ("fail", "keep"):
        raise ValueError("on_error must be 'fail' or 'keep'")
    if run_ids is not None:
        responses = responses.where(F.col("run_id").isin(list(run_ids)))
    checkpoint_dir(spark)
    failures = failed_pages(responses)
    if on_error == "fail":
        first = failures.limit(5).collect()
        if first:
            raise FailedPages(f"{len(first)}+ failed pages, e.g. {[tuple(r) for r in first]}")
    pages = page_plans(responses).select(*PAGE, "plans").checkpoint()
    tables = plan_tables_from_pages(pages)
    export_tables(spark, tables, out_dir)
    write_csv(failures, f"{out_dir.rstrip('/')}/failed_pages")
    summary = _collection_summary(responses)
    write_csv(summary, f"{out_dir.rstrip('/')}/collection_summary")
    return {**tables, "failures": failures, "summary": summary}


def collect_places(places: DataFrame, transport: Transport, run_id: int, landing_path: str, out_dir: str,
                   on_error: str = "fail", partitions: int | None = None) -> dict[str, DataFrame]:
    """From places to tables: fetch every page of each place, land the responses, and run :func:`run_collection` on them."""
    land(fetch_pages(places, transport, run_id=run_id, partitions=partitions), landing_path)
    landed = places.sparkSession.read.schema(LANDED_SCHEMA).parquet(landing_path)
    return run_collection(places.sparkSession, landed, out_dir, [run_id], on_error)


def collect_plan_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_ids: Sequence[int] | None = None, on_error: str = "keep") -> DataFrame:
    """Whole run over all landed responses: write the CSV tables and return the benefit rows."""
    out = out_dir or shared_folder(spark, "plan-tables")
    return run_collection(spark, plan_responses(spark, data_dir), out, run_ids, on_error)["benefits"]


def export_csv_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the benefit, deductible and plan tables as CSV folders; one row per folder written."""
    from planscope.plans.tables import benefits_table, deductibles_table, plans_wide
    responses = plan_responses(spark, data_dir)
    out = out_dir or shared_folder(spark, "csv-tables")
    tables = {"benefits": benefits_table(responses), "deductibles": deductibles_table(responses),
              "plans": plans_wide(responses, columns=None)}
    return export_tables(spark, tables, out)


def _benefits_sql() -> str:
    from planscope.plans.tables import BENEFIT_ROWS_SQL
    return BENEFIT_ROWS_SQL


# The benefit rows returned over all runs equal the flattened benefits.
COLLECT_PLAN_TABLES_SQL = _benefits_sql()
