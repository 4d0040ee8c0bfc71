"""Jobs that turn landed responses into the flat plan tables.

Each job reads ``plan_responses`` from ``data_dir`` and returns a DataFrame.
Plan documents are projected to the needed fields on the map side, pages are
chosen with one shuffle on the page key, and the chosen pages are exploded
with no further shuffle.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import flatten as FL
from planscope.plans import sql_fragments as Q
from planscope.operators.responses import (
    COLLECTION, PAGE, explode_plans, good_plans, pick_pages,
)
from planscope.sources.tables import plan_responses


def page_plans(responses: DataFrame, payload=None) -> DataFrame:
    """Chosen pages with ``plans`` mapped through ``payload`` (a plan -> struct function)."""
    plans = F.col("plans") if payload is None else F.transform("plans", payload)
    return pick_pages(good_plans(responses).select(*PAGE, "attempt", "response_id", "fetched_at", plans.alias("plans")))


def benefits_table(responses: DataFrame) -> DataFrame:
    return FL.benefit_rows(page_plans(responses, FL.benefit_payload))


def deductibles_table(responses: DataFrame) -> DataFrame:
    return FL.deductible_rows(page_plans(responses, FL.deductible_payload))


def plan_rows_table(responses: DataFrame) -> DataFrame:
    """Plan rows of the chosen pages: collection key, page_offset, position, plan (VARIANT)."""
    return explode_plans(page_plans(responses).drop("attempt", "response_id", "fetched_at"))


def plan_key_columns(rows: DataFrame) -> list[tuple[str, str]]:
    """Column spec for every top-level key seen in any plan of ``rows`` (``plan`` VARIANT).

    Keys the service is known to return keep their position and type; any
    other key is appended in name order, typed double when every non-null
    value is a number, boolean when every one is a boolean, else string
    (objects and arrays as JSON text). The result is a small aggregate: one
    row per distinct key.
    """
    entries = rows.select(F.explode(F.try_variant_get(F.col("plan"), "$", "map<string,variant>")).alias("key", "v"))
    found = entries.where(~F.col("key").isin(*[k for k, _ in FL.PLAN_COLUMNS])).groupBy("key").agg(
        F.collect_set(F.when(~F.is_variant_null("v"), J.json_type(F.col("v")))).alias("types"))
    known = dict(FL.PLAN_COLUMNS)
    seen = {r.key for r in entries.select("key").where(F.col("key").isin(*known)).distinct().collect()}
    extras = {r.key: set(r.types) for r in found.collect()}
    spec = [(k, t) for k, t in FL.PLAN_COLUMNS if k in seen]
    for k in sorted(extras):
        t = extras[k]
        spec.append((k, "double" if t == {"number"} else "boolean" if t == {"boolean"} else "string"))
    return spec


def plans_wide(responses: DataFrame, columns: Sequence[tuple[str, str]] | None = FL.PLAN_COLUMNS) -> DataFrame:
    """One row per plan row with a column per top-level plan key.

    ``columns`` fixes the keys and types (default: the service's keys); pass
    None to discover them from the plans first: the chosen plan rows are kept
    (memory, then disk) so discovery and output parse the bodies once. The typed
    columns are computed after the explode, in generated code.
    """
    rows = explode_plans(page_plans(responses).select(*COLLECTION, "page_offset", "plans"))
    if columns is None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        columns = plan_key_columns(rows)
    return rows.select(*COLLECTION, "position", *FL.plans_columns(F.col("plan"), columns))


def flatten_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per benefit cost-sharing entry of every plan on every chosen page."""
    return benefits_table(plan_responses(spark, data_dir))


def flatten_deductibles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deductible entry of every plan on every chosen page."""
    return deductibles_table(plan_responses(spark, data_dir))


def plans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plan received, one column per top-level plan key seen in any plan."""
    return plans_wide(plan_responses(spark, data_dir), columns=None)


def drop_plan_columns(spark: SparkSession, data_dir: str,
                      names: Sequence[str] = ("brochure_url", "Premium", "no_such")) -> DataFrame:
    """The plans table less the listed columns (exact names; unknown names ignored)."""
    return FL.drop_columns(plans_table(spark, data_dir), names)


def concat_pages(spark: SparkSession, data_dir: str, as_sent: bool = False) -> DataFrame:
    """Every plan received, in arrival order, with its raw JSON; repeats kept.

    Keys are in order of their names or, with ``as_sent``, as the service sent them. That is much faster, as the JSON is
    taken from the body as text. Spark rounds decimals of more than 15 digits on that way, so plans of bodies that may
    have such numbers are written from the parsed value, as are elements that are no objects.
    """
    good = good_plans(plan_responses(spark, data_dir))
    if as_sent:
        texts = F.when(~F.col("body").rlike("[0-9.]{17}"), F.from_json("body", "plans array<string>")["plans"])
        good = good.select("*", F.inline(F.array(F.struct(texts.alias("texts")))))

    def payload(p, i):
        text = F.coalesce(F.when(J.is_object(p), F.get("texts", i)), F.to_json(p)) if as_sent else F.to_json(p)
        return F.struct(J.text(p, "id").alias("plan_id"), text.alias("plan_json"))

    pages = pick_pages(good.select(*PAGE, "attempt", "response_id", F.transform("plans", payload).alias("plans")))
    rows = explode_plans(pages.select(*PAGE, "plans"))
    return rows.select(*COLLECTION, "page_offset", "position", "plan.plan_id", "plan.plan_json")


BENEFIT_ROWS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
{Q.children_cte("page_plans", "bens", "plan", "benefits", "ben")},
{Q.children_cte("bens", "entries", "ben", "cost_sharings", "cs")}
SELECT run_id, countyfips, state, zipcode, year,
       {Q.text("plan", "id")} AS plan_id, {Q.text("plan", "name")} AS plan_name,
       {Q.num("plan", "premium")} AS premium,
       {Q.text("ben", "type")} AS benefit_type, {Q.text("ben", "name")} AS benefit_name,
       {Q.flag("ben", "covered")} AS covered,
       {Q.text("cs", "network_tier")} AS network_tier, {Q.num("cs", "copay_amount")} AS copay,
       {Q.num("cs", "coinsurance_rate")} AS coinsurance_rate,
       {Q.text("cs", "display_string")} AS display_string
FROM entries
"""

DEDUCTIBLE_ROWS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
{Q.children_cte("page_plans", "deds", "plan", "deductibles", "ded")}
SELECT run_id, countyfips, state, zipcode, year,
       {Q.text("plan", "id")} AS plan_id,
       {Q.text("ded", "network_tier")} AS network_tier, {Q.text("ded", "type")} AS deductible_type,
       {Q.num("ded", "amount")} AS deductible_amount, {Q.text("ded", "family_cost")} AS family_cost,
       CASE WHEN {Q.has("ded", "display_string")} THEN {Q.text("ded", "display_string")} ELSE '' END
         AS display_string
FROM deds
"""
