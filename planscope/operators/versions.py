"""Plan rows of all good responses and their latest versions.

Analysis jobs see a plan through its *latest version*: the plan row on the
response with the greatest fetched_at, then response_id, then the lowest
position. Offers are latest versions per ``(countyfips, year, plan_id)``;
plans per ``(year, plan_id)``.
"""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planscope.operators.responses import PAGE, explode_plans, good_plans, version_order

Payload = Callable[[Column], Column]


def good_plan_rows(responses: DataFrame, payload: Payload) -> DataFrame:
    """One row per plan row of every good response; ``plan`` holds ``payload(plan)``.

    Plans are exploded first and the payload is applied to each plan row in
    a plain projection (generated code), on the map side, so later shuffles
    carry only the fields it keeps. Copies of a response give repeated rows;
    the latest version is unaffected, counts must call :func:`without_copies`.
    """
    g = good_plans(responses).select(*PAGE, "response_id", "fetched_at", "plans")
    rows = explode_plans(g)
    return rows.withColumn("plan", payload(F.col("plan")))


def without_copies(rows: DataFrame) -> DataFrame:
    """Drop plan rows repeated by landed copies of one response."""
    return rows.dropDuplicates(["response_id", "position"])


def latest(rows: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Latest version per ``keys`` (``plan.plan_id`` must be a non-null string id).

    ``carry`` names request columns to keep from the latest version's row.
    ``max_by`` is combined map-side, so a hot key costs one row per task.
    """
    rows = rows.withColumn("plan_id", F.col("plan.plan_id")).where(F.col("plan_id").isNotNull())
    packed = F.struct(*carry, "fetched_at", "response_id", "run_id", "position", "plan")
    return (
        rows.groupBy(*keys).agg(F.max_by(packed, version_order()).alias("__v"))
        .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in (*carry, "fetched_at", "response_id", "run_id", "position")],
                F.col("__v.plan").alias("plan"))
    )


def latest_plans(responses: DataFrame, payload: Payload, carry: Sequence[str] = ("state",)) -> DataFrame:
    """Latest version of each plan per ``(year, plan_id)``."""
    return latest(good_plan_rows(responses, payload), ["year", "plan_id"], carry)


def latest_offers(responses: DataFrame, payload: Payload, carry: Sequence[str] = ("state",)) -> DataFrame:
    """Latest version of each offer per ``(countyfips, year, plan_id)``, across ZIPs and runs."""
    return latest(good_plan_rows(responses, payload), ["countyfips", "year", "plan_id"], carry)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values when even).

    Rows are first counted per distinct value, map-side, so a group costs as
    much as it has distinct amounts, however many rows it holds.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    return counts.groupBy(*keys).agg(F.percentile("__v", F.lit(0.5), F.col("__c")).alias(name))
