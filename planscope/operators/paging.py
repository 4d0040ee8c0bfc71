"""Light per-response and per-page facts for auditing collections.

These operators drop the body as soon as it is parsed, so the shuffles that
follow move only keys, counts and totals.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators.responses import COLLECTION, OK, PAGE, plans_of, with_outcome


def response_facts(responses: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per response row (copies included) without the body.

    Adds ``good``, ``n_plans`` (0 when ``plans`` is absent or null), ``total``
    (whole number or NULL) and, on request, ``ids``: the string plan ids.
    """
    r = with_outcome(responses)
    plans = plans_of("doc")
    cols = [
        *PAGE, "response_id", "attempt", "status", "fetched_at", "landed_at", "outcome",
        (F.col("outcome") == OK).alias("good"),
        F.coalesce(F.array_size(plans), F.lit(0)).alias("n_plans"),
        J.as_long(J.get(F.col("doc"), "total")).alias("total"),
    ]
    if with_ids:
        cols.append(F.filter(F.transform(plans, lambda p: J.text(p, "id")), lambda x: x.isNotNull()).alias("ids"))
    return r.select(*cols)


def distinct_within_pages(facts: DataFrame) -> DataFrame:
    """Drop copies with a window clustered on the page key plus response_id.

    A following window or aggregate on the page key reuses this partitioning.
    """
    w = Window.partitionBy(*PAGE, "response_id").orderBy(F.col("landed_at"))
    return facts.withColumn("__c", F.row_number().over(w)).where(F.col("__c") == 1).drop("__c")


def page_states(facts: DataFrame, payload: list[str] = ("n_plans", "total")) -> DataFrame:
    """One row per page key with any response.

    ``has_good`` tells whether a good response exists; the ``payload`` columns
    come from the chosen page (greatest attempt, then response_id, among good
    responses) and are NULL when there is none.
    """
    rank = F.when(F.col("good"), F.struct("attempt", "response_id"))
    chosen = F.max_by(F.struct(*payload), rank)
    return (
        facts.groupBy(*PAGE)
        .agg(F.bool_or("good").alias("has_good"), chosen.alias("__p"),
             F.max("attempt").alias("last_attempt"))
        .select(*PAGE, "has_good", "last_attempt", *[F.col(f"__p.{c}").alias(c) for c in payload])
    )


def collection_states(pages: DataFrame) -> DataFrame:
    """Per collection: pages, plans, last total, failed offsets and completeness.

    ``pages`` comes from :func:`page_states`. The last total is the total of the
    good page with the greatest offset (absent counts as 0).
    """
    good = F.col("has_good")
    last_total = F.max_by(F.when(good, F.coalesce("total", F.lit(0))), F.when(good, F.col("page_offset")))
    agg = pages.groupBy(*COLLECTION).agg(
        F.count_if(good).cast("int").alias("n_pages"),
        F.coalesce(F.sum(F.when(good, F.col("n_plans"))), F.lit(0)).cast("long").alias("n_plans"),
        last_total.cast("long").alias("last_total"),
        F.count_if(~good).cast("int").alias("failed_offsets"),
    )
    complete = (F.col("failed_offsets") == 0) & F.coalesce(F.col("n_plans") == F.col("last_total"), F.lit(False))
    return agg.withColumn("complete", complete)
