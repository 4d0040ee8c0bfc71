"""What changed between successive searches of a place: plans that appeared, were lost or moved in the result order.

A plan that moves shifts all others by a place, so positions alone can't tell which one moved. The smallest set of
plans whose removal leaves the same order is what a longest increasing subsequence leaves out. Most stretches of two
results agree; they are split off by running maxima, and only disturbed stretches are aligned as lists.
"""
from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, OK, PAGE, PLACE, null_safe_join, plans_of, with_outcome
from planscope.operators.sequences import longest_increasing
from planscope.session import checkpoint_dir
from planscope.sources.tables import plan_responses


def collected_ids(responses: DataFrame) -> DataFrame:
    """Page states with ``n_plans``, ``total``, ``fetched_at`` and ``ids``: the string ids by index, null for other plans."""
    plans = plans_of("doc")
    facts = with_outcome(responses).select(
        *PAGE, "response_id", "attempt", "fetched_at", (F.col("outcome") == OK).alias("good"), F.coalesce(F.array_size(plans), F.lit(0)).alias("n_plans"),
        J.as_long(J.get("doc", "total")).alias("total"), F.transform(plans, lambda p: J.text(p, "id")).alias("ids"))
    return P.page_states(facts, ["n_plans", "total", "fetched_at", "ids"])


def mark_moved(common: DataFrame, part: list[str], position: str, previous: str) -> DataFrame:
    """``common`` with ``moved``: true for a smallest set of rows without which both orders agree within ``part``.

    Both positions are unique within ``part``.
    """
    by_position, by_previous = Window.partitionBy(*part).orderBy(position), Window.partitionBy(*part).orderBy(previous)
    ranked = common.withColumn("__q", F.row_number().over(by_previous)).withColumn("__r", F.row_number().over(by_position))
    ranked = ranked.withColumn("__far", F.max("__q").over(by_position))
    # Where the first r rows are also the first r of the other order, a stretch ends.
    ended = F.coalesce(F.sum(F.when(F.col("__far") == F.col("__r"), 1)).over(by_position.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = ranked.withColumn("__stretch", ended)
    calm = (F.col("__q") == F.col("__r")) & (F.col("__far") == F.col("__r"))

    @F.pandas_udf("array<boolean>")
    def moved(lists: pd.Series) -> pd.Series:
        return lists.map(lambda values: [not kept for kept in longest_increasing(values)])

    rows = F.sort_array(F.collect_list(F.struct("__r", "__q", *[c for c in common.columns if c not in part])))
    stretches = ranked.where(~calm).groupBy(*part, "__stretch").agg(rows.alias("__rows"))
    stretches = stretches.withColumn("__moved", moved(F.transform("__rows", lambda x: x["__q"])))
    aligned = stretches.select(*part, F.inline(F.arrays_zip("__rows", "__moved"))).select(*part, "__rows.*", F.col("__moved").alias("moved"))
    return ranked.where(calm).select(*common.columns, F.lit(False).alias("moved")).unionByName(aligned.select(*common.columns, "moved"))


def aligned_collections(responses: DataFrame) -> DataFrame:
    """One row per plan of each complete collection and the complete one before it at the same place."""
    checkpoint_dir(responses.sparkSession)
    pages = collected_ids(responses).checkpoint()  # small, and read three times
    begun = pages.where("has_good").groupBy(*COLLECTION).agg(F.min("fetched_at").alias("begun"))
    complete = null_safe_join(P.collection_states(pages).where("complete").select(*COLLECTION), begun, COLLECTION)
    in_order = Window.partitionBy(*PLACE).orderBy("begun", "run_id")
    complete = complete.select(*COLLECTION, F.lag("run_id").over(in_order).alias("before"), F.lead("run_id").over(in_order).alias("after"))

    plans = pages.where("has_good").select(*COLLECTION, "page_offset", F.posexplode("ids").alias("index", "plan_id")).where("plan_id is not null")
    plans = plans.groupBy(*COLLECTION, "plan_id").agg(F.min(F.col("page_offset") + F.col("index")).alias("position"))
    # Each plan counts in the comparison with the collection before its own, and in that of the one after.
    absent, run, position = F.lit(None).cast("long"), F.col("run_id"), F.col("position")
    sides = F.array(F.struct(run.alias("run"), F.col("before").alias("previous_run_id"), position.alias("position"), absent.alias("previous_position")),
                    F.struct(F.col("after").alias("run"), run.alias("previous_run_id"), absent.alias("position"), position.alias("previous_position")))
    found = null_safe_join(plans, complete, COLLECTION).select(*PLACE, "plan_id", F.inline(sides)).where("run is not null and previous_run_id is not null")
    part = ["run_id", *PLACE, "previous_run_id"]
    found = found.withColumnRenamed("run", "run_id").groupBy(*part, "plan_id").agg(F.max("position").alias("position"), F.max("previous_position").alias("previous_position"))

    common = mark_moved(found.where("position is not null and previous_position is not null"), part, "position", "previous_position")
    change = F.when(F.col("moved"), "moved").otherwise("kept")
    others = found.where("position is null or previous_position is null").withColumn("change", F.when(F.col("position").isNull(), "lost").otherwise("appeared"))
    rows = common.withColumn("change", change).drop("moved").unionByName(others)
    n_moved = F.count_if(F.col("change") == "moved").over(Window.partitionBy(*part)).cast("int")
    return rows.select(*COLLECTION, "plan_id", "previous_run_id", "position", "previous_position", "change", n_moved.alias("n_moved"))


def align_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans that appeared, were lost, moved or kept their order between successive complete searches of each place."""
    return aligned_collections(plan_responses(spark, data_dir))
