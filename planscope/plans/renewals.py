"""What keeping a plan costs people in regular therapy, against changing to the cheapest plan of their county."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators.versions import good_plan_rows
from planscope.plans.coverage import yearly_mental_health_cost
from planscope.plans.successors import successors
from planscope.session import checkpoint_dir
from planscope.sources.tables import plan_responses


def savings(costs: DataFrame, offered: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per offer in ``costs`` whose county has plans in the next year, ``year``.

    ``costs`` has the yearly cost of offers, ``offered`` every countyfips, year and plan_id once, and ``replaced`` the
    successor_id of plans that end before a year. A plan that the county no longer offers goes on as its successor, if
    the county offers that. Costs that aren't known are null, and so is the saving then.
    """
    place = ["countyfips", "year"]
    before = costs.select("countyfips", (F.col("year") + 1).alias("year"), "plan_id", F.col("yearly_cost").alias("cost_before"))
    kept = before.join(offered.select(*place).distinct(), place).join(offered.withColumn("kept_id", F.col("plan_id")), [*place, "plan_id"], "left")
    followed = replaced.where("successor_id is not null").select("year", "plan_id", "successor_id").join(offered.withColumnRenamed("plan_id", "successor_id"), ["year", "successor_id"])
    renewed = kept.join(followed, [*place, "plan_id"], "left").withColumn("renewed_plan_id", F.coalesce("kept_id", "successor_id"))
    after = costs.select(*place, F.col("plan_id").alias("renewed_plan_id"), F.col("yearly_cost").alias("cost_after"))
    best = costs.groupBy(*place).agg(F.min(F.struct("yearly_cost", "plan_id")).alias("best"))
    return renewed.join(after, [*place, "renewed_plan_id"], "left").join(best, place, "left").select(
        *place, "plan_id", "cost_before", "renewed_plan_id", "cost_after", F.col("best.plan_id").alias("best_plan_id"),
        F.col("best.yearly_cost").alias("best_cost"), F.round(F.col("cost_after") - F.col("best.yearly_cost"), 2).alias("saving"))


def renewal_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For people in weekly therapy who keep their plan: its cost next year, and what the county's cheapest plan would save."""
    checkpoint_dir(spark)
    responses = plan_responses(spark, data_dir)
    plans = good_plan_rows(responses, lambda p: F.struct(J.text(p, "id").alias("plan_id")))
    offered = plans.select("countyfips", "year", "plan.plan_id").where("plan_id is not null").distinct().checkpoint()
    return savings(yearly_mental_health_cost(spark, data_dir).checkpoint(), offered, successors(responses))
