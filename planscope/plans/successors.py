"""Replacements for plans that end: next year's new plans matched one to one by terms and counties."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions import plan_fields as PF
from planscope.operators.versions import good_plan_rows, latest
from planscope.session import checkpoint_dir
from planscope.sources.tables import plan_responses


def match_best_first(pairs: DataFrame, left: str, right: str, order: str) -> DataFrame:
    """The pairs that remain when the least pair by ``order`` is taken again and again and its two sides leave.

    ``order`` differs between all pairs. In each round every pair that is the best of both its sides is taken at once:
    nothing that comes before it can take a side away. Only rows of pairs are compared, never a whole group.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs, matched = pairs.checkpoint(), None
    while True:
        best = [pairs.groupBy(side).agg(F.min(order).alias(order)) for side in (left, right)]
        taken = best[0].join(best[1], order).select(left, right, order).checkpoint()
        if taken.isEmpty():
            return matched if matched is not None else taken
        matched = taken if matched is None else matched.unionByName(taken)
        pairs = pairs.join(taken.select(left), left, "left_anti").join(taken.select(right), right, "left_anti").checkpoint()


def _terms(p):
    """Distinct (benefit type, network tier, display text) of all cost-sharing entries, each as JSON text."""
    entries = F.transform(PF.benefits(p), lambda b: F.transform(PF.entries(b), lambda c: F.to_json(F.struct(
        J.text(b, "type").alias("type"), J.text(c, "network_tier").alias("tier"), J.text(c, "display_string").alias("text")))))
    return F.array_sort(F.array_distinct(F.coalesce(F.flatten(F.filter(entries, lambda e: e.isNotNull())), F.array().cast("array<string>"))))


def successors(responses: DataFrame) -> DataFrame:
    """One row per plan that is offered in a year but not in the next: that next year, the plan, and its successor.

    Only plans that share a county match. Of two pairs the better one has more terms in common, then more counties,
    then the smaller ids; no ended and new plan that share a county would both be better matched with each other.
    """
    rows = good_plan_rows(responses, lambda p: F.struct(J.text(p, "id").alias("plan_id"), _terms(p).alias("terms")))
    plans = latest(rows, ["year", "plan_id"]).select("year", "plan_id", "plan.terms").withColumn("design", F.sha2(F.to_json("terms"), 256)).checkpoint()
    counties = rows.select("year", F.col("plan.plan_id").alias("plan_id"), "countyfips").where("plan_id is not null").distinct()

    years = plans.select("year").distinct()
    before, after = plans.select(F.expr("year + 1").alias("year"), "plan_id", "design"), plans.select("year", "plan_id", "design")
    ended = before.join(after, ["year", "plan_id"], "left_anti").join(years, "year")
    new = after.join(before, ["year", "plan_id"], "left_anti").join(years.select(F.expr("year + 1").alias("year")), "year")
    places = ended.join(counties.withColumn("year", F.expr("year + 1")), ["year", "plan_id"]).select("year", "countyfips", F.col("plan_id").alias("ended"), F.col("design").alias("ended_design"))
    others = new.join(counties, ["year", "plan_id"]).select("year", "countyfips", F.col("plan_id").alias("new"), F.col("design").alias("new_design"))
    pairs = places.join(others, ["year", "countyfips"]).groupBy("year", "ended", "new", "ended_design", "new_design").agg(F.count("*").cast("int").alias("shared_counties"))

    # Many plans have the same terms, so these are compared once per pair of designs.
    designs = plans.select("design", "terms").dropDuplicates(["design"])
    compared = pairs.select("ended_design", "new_design").distinct()
    compared = compared.join(designs.toDF("ended_design", "a"), "ended_design").join(designs.toDF("new_design", "b"), "new_design")
    either = F.size(F.array_union("a", "b"))
    compared = compared.select("ended_design", "new_design", F.when(either > 0, F.size(F.array_intersect("a", "b")) / either).otherwise(0.0).alias("similarity"))
    order = F.struct((-F.col("similarity")).alias("similarity"), (-F.col("shared_counties")).alias("shared"), "ended", "new")
    ranked = pairs.join(compared, ["ended_design", "new_design"]).select(F.struct("year", "ended").alias("left"), F.struct("year", "new").alias("right"), F.struct("year", order.alias("pair")).alias("order"))
    matched = match_best_first(ranked, "left", "right", "order").select(
        "left.year", F.col("left.ended").alias("plan_id"), F.col("right.new").alias("successor_id"), F.abs("order.pair.similarity").alias("similarity"), (-F.col("order.pair.shared")).alias("shared_counties"))
    return ended.select("year", "plan_id").join(matched, ["year", "plan_id"], "left")


def plan_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each plan that ends, the new plan of the next year that replaces it best."""
    return successors(plan_responses(spark, data_dir))
