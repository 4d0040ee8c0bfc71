"""Data-quality rules for received plans, held as a table and checked in one pass over the plans.

A rule names a field by its path of keys, such as ``benefits.cost_sharings.copay_amount``; all keys before the last one
are arrays of objects. Another table of rules needs no new code.
"""
from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions.codes import STANDARD_DESIGNS
from planscope.plans.tables import plan_rows_table
from planscope.session import shared_folder
from planscope.sources.tables import plan_responses


class Rule(NamedTuple):
    """A condition on one field; limits and values that are None don't count."""

    field: str
    type: str  # string, number or boolean
    required: bool = False  # an absent or null field breaks the rule
    above: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    allowed: Sequence[str] | None = None


PLAN_RULES = [
    Rule("id", "string", required=True),
    Rule("premium", "number", required=True, above=0),
    Rule("design_type", "string", allowed=[*STANDARD_DESIGNS, "NOT_APPLICABLE"]),
    Rule("benefits.type", "string", required=True),
    Rule("benefits.covered", "boolean", required=True),
    Rule("benefits.cost_sharings.copay_amount", "number", minimum=0),
    Rule("benefits.cost_sharings.coinsurance_rate", "number", minimum=0, maximum=1),
    Rule("deductibles.amount", "number", required=True, minimum=0),
]

_READ = {"string": J.as_string, "number": J.as_number, "boolean": J.as_boolean}


def rules_of(table: DataFrame) -> list[Rule]:
    """The rules in a table with the columns of :class:`Rule`; columns that it lacks take their defaults."""
    columns = [c for c in Rule._fields if c in table.columns]
    return [Rule(**row.asDict()) for row in table.select(*columns).collect()]


def _breaks(rule: Rule, holder: Column) -> Column:
    """Whether the object ``holder`` breaks the rule."""
    found = J.get(holder, rule.field.rpartition(".")[2])
    value = _READ[rule.type](found)
    good = value.isNotNull()
    if rule.above is not None:
        good &= value > rule.above
    if rule.minimum is not None:
        good &= value >= rule.minimum
    if rule.maximum is not None:
        good &= value <= rule.maximum
    if rule.allowed is not None:
        good &= value.isin(*rule.allowed)
    return F.when(found.isNull() | F.is_variant_null(found), F.lit(bool(rule.required))).otherwise(~good)


def _holders(plan: Column, arrays: Sequence[str]) -> Column:
    """The objects that could hold a field: the plan, or every element of the arrays on the way."""
    found = F.array(plan)
    for name in arrays:
        found = F.flatten(F.transform(found, lambda holder: F.coalesce(J.items(holder, name), F.array().cast("array<variant>"))))
    return found


def checked_plans(plans: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``plans`` with ``checks``, the counts of each rule in the order of ``rules``, and ``broken``, the fields whose rules the plan breaks.

    Fields with the same parents are checked in one walk over them, and plans aren't shuffled.
    """
    parents = {rule.field.rpartition(".")[0]: f"__holders{i}" for i, rule in enumerate(rules)}
    walked = plans.select("*", *[
        F.transform(_holders(F.col("plan"), parent.split(".") if parent else []), lambda holder: F.array(*[_breaks(r, holder) for r in rules if r.field.rpartition(".")[0] == parent])).alias(name)
        for parent, name in parents.items()])
    place: dict[str, int] = dict.fromkeys(parents, 0)
    checks = []
    for rule in rules:
        parent = rule.field.rpartition(".")[0]
        at, holders = place[parent], F.col(parents[parent])
        place[parent] += 1
        checks.append(F.struct(F.lit(rule.field).alias("field"), F.size(holders).alias("n_checked"), F.size(F.filter(holders, lambda broken: broken[at])).alias("n_violations")))
    checked = walked.select(*plans.columns, F.array(*checks).alias("checks"))
    return checked.withColumn("broken", F.transform(F.filter("checks", lambda c: c["n_violations"] > 0), lambda c: c["field"]))


def check_plans(plans: DataFrame, rules: DataFrame | Iterable[Rule], folder: str) -> DataFrame:
    """Checks ``plans`` (a VARIANT column ``plan``), writes them to ``folder`` and counts the violations of each rule.

    ``folder/accepted=true`` gets the plans that break no rule, ``folder/accepted=false`` the others, each with the
    fields whose rules it ``broken``. The counts are read from there, so plans are parsed once. Every rule has a row,
    also when there are no plans.
    """
    rules = rules_of(rules) if isinstance(rules, DataFrame) else list(rules)
    if not rules:
        raise ValueError("no rules to check")
    spark = plans.sparkSession
    checked = checked_plans(plans, rules).withColumn("accepted", F.size("broken") == 0)
    checked.write.partitionBy("accepted").parquet(folder)
    checks = spark.read.schema(checked.schema).parquet(folder).select(F.posexplode("checks").alias("rule", "found"))
    counts = checks.groupBy("rule").agg(F.sum("found.n_checked").alias("n_checked"), F.sum("found.n_violations").alias("n_violations"), F.count_if(F.col("found.n_violations") > 0).alias("n_plans"))
    listed = spark.createDataFrame([(i, rule.field) for i, rule in enumerate(rules)], "rule int, field string")
    return listed.join(counts, "rule", "left").select("field", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_checked", "n_violations", "n_plans")])


def check_plan_rules(spark: SparkSession, data_dir: str, rules: DataFrame | Iterable[Rule] = PLAN_RULES, out_dir: str | None = None) -> DataFrame:
    """Violations of each data-quality rule by the plans received; plans that break one are set aside in ``out_dir``."""
    return check_plans(plan_rows_table(plan_responses(spark, data_dir)), rules, out_dir or shared_folder(spark, "checked-plans"))
