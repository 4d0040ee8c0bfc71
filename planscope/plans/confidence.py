"""How certain comparisons of plan designs are: intervals from drawing the plans again.

Plans that agree in what is compared are interchangeable, so a group of plans is first counted by its distinct values.
Drawing whole plans at random with replacement then means drawing those counts, however many plans there are.
"""
from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions import plan_fields as PF
from planscope.functions.codes import MENTAL_HEALTH_TYPES, STANDARD_DESIGNS
from planscope.operators.versions import latest_plans
from planscope.plans import sql_fragments as Q
from planscope.plans.coverage import _LATEST_PLANS, _first_benefit, _first_in_network
from planscope.sources.tables import plan_responses

_DRAWS = 2000
_FIGURES = "n_plans long, covered_share double, covered_low double, covered_high double, mean_copay double, copay_low double, copay_high double"


def resampled_figures(values: pd.DataFrame, seed: int) -> list:
    """Share of covering plans and their mean copay, each with its 2.5th and 97.5th percentile over new draws.

    ``values`` has one row per distinct ``covered`` and ``copay`` with the number of plans, ``n``.
    """
    values = values.sort_values(["covered", "copay"])
    count, covered = values["n"].to_numpy(np.int64), values["covered"].to_numpy(bool)
    copay = values["copay"].to_numpy(np.float64)
    priced = covered & ~np.isnan(copay)
    total = int(count.sum())
    drawn = np.vstack([count, np.random.default_rng(seed).multinomial(total, count / total, _DRAWS)])  # the plans as they are come first
    share = drawn[:, covered].sum(axis=1) / total
    plans = drawn[:, priced].sum(axis=1)
    cost = np.divide(drawn[:, priced] @ copay[priced], plans, out=np.full(len(plans), np.nan), where=plans > 0)
    figures = [total, share[0], *np.percentile(share[1:], [2.5, 97.5])]
    return figures + ([cost[0], *np.nanpercentile(cost[1:], [2.5, 97.5])] if priced.any() else [None] * 3)


def design_confidence(responses: DataFrame) -> DataFrame:
    """Per year, standardized design and mental-health service: coverage share and mean in-network copay with 95 % intervals.

    The same plans always give the same intervals.
    """
    def service(benefit, kind):
        covered = F.coalesce(J.flag(benefit, "covered"), F.lit(False))
        return F.struct(F.lit(kind).alias("benefit_type"), covered.alias("covered"), F.when(covered, J.num(PF.first_entry(benefit), "copay_amount")).alias("copay"))

    plans = latest_plans(responses, lambda p: F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "design_type").alias("design_type"), PF.of_first_benefits(p, MENTAL_HEALTH_TYPES, service).alias("services")), carry=())
    rows = plans.select("year", "plan.design_type", F.inline("plan.services")).where(F.col("design_type").isin(*STANDARD_DESIGNS))
    group = ["year", "design_type", "benefit_type"]
    counted = rows.groupBy(*group, "covered", "copay").agg(F.count("*").alias("n"))

    def figures(key: tuple, values: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *resampled_figures(values, zlib.crc32(repr([str(k) for k in key]).encode()))]])

    return counted.groupBy(*group).applyInPandas(figures, f"year int, design_type string, benefit_type string, {_FIGURES}")


def mental_health_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain the mental-health comparison of standardized designs is."""
    return design_confidence(plan_responses(spark, data_dir))


def _figures_sql(kind: str) -> str:
    benefit = _first_benefit(kind)
    return f"""SELECT year, {Q.text('plan', 'design_type')} AS design_type, '{kind}' AS benefit_type,
  coalesce({Q.flag(benefit, 'covered')}, false) AS covered, {Q.num(_first_in_network(benefit), 'copay_amount')} AS copay FROM lp"""


# The figures themselves; their intervals depend on random draws.
DESIGN_FIGURES_SQL = f"""
WITH {_LATEST_PLANS}, services AS ({' UNION ALL '.join(map(_figures_sql, MENTAL_HEALTH_TYPES))})
SELECT year, design_type, benefit_type, count(*) AS n_plans, avg(covered::int) AS covered_share, avg(copay) FILTER (covered) AS mean_copay
FROM services WHERE design_type IN {STANDARD_DESIGNS} GROUP BY ALL
"""
