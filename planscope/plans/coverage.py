"""Mental-health and benefit coverage analysis of the plans collected.

The core question: among plans, and among standardized designs, how many
cover each mental-health and substance-use service, and at what cost.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions import plan_fields as PF
from planscope.functions.codes import (
    IN_NETWORK, INDIVIDUAL, MENTAL_HEALTH_TYPES, MH_INPATIENT, MH_OUTPATIENT, NOT_COVERED, OUT_OF_NETWORK,
    PRIMARY_CARE, STANDARD_DESIGNS, SUD_INPATIENT, SUD_OUTPATIENT,
)
from planscope.operators import flatten as FL
from planscope.operators.ordered import rank_and_running_sum
from planscope.operators.responses import COLLECTION, PAGE, explode_plans, null_safe_join
from planscope.operators.versions import exact_median, latest_offers, latest_plans
from planscope.plans import sql_fragments as Q
from planscope.plans.tables import BENEFIT_ROWS_SQL, benefits_table, page_plans
from planscope.sources.tables import plan_responses


def mental_health_rows(benefits: DataFrame) -> DataFrame:
    """Benefit rows of the four mental-health and substance-use types (exact match)."""
    return benefits.where(F.col("benefit_type").isin(*MENTAL_HEALTH_TYPES))


def standard_design_rows(plans: DataFrame, column: str = "design_type") -> DataFrame:
    """Rows whose design type is exactly one of DESIGN1 to DESIGN5."""
    return plans.where(F.col(column).isin(*STANDARD_DESIGNS))


def rows_of_plan(df: DataFrame, plan_id, column: str = "plan_id") -> DataFrame:
    """Rows of one plan id (exact match)."""
    return df.where(F.col(column) == F.lit(plan_id))


def mental_health_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit rows of the mental-health and substance-use services."""
    return mental_health_rows(benefits_table(plan_responses(spark, data_dir)))


def standard_design_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows of the chosen pages with a standardized design."""
    pages = page_plans(plan_responses(spark, data_dir), lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.text(p, "name").alias("plan_name"), J.num(p, "premium").alias("premium"),
        J.text(p, "metal_level").alias("metal_level"), J.text(p, "design_type").alias("design_type")))
    rows = explode_plans(pages.select(*PAGE, "plans")).select(*COLLECTION, "position", "plan.*")
    return standard_design_rows(rows)


def plan_by_id(spark: SparkSession, data_dir: str, plan_id: str | None = None) -> DataFrame:
    """All benefit rows of one plan; by default the plan with the most rows (ties: smallest id)."""
    rows = benefits_table(plan_responses(spark, data_dir))
    if plan_id is not None:
        return rows_of_plan(rows, plan_id)
    top = (rows.where(F.col("plan_id").isNotNull()).groupBy("plan_id").count()
           .orderBy(F.desc("count"), F.asc("plan_id")).limit(1).select("plan_id"))
    return rows.join(F.broadcast(top), "plan_id", "left_semi").select(*rows.columns)


def mental_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among standardized-design plans: plans covering each mental-health service, and mean cost.

    Per request state, year, benefit type and network tier. Plan-level rows
    are reduced first to one row per plan and group, so the distinct counts
    need no separate distinct aggregation.
    """
    def payload(p):
        mh = F.filter(J.items(p, "benefits"), lambda b: F.coalesce(J.text_in(b, "type", MENTAL_HEALTH_TYPES), F.lit(False)))
        return F.struct(F.coalesce(J.text_in(p, "design_type", STANDARD_DESIGNS), F.lit(False)).alias("standard"),
                        J.get(p, "id").alias("id"), J.get(p, "name").alias("name"), J.get(p, "premium").alias("premium"),
                        F.transform(mh, FL.benefit_struct).alias("benefits"))
    pages = page_plans(plan_responses(spark, data_dir), payload)
    pages = pages.withColumn("plans", F.filter("plans", lambda p: p["standard"]))
    rows = FL.benefit_rows(pages)
    covered = F.col("covered") == F.lit(True)
    keys = ["state", "year", "benefit_type", "network_tier"]
    per_plan = rows.groupBy(*keys, "plan_id").agg(
        F.bool_or(covered).alias("any_covered"),
        F.sum(F.when(covered, F.col("copay"))).alias("copay_sum"),
        F.count(F.when(covered, F.col("copay"))).alias("copay_n"),
        F.sum(F.when(covered, F.col("coinsurance_rate"))).alias("coins_sum"),
        F.count(F.when(covered, F.col("coinsurance_rate"))).alias("coins_n"),
    )
    agg = per_plan.groupBy(*keys).agg(
        F.count_distinct("plan_id").alias("n_plans"),
        F.count_distinct(F.when(F.col("any_covered"), F.col("plan_id"))).alias("n_covered_plans"),
        (F.sum("copay_sum") / F.nullif(F.sum("copay_n"), F.lit(0))).alias("avg_copay"),
        (F.sum("coins_sum") / F.nullif(F.sum("coins_n"), F.lit(0))).alias("avg_coinsurance_rate"),
    )
    return agg


def _mh_payload(p):
    mh = PF.first_benefit(p, MH_OUTPATIENT)
    pc = PF.first_benefit(p, PRIMARY_CARE)
    mh_e, pc_e = PF.first_entry(mh), PF.first_entry(pc)
    return F.struct(
        J.text(p, "id").alias("plan_id"),
        J.num(mh_e, "copay_amount").alias("mh_copay"), J.num(pc_e, "copay_amount").alias("pc_copay"),
        J.num(mh_e, "coinsurance_rate").alias("mh_coinsurance"), J.num(pc_e, "coinsurance_rate").alias("pc_coinsurance"),
    )


def mental_health_parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose in-network outpatient mental-health cost sharing exceeds primary care's."""
    plans = latest_plans(plan_responses(spark, data_dir), _mh_payload, carry=()).select(
        "year", "plan_id", "plan.mh_copay", "plan.pc_copay", "plan.mh_coinsurance", "plan.pc_coinsurance")
    copay_gap = F.coalesce(F.col("mh_copay") > F.col("pc_copay"), F.lit(False))
    coins_gap = F.coalesce(F.col("mh_coinsurance") > F.col("pc_coinsurance"), F.lit(False))
    return (plans.withColumn("copay_gap", copay_gap).withColumn("coinsurance_gap", coins_gap)
            .where(F.col("copay_gap") | F.col("coinsurance_gap")))


def mental_health_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plans per state and year covering all four mental-health services."""
    def payload(p):
        covered = F.filter(PF.benefits(p), lambda b: (J.flag(b, "covered") == F.lit(True))
                           & J.text(b, "type").isin(*MENTAL_HEALTH_TYPES))
        return F.struct(J.text(p, "id").alias("plan_id"),
                        F.array_size(F.array_distinct(F.transform(covered, lambda b: J.text(b, "type")))).alias("n_types"))
    plans = latest_plans(plan_responses(spark, data_dir), payload)
    n = F.coalesce("plan.n_types", F.lit(0))  # a plan without a benefits array covers none
    return (plans.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_plans"), F.count_if(n == 4).alias("n_all_four"), F.count_if(n == 0).alias("n_none"))
        .withColumn("share_all_four", F.col("n_all_four") / F.col("n_plans")))


def mental_health_cost_by_metal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical in-network cost sharing of each mental-health service by metal level and year."""
    def entry(c):
        return F.struct(J.text(c, "network_tier").alias("tier"), J.num(c, "copay_amount").alias("copay"),
                        J.num(c, "coinsurance_rate").alias("coinsurance_rate"))

    def payload(p):
        bens = F.filter(PF.benefits(p), lambda b: (J.flag(b, "covered") == F.lit(True))
                        & J.text(b, "type").isin(*MENTAL_HEALTH_TYPES))
        bens = F.transform(bens, lambda b: F.struct(J.text(b, "type").alias("benefit_type"),
                                                    F.transform(PF.entries(b), entry).alias("entries")))
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "metal_level").alias("metal_level"), bens.alias("benefits"))
    plans = latest_plans(plan_responses(spark, data_dir), payload)
    rows = (plans.select("year", "plan_id", F.col("plan.metal_level").alias("metal_level"), F.explode("plan.benefits").alias("b"))
            .select("year", "plan_id", "metal_level", "b.benefit_type", F.explode("b.entries").alias("e"))
            .where(F.col("e.tier") == F.lit(IN_NETWORK))
            .select("year", "plan_id", "metal_level", "benefit_type", "e.copay", "e.coinsurance_rate"))
    keys = ["year", "metal_level", "benefit_type"]
    agg = rows.groupBy(*keys).agg(F.count_distinct("plan_id").alias("n_plans"), F.count(F.lit(1)).alias("n_entries"),
                                  F.avg("coinsurance_rate").alias("avg_coinsurance_rate"))
    med = exact_median(rows, keys, "copay", "median_copay")
    out = null_safe_join(agg, med, keys, "left")
    return out.select(*keys, "n_plans", "n_entries", "median_copay", "avg_coinsurance_rate")


def benefit_coverage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benefit type and year: plans that list it, plans that cover it, and the covering share."""
    def payload(p):
        bens = PF.benefits(p)
        listed = F.array_distinct(F.filter(F.transform(bens, lambda b: J.text(b, "type")), lambda t: t.isNotNull()))
        cov = F.array_distinct(F.filter(F.transform(bens, lambda b: F.when(J.flag(b, "covered") == F.lit(True), J.text(b, "type"))),
                                        lambda t: t.isNotNull()))
        return F.struct(J.text(p, "id").alias("plan_id"), (F.coalesce(F.array_size(bens), F.lit(0)) > 0).alias("has_benefits"),
                        listed.alias("listed"), cov.alias("covered"))
    plans = latest_plans(plan_responses(spark, data_dir), payload, carry=())
    per_year = plans.groupBy("year").agg(F.count_if("plan.has_benefits").alias("n_plans_year"))
    typed = plans.select("year", F.explode("plan.listed").alias("benefit_type"),
                         F.col("plan.covered").alias("cov"))
    agg = typed.groupBy("year", "benefit_type").agg(
        F.count(F.lit(1)).alias("n_listing"),
        F.count_if(F.array_contains("cov", F.col("benefit_type"))).alias("n_covering"))
    out = agg.join(per_year, "year", "left")
    return out.select("year", "benefit_type", "n_listing", "n_covering", "n_plans_year",
                      (F.col("n_covering") / F.col("n_plans_year")).alias("share_covering"))


def out_of_network_mental_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan type and year, the share of plans paying outpatient mental-health care out of network."""
    def payload(p):
        mh = PF.first_benefit(p, MH_OUTPATIENT)
        oon = F.exists(PF.entries(mh), lambda c: (J.text(c, "network_tier") == F.lit(OUT_OF_NETWORK))
                       & ~F.coalesce(J.text(c, "display_string") == F.lit(NOT_COVERED), F.lit(False)))
        pays = (J.flag(mh, "covered") == F.lit(True)) & F.coalesce(oon, F.lit(False))
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "type").alias("plan_type"),
                        mh.isNotNull().alias("has_mh"), F.coalesce(pays, F.lit(False)).alias("pays_oon"))
    plans = latest_plans(plan_responses(spark, data_dir), payload, carry=()).where("plan.has_mh")
    return (plans.groupBy("year", F.col("plan.plan_type").alias("plan_type"))
            .agg(F.count(F.lit(1)).alias("n_plans"), F.count_if("plan.pays_oon").alias("n_oon"))
            .withColumn("share_oon", F.col("n_oon") / F.col("n_plans")))


def mental_health_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plan and year with the in-network cost text of each mental-health service."""
    cols = {"mh_outpatient": MH_OUTPATIENT, "mh_inpatient": MH_INPATIENT,
            "sud_outpatient": SUD_OUTPATIENT, "sud_inpatient": SUD_INPATIENT}

    def payload(p):
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "metal_level").alias("metal_level"),
                        J.text(p, "design_type").alias("design_type"),
                        *[J.text(PF.first_entry(PF.first_benefit(p, t)), "display_string").alias(n) for n, t in cols.items()])
    plans = latest_plans(plan_responses(spark, data_dir), payload, carry=())
    return plans.select("year", "plan_id", "plan.metal_level", "plan.design_type", *[f"plan.{n}" for n in cols])


def affordable_mental_health_plans(spark: SparkSession, data_dir: str, max_copay: float = 30.0) -> DataFrame:
    """Per county and year, the cheapest offer whose outpatient mental-health visit is affordable.

    Affordable: the first outpatient mental-health benefit is covered and its
    first in-network entry has a numeric copay at most ``max_copay`` and a
    coinsurance rate of 0.
    """
    def payload(p):
        mh = PF.first_benefit(p, MH_OUTPATIENT)
        e = PF.first_entry(mh)
        copay, rate = J.num(e, "copay_amount"), J.num(e, "coinsurance_rate")
        ok = (J.flag(mh, "covered") == F.lit(True)) & (copay <= F.lit(max_copay)) & (rate == F.lit(0.0))
        return F.struct(J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium"),
                        copay.alias("mh_copay"), F.coalesce(ok, F.lit(False)).alias("ok"))
    offers = latest_offers(plan_responses(spark, data_dir), payload, carry=())
    q = offers.where(F.col("plan.premium").isNotNull() & F.col("plan.ok"))
    best = F.min_by(F.struct("plan_id", "plan.premium", "plan.mh_copay"), F.struct("plan.premium", "plan_id"))
    return (q.groupBy("countyfips", "year").agg(F.count(F.lit(1)).cast("int").alias("n_qualifying"), best.alias("b"))
            .select("countyfips", "year", "n_qualifying", "b.plan_id", "b.premium", "b.mh_copay"))


_MH_LIST = ", ".join(f"'{t}'" for t in MENTAL_HEALTH_TYPES)
_DESIGN_LIST = ", ".join(f"'{d}'" for d in STANDARD_DESIGNS)

MENTAL_HEALTH_BENEFITS_SQL = f"SELECT * FROM ({BENEFIT_ROWS_SQL}) WHERE benefit_type IN ({_MH_LIST})"

PLAN_BY_ID_SQL = f"""
WITH b AS ({BENEFIT_ROWS_SQL}),
top AS (SELECT plan_id FROM b WHERE plan_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, plan_id LIMIT 1)
SELECT * FROM b WHERE plan_id = (SELECT plan_id FROM top)
"""

STANDARD_DESIGN_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}
SELECT * FROM (
  SELECT {Q.COLL}, position, {Q.text('plan', 'id')} AS plan_id, {Q.text('plan', 'name')} AS plan_name,
         {Q.num('plan', 'premium')} AS premium, {Q.text('plan', 'metal_level')} AS metal_level,
         {Q.text('plan', 'design_type')} AS design_type FROM page_plans)
WHERE design_type IN ({_DESIGN_LIST})
"""

MENTAL_HEALTH_REPORT_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
std AS (SELECT * FROM page_plans WHERE {Q.text('plan', 'design_type')} IN ({_DESIGN_LIST})),
{Q.children_cte("std", "bens", "plan", "benefits", "ben")},
{Q.children_cte("bens", "entries", "ben", "cost_sharings", "cs")},
r AS (SELECT state, year, {Q.text('plan', 'id')} AS plan_id, {Q.text('ben', 'type')} AS benefit_type,
             {Q.flag('ben', 'covered')} AS covered, {Q.text('cs', 'network_tier')} AS network_tier,
             {Q.num('cs', 'copay_amount')} AS copay, {Q.num('cs', 'coinsurance_rate')} AS coinsurance_rate
      FROM entries)
SELECT state, year, benefit_type, network_tier, count(DISTINCT plan_id) AS n_plans,
       count(DISTINCT plan_id) FILTER (WHERE covered) AS n_covered_plans,
       avg(copay) FILTER (WHERE covered) AS avg_copay,
       avg(coinsurance_rate) FILTER (WHERE covered) AS avg_coinsurance_rate
FROM r WHERE benefit_type IN ({_MH_LIST}) GROUP BY ALL
"""

_LATEST_PLANS = f"""{Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lp", "year, plan_id")}"""


def _first_benefit(t: str) -> str:
    return f"list_filter(json_extract(plan, '$.benefits[*]'), lambda b: {Q.text('b', 'type')} = '{t}')[1]"


def _first_in_network(b: str) -> str:
    return f"list_filter(json_extract({b}, '$.cost_sharings[*]'), lambda c: {Q.text('c', 'network_tier')} = '{IN_NETWORK}')[1]"


def mental_health_benefit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mental-health services whose coverage or in-network cost text differs from the year before, per plan.

    Only plans offered in both years are compared; a service that a plan doesn't list has null values.
    """
    def terms(b, benefit_type):
        return F.struct(F.lit(benefit_type).alias("benefit_type"), J.flag(b, "covered").alias("covered"),
                        J.text(PF.first_entry(b), "display_string").alias("cost"))

    plans = latest_plans(plan_responses(spark, data_dir), lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), PF.of_first_benefits(p, MENTAL_HEALTH_TYPES, terms).alias("terms")), carry=())
    by_year = Window.partitionBy("plan_id").orderBy("year")
    both = plans.select("year", "plan_id", "plan.terms", F.lag(F.struct("year", "plan.terms")).over(by_year).alias("before"))
    rows = both.where(F.col("before.year") == F.col("year") - 1).select(
        "year", "plan_id", F.explode(F.arrays_zip(F.col("before.terms").alias("b"), F.col("terms").alias("a"))).alias("t"))
    same = F.col("t.b").eqNullSafe(F.col("t.a"))
    return rows.where(~same).select(
        "year", "plan_id", "t.a.benefit_type", F.col("t.b.covered").alias("covered_before"), F.col("t.a.covered").alias("covered_after"),
        F.col("t.b.cost").alias("cost_before"), F.col("t.a.cost").alias("cost_after"))


def yearly_mental_health_cost(spark: SparkSession, data_dir: str, visits: int = 52, price: float = 150.0) -> DataFrame:
    """Yearly cost of each offer for a person in regular therapy: premiums plus what the visits cost them.

    The person pays the deductible first where the plan says so, then copay and coinsurance, never more than the
    out-of-pocket maximum. Offers that don't cover the visits, or lack one of these amounts, are left out.
    ``cost_rank`` is 1 for the cheapest offers of a county and year.
    """
    def payload(p):
        b = PF.first_benefit(p, MH_OUTPATIENT)
        e = PF.first_entry(b)
        own = dict(network_tier=IN_NETWORK, family_cost=INDIVIDUAL)
        return F.struct(
            J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium"), J.flag(b, "covered").alias("covered"),
            J.num(e, "copay_amount").alias("copay"), J.num(e, "coinsurance_rate").alias("rate"),
            F.coalesce(J.text(e, "display_string"), F.lit("")).alias("display"),
            PF.max_amount(J.items(p, "deductibles"), **own).alias("deductible"), PF.max_amount(J.items(p, "moops"), **own).alias("moop"))

    offers = latest_offers(plan_responses(spark, data_dir), payload, carry=()).select("countyfips", "year", "plan.*")
    offers = offers.where(F.col("covered") & (F.col("display") != NOT_COVERED)).dropna(subset=["premium", "copay", "rate", "deductible", "moop"])
    billed = F.lit(visits * price)
    before = F.when(F.lower("display").contains("after deductible"), F.least("deductible", billed)).otherwise(0.0)
    care = F.least("moop", before + (billed - before) * F.least(F.lit(1.0), F.col("copay") / price + F.col("rate")))
    costs = offers.select("countyfips", "year", "plan_id", "premium", F.round(care, 2).alias("care_cost"),
                          F.round(12 * F.col("premium") + care, 2).alias("yearly_cost"))
    # Ranks come from counts per distinct cost, so a county with very many offers isn't sorted in one task.
    keys = ["countyfips", "year"]
    counts = costs.groupBy(*keys, "yearly_cost").agg(F.count(F.lit(1)).alias("n"))
    ranks = rank_and_running_sum(counts, keys, "yearly_cost", "n", "place", "reached").select(
        *keys, "yearly_cost", (F.col("reached") - F.col("n") + 1).cast("int").alias("cost_rank"))
    return null_safe_join(costs, ranks, [*keys, "yearly_cost"]).select(*costs.columns, "cost_rank")



MENTAL_HEALTH_PARITY_GAPS_SQL = f"""
WITH {_LATEST_PLANS},
v AS (SELECT year, plan_id, {_first_in_network(_first_benefit(MH_OUTPATIENT))} AS mh,
             {_first_in_network(_first_benefit(PRIMARY_CARE))} AS pc FROM lp),
n AS (SELECT year, plan_id, {Q.num('mh', 'copay_amount')} AS mh_copay, {Q.num('pc', 'copay_amount')} AS pc_copay,
             {Q.num('mh', 'coinsurance_rate')} AS mh_coinsurance, {Q.num('pc', 'coinsurance_rate')} AS pc_coinsurance FROM v)
SELECT *, coalesce(mh_copay > pc_copay, false) AS copay_gap, coalesce(mh_coinsurance > pc_coinsurance, false) AS coinsurance_gap
FROM n WHERE coalesce(mh_copay > pc_copay, false) OR coalesce(mh_coinsurance > pc_coinsurance, false)
"""

MENTAL_HEALTH_COVERAGE_BY_STATE_SQL = f"""
WITH {_LATEST_PLANS},
c AS (SELECT state, year, plan_id, length(list_distinct(list_transform(list_filter(
        json_extract(plan, '$.benefits[*]'),
        lambda b: {Q.flag('b', 'covered')} AND {Q.text('b', 'type')} IN ({_MH_LIST})), lambda b: {Q.text('b', 'type')}))) AS k
      FROM lp)
SELECT state, year, count(*) AS n_plans, count(*) FILTER (WHERE k = 4) AS n_all_four,
       count(*) FILTER (WHERE coalesce(k, 0) = 0) AS n_none, count(*) FILTER (WHERE k = 4) / count(*) AS share_all_four
FROM c GROUP BY ALL
"""

MENTAL_HEALTH_COST_PIVOT_SQL = f"""
WITH {_LATEST_PLANS}
SELECT year, plan_id, {Q.text('plan', 'metal_level')} AS metal_level, {Q.text('plan', 'design_type')} AS design_type,
       {Q.text(_first_in_network(_first_benefit(MH_OUTPATIENT)), 'display_string')} AS mh_outpatient,
       {Q.text(_first_in_network(_first_benefit(MH_INPATIENT)), 'display_string')} AS mh_inpatient,
       {Q.text(_first_in_network(_first_benefit(SUD_OUTPATIENT)), 'display_string')} AS sud_outpatient,
       {Q.text(_first_in_network(_first_benefit(SUD_INPATIENT)), 'display_string')} AS sud_inpatient
FROM lp
"""

MENTAL_HEALTH_COST_BY_METAL_SQL = f"""
WITH {_LATEST_PLANS},
{Q.children_cte("lp", "bens", "plan", "benefits", "ben")},
{Q.children_cte("bens", "entries", "ben", "cost_sharings", "cs")},
e AS (SELECT year, plan_id, {Q.text('plan', 'metal_level')} AS metal_level, {Q.text('ben', 'type')} AS benefit_type,
             {Q.num('cs', 'copay_amount')} AS copay, {Q.num('cs', 'coinsurance_rate')} AS coinsurance_rate
      FROM entries WHERE {Q.flag('ben', 'covered')} AND {Q.text('ben', 'type')} IN ({_MH_LIST})
        AND {Q.text('cs', 'network_tier')} = '{IN_NETWORK}')
SELECT year, metal_level, benefit_type, count(DISTINCT plan_id) AS n_plans, count(*) AS n_entries,
       median(copay) AS median_copay, avg(coinsurance_rate) AS avg_coinsurance_rate
FROM e GROUP BY ALL
"""

BENEFIT_COVERAGE_RATES_SQL = f"""
WITH {_LATEST_PLANS},
{Q.children_cte("lp", "bens", "plan", "benefits", "ben")},
t AS (SELECT year, plan_id, {Q.text('ben', 'type')} AS benefit_type, bool_or(coalesce({Q.flag('ben', 'covered')}, false)) AS cov
      FROM bens GROUP BY ALL),
py AS (SELECT year, count(*) FILTER (WHERE json_array_length(plan, '$.benefits') > 0
                                      AND json_type(plan, '$.benefits') = 'ARRAY') AS n_plans_year FROM lp GROUP BY 1)
SELECT t.year, benefit_type, count(*) AS n_listing, count(*) FILTER (WHERE cov) AS n_covering, n_plans_year,
       count(*) FILTER (WHERE cov) / n_plans_year AS share_covering
FROM t JOIN py USING (year) WHERE benefit_type IS NOT NULL GROUP BY t.year, benefit_type, n_plans_year
"""

OUT_OF_NETWORK_MENTAL_HEALTH_SQL = f"""
WITH {_LATEST_PLANS},
m AS (SELECT year, plan_id, {Q.text('plan', 'type')} AS plan_type, {_first_benefit(MH_OUTPATIENT)} AS mh FROM lp),
o AS (SELECT year, plan_id, plan_type, coalesce({Q.flag('mh', 'covered')}, false) AND coalesce(len(list_filter(
        json_extract(mh, '$.cost_sharings[*]'),
        lambda c: {Q.text('c', 'network_tier')} = '{OUT_OF_NETWORK}'
                  AND {Q.text('c', 'display_string')} IS DISTINCT FROM '{NOT_COVERED}')) > 0, false) AS pays
      FROM m WHERE mh IS NOT NULL)
SELECT year, plan_type, count(*) AS n_plans, count(*) FILTER (WHERE pays) AS n_oon,
       count(*) FILTER (WHERE pays) / count(*) AS share_oon
FROM o GROUP BY ALL
"""

AFFORDABLE_MENTAL_HEALTH_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lo", "countyfips, year, plan_id")},
m AS (SELECT countyfips, year, plan_id, {Q.num('plan', 'premium')} AS premium, {_first_benefit(MH_OUTPATIENT)} AS mh FROM lo),
e AS (SELECT *, {_first_in_network('mh')} AS ent FROM m),
q AS (SELECT countyfips, year, plan_id, premium, {Q.num('ent', 'copay_amount')} AS mh_copay FROM e
      WHERE premium IS NOT NULL AND {Q.flag('mh', 'covered')} AND {Q.num('ent', 'copay_amount')} <= 30
        AND {Q.num('ent', 'coinsurance_rate')} = 0)
SELECT countyfips, year, CAST(count(*) AS INTEGER) AS n_qualifying,
       arg_min(plan_id, (premium, plan_id)) AS plan_id, min(premium) AS premium,
       arg_min(mh_copay, (premium, plan_id)) AS mh_copay
FROM q GROUP BY ALL
"""


def mental_health_cost_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, plan year and issuer: how its plans cover outpatient mental-health visits.

    Over latest plan versions (state of the latest version): plans, plans
    whose first outpatient mental-health benefit is covered, plans among
    those with no in-network coinsurance, and the exact median in-network
    copay of the covered ones.
    """
    def payload(p):
        mh = PF.first_benefit(p, MH_OUTPATIENT)
        e = PF.first_entry(mh)
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(J.get(p, "issuer"), "id").alias("issuer_id"),
                        (J.flag(mh, "covered") == F.lit(True)).alias("covered"),
                        J.num(e, "copay_amount").alias("copay"), J.num(e, "coinsurance_rate").alias("rate"))
    plans = latest_plans(plan_responses(spark, data_dir), payload).select(
        "state", "year", "plan_id", "plan.issuer_id", F.coalesce("plan.covered", F.lit(False)).alias("covered"),
        "plan.copay", "plan.rate")
    keys = ["state", "year", "issuer_id"]
    agg = plans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_plans"), F.count_if("covered").alias("n_covering"),
        F.count_if(F.col("covered") & (F.col("rate") == 0)).alias("n_no_coinsurance"))
    med = exact_median(plans.where("covered"), keys, "copay", "median_copay")
    return null_safe_join(agg, med, keys, "left").select(*keys, "n_plans", "n_covering", "n_no_coinsurance", "median_copay")


MENTAL_HEALTH_COST_BY_ISSUER_SQL = f"""
WITH {_LATEST_PLANS},
m AS (SELECT state, year, plan_id, {Q.text("json_extract(plan, '$.issuer')", 'id')} AS issuer_id,
             {_first_benefit(MH_OUTPATIENT)} AS mh FROM lp),
e AS (SELECT *, coalesce({Q.flag('mh', 'covered')}, false) AS covered, {_first_in_network('mh')} AS ent FROM m),
v AS (SELECT state, year, plan_id, issuer_id, covered, {Q.num('ent', 'copay_amount')} AS copay,
             {Q.num('ent', 'coinsurance_rate')} AS rate FROM e)
SELECT state, year, issuer_id, count(*) AS n_plans, count(*) FILTER (WHERE covered) AS n_covering,
       count(*) FILTER (WHERE covered AND rate = 0) AS n_no_coinsurance,
       median(copay) FILTER (WHERE covered) AS median_copay
FROM v GROUP BY ALL
"""
