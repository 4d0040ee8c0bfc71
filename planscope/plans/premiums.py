"""Premium, deductible and market analysis over the latest version of each offer.

An offer is a plan at a county in a plan year; its latest version is taken
across ZIP codes and runs. Per-county windows are bounded by the plans sold in
one county; state-wide medians count distinct values before sorting.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions import plan_fields as PF
from planscope.functions.codes import (
    COMBINED_DEDUCTIBLE, DRUG_DEDUCTIBLE, FAMILY, IN_NETWORK, INDIVIDUAL, MEDICAL_DEDUCTIBLE, SILVER,
)
from planscope.operators.responses import PLACE, null_safe_join
from planscope.operators.versions import (
    exact_median, good_plan_rows, latest, latest_offers, latest_plans, without_copies,
)
from planscope.plans import sql_fragments as Q
from planscope.session import shared_folder
from planscope.sources.tables import plan_responses


def offer_payload(p: Column) -> Column:
    return F.struct(
        J.text(p, "id").alias("plan_id"), J.text(p, "name").alias("plan_name"),
        J.num(p, "premium").alias("premium"), J.text(p, "metal_level").alias("metal_level"),
        J.text(p, "design_type").alias("design_type"),
    )


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    o = latest_offers(plan_responses(spark, data_dir), offer_payload)
    return o.select("countyfips", "year", "plan_id", "state", "plan.plan_name", "plan.premium", "plan.metal_level")


def search_plans(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = 25) -> DataFrame:
    """One page of each place's current plans by premium, as the search service orders them.

    The rank filter lets Spark cut each place to ``offset + limit`` rows
    before the window's shuffle.
    """
    rows = good_plan_rows(plan_responses(spark, data_dir), offer_payload)
    cur = latest(rows, [*PLACE, "plan_id"]).select(*PLACE, "plan_id", "plan.plan_name", "plan.premium")
    w = Window.partitionBy(*PLACE).orderBy(F.col("premium").asc_nulls_last(), F.col("plan_id").asc())
    ranked = cur.withColumn("rank", F.row_number().over(w))
    return (ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
            .select(*PLACE, "rank", "plan_id", "plan_name", "premium"))


def state_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers and mean premium by state, year and metal level, with subtotals and a grand total."""
    o = _offers(spark, data_dir)
    g = (o.rollup("state", "year", "metal_level")
         .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_offers"),
              F.count_distinct("plan_id").alias("n_plans"), F.avg("premium").alias("avg_premium")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return g.select(level.cast("int").alias("level"), "state", "year", "metal_level", "n_offers", "n_plans", "avg_premium")


def premium_stats_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact premium distribution per state, year and metal level."""
    o = _offers(spark, data_dir).where(F.col("premium").isNotNull())
    keys = ["state", "year", "metal_level"]
    agg = o.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_offers"), F.min("premium").alias("min_premium"),
                               F.max("premium").alias("max_premium"), F.avg("premium").alias("avg_premium"))
    med = exact_median(o, keys, "premium", "median_premium")
    return null_safe_join(agg, med, keys, "left").select(
        *keys, "n_offers", "min_premium", "median_premium", "max_premium", "avg_premium")


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers whose premium is extreme for their state, year and metal level (robust z-score)."""
    o = _offers(spark, data_dir).where(F.col("premium").isNotNull())
    keys = ["state", "year", "metal_level"]
    med = exact_median(o, keys, "premium", "median_premium")
    with_m = null_safe_join(o, med, keys, "left").withColumn("dev", F.abs(F.col("premium") - F.col("median_premium")))
    mad = exact_median(with_m, keys, "dev", "mad")
    s = null_safe_join(with_m, mad, keys, "left").where(F.col("mad") > 0)
    s = s.withColumn("score", F.lit(0.6745) * (F.col("premium") - F.col("median_premium")) / F.col("mad"))
    return s.where(F.abs("score") > 3.5).select(
        "countyfips", "state", "year", "metal_level", "plan_id", "premium", "median_premium", "score")


def second_lowest_silver_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark premium per county and year: the second-lowest distinct silver premium.

    Built from aggregates only (lowest, then lowest above it), so a county
    with very many offers is combined map-side instead of sorted in one task.
    """
    o = _offers(spark, data_dir).where((F.col("metal_level") == SILVER) & F.col("premium").isNotNull())
    keys = ["countyfips", "year"]
    low = o.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_silver"), F.min("premium").alias("lowest_premium"))
    above = o.join(low, keys).where(F.col("premium") > F.col("lowest_premium"))
    bench = above.groupBy(*keys).agg(F.min_by(F.struct("premium", "plan_id"), F.struct("premium", "plan_id")).alias("b"))
    return low.join(bench, keys, "left").select(*keys, "n_silver", "lowest_premium",
                                                F.col("b.premium").alias("benchmark_premium"),
                                                F.col("b.plan_id").alias("benchmark_plan_id"))


def cheapest_plans_per_county(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` cheapest offers per county, year and metal level."""
    o = _offers(spark, data_dir).where(F.col("premium").isNotNull())
    w = Window.partitionBy("countyfips", "year", "metal_level").orderBy("premium", "plan_id")
    return (o.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("countyfips", "year", "metal_level", "rank", "plan_id", "plan_name", "premium"))


def premium_rank_within_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense premium rank of every offer within its county, year and metal level.

    The dense rank is the rank of the offer's premium among the group's
    distinct premiums, counted per block of premium values and carried
    between blocks; group sizes and minimums are plain aggregates.
    """
    from planscope.operators.ordered import rank_and_running_sum
    o = _offers(spark, data_dir).where(F.col("premium").isNotNull())
    keys = ["countyfips", "year", "metal_level"]
    values = o.groupBy(*keys, "premium").agg(F.count(F.lit(1)).alias("__c"))
    ranks = rank_and_running_sum(values, keys, "premium", "__c", "dense_rank", "__cum").drop("__c", "__cum")
    groups = o.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_in_group"), F.min("premium").alias("__min"))
    out = null_safe_join(null_safe_join(o, ranks, [*keys, "premium"], "inner"), groups, keys, "inner")
    return out.select("countyfips", "year", "plan_id", "metal_level", "premium", "dense_rank", "n_in_group",
                      F.try_divide("premium", "__min").alias("pct_of_min"))


def year_over_year_premium_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium change of offers present in consecutive plan years in the same county."""
    o = _offers(spark, data_dir).where(F.col("premium").isNotNull()).select("countyfips", "plan_id", "year", "premium")
    prev = o.select("countyfips", "plan_id", (F.col("year") + 1).alias("year"), F.col("premium").alias("prev_premium"))
    j = o.join(prev, ["countyfips", "plan_id", "year"])
    return j.select("countyfips", "plan_id", "year", "prev_premium", "premium",
                    (F.try_divide(F.col("premium") - F.col("prev_premium"), F.col("prev_premium")) * 100).alias("change_pct"))


def plan_churn_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and year: plans new, continuing and dropped against the previous year."""
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: J.text(p, "id"))
    sets = rows.where(F.col("plan").isNotNull()).select("countyfips", "year", F.col("plan").alias("plan_id")).distinct()
    cur = sets.withColumn("cur", F.lit(True))
    prev = sets.select("countyfips", (F.col("year") + 1).alias("year"), "plan_id").withColumn("prev", F.lit(True))
    both = cur.join(prev, ["countyfips", "year", "plan_id"], "full_outer")
    agg = both.groupBy("countyfips", "year").agg(
        F.count_if(F.col("cur").isNotNull()).alias("n_plans"),
        F.count_if(F.col("cur").isNotNull() & F.col("prev").isNull()).alias("n_new"),
        F.count_if(F.col("cur").isNotNull() & F.col("prev").isNotNull()).alias("n_continuing"),
        F.count_if(F.col("cur").isNull()).alias("n_dropped"),
        F.count_if(F.col("prev").isNotNull()).alias("n_prev"))
    return agg.where((F.col("n_plans") > 0) & (F.col("n_prev") > 0)).drop("n_prev")


OFFER = [*PLACE, "plan_id"]


def premium_versions(responses: DataFrame) -> DataFrame:
    """Premium of every version of every offer (copies included), with its version order."""
    rows = good_plan_rows(responses, lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium")))
    return rows.select(*PLACE, "plan.plan_id", "plan.premium", "fetched_at", "response_id", "position").where(
        F.col("plan_id").isNotNull())


def offer_periods(versions: DataFrame) -> DataFrame:
    """Periods of unchanged premium per offer from its versions (copies are skipped).

    A period starts at the first version and at each version whose premium
    differs from the previous one (null equals null). Previous versions and
    period numbers are found per fetch day and carried between days.
    """
    from planscope.operators.ordered import previous_by, running_sum_by
    order = ["fetched_at", "response_id", "position"]
    day = F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000))
    v = previous_by(versions, OFFER, order, F.struct("response_id", "position", "premium"), "__prev", day)
    copy = (F.col("__prev.response_id") == F.col("response_id")) & (F.col("__prev.position") == F.col("position"))
    v = v.where(~F.coalesce(copy, F.lit(False)))
    start = F.col("__prev").isNull() | ~F.col("__prev.premium").eqNullSafe(F.col("premium"))
    v = running_sum_by(v, OFFER, order, start.cast("int"), "__period", day)
    periods = v.groupBy(*OFFER, "__period").agg(
        F.min("fetched_at").alias("valid_from"),
        F.min_by("premium", F.struct(*order)).alias("premium"),
        F.count(F.lit(1)).cast("int").alias("n_versions"))
    pw = Window.partitionBy(*OFFER).orderBy("__period")
    out = periods.withColumn("valid_to", F.lead("valid_from").over(pw))
    return out.select(*OFFER, "valid_from", "premium", "valid_to", F.col("valid_to").isNull().alias("is_current"), "n_versions")


def plan_offer_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated premium history per offer, kept in the store ``out_dir``: one row per period of unchanged premium."""
    return HistoryStore(spark, out_dir or shared_folder(spark, "offer-history")).merge(plan_responses(spark, data_dir))


class HistoryStore:
    """Stored premium history: the versions seen so far, merged run by run.

    Versions are kept (not only periods) so a late version that falls inside
    a stored period splits it correctly. Each merge writes a new numbered
    version of the store; periods are derived on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        from planscope.plans.incremental import OfferStore
        self._store = OfferStore(spark, root)
        self.spark = spark

    def merge(self, responses: DataFrame) -> DataFrame:
        new = premium_versions(responses).dropDuplicates([*OFFER, "response_id", "position"])
        cur = self._store.current()
        merged = new if cur is None else cur.unionByName(new).dropDuplicates([*OFFER, "response_id", "position"])
        merged.write.mode("errorifexists").parquet(self._store.next_path())
        return self.periods()

    def periods(self) -> DataFrame:
        return offer_periods(self._store.current())


def premium_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions of a county offer within a plan year whose premium changed.

    The previous version is found per fetch day and carried between days, so
    an offer fetched very often is not ordered in one task.
    """
    from planscope.operators.ordered import previous_by
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium")))
    v = rows.select("countyfips", "year", "plan.plan_id", "plan.premium", "fetched_at", "response_id", "position").where(
        F.col("plan_id").isNotNull() & F.col("premium").isNotNull())
    day = F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000))
    v = previous_by(v, ["countyfips", "year", "plan_id"], ["fetched_at", "response_id", "position"],
                    F.struct("premium", "fetched_at"), "prev", day)
    c = v.where(F.col("prev.premium") != F.col("premium"))
    return c.select("countyfips", "year", "plan_id", F.col("fetched_at").alias("first_new_at"),
                    F.col("prev.premium").alias("old_premium"), F.col("premium").alias("new_premium"),
                    (F.try_divide(F.col("premium") - F.col("prev.premium"), F.col("prev.premium")) * 100).alias("change_pct"),
                    F.col("prev.fetched_at").alias("last_old_at"))


def issuer_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: each issuer's plans, counties and share of the state's plans."""
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.text(J.get(p, "issuer"), "id").alias("issuer_id"),
        J.text(J.get(p, "issuer"), "name").alias("issuer_name")))
    r = without_copies(rows.select("response_id", "position", "state", "year", "countyfips", "plan.*"))
    keys = ["state", "year", "issuer_id"]
    per = r.groupBy(*keys).agg(F.count_distinct("plan_id").alias("n_plans"), F.count_distinct("countyfips").alias("n_counties"))
    names = (r.where(F.col("issuer_name").isNotNull()).groupBy(*keys, "issuer_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*keys).agg(F.min_by("issuer_name", F.struct(-F.col("n"), F.col("issuer_name"))).alias("issuer_name")))
    tot = r.groupBy("state", "year").agg(F.count_distinct("plan_id").alias("n_state"))
    out = null_safe_join(per, names, keys, "left").join(tot, ["state", "year"], "left")
    return out.select(*keys[:2], "issuer_id", "issuer_name", "n_plans", "n_counties",
                      F.try_divide("n_plans", "n_state").alias("share"))


def _deductible_plans(spark: SparkSession, data_dir: str, payload) -> DataFrame:
    return latest_plans(plan_responses(spark, data_dir), payload)


def deductible_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical in-network individual medical deductible per state, year and metal level."""
    def payload(p):
        d = PF.max_amount(J.items(p, "deductibles"), (COMBINED_DEDUCTIBLE, MEDICAL_DEDUCTIBLE),
                          network_tier=IN_NETWORK, family_cost=INDIVIDUAL)
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "metal_level").alias("metal_level"), d.alias("deductible"))
    plans = _deductible_plans(spark, data_dir, payload).select(
        "state", "year", "plan_id", "plan.metal_level", "plan.deductible").where(F.col("deductible").isNotNull())
    keys = ["state", "year", "metal_level"]
    agg = plans.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_plans"), F.min("deductible").alias("min_deductible"),
                                   F.max("deductible").alias("max_deductible"))
    med = exact_median(plans, keys, "deductible", "median_deductible")
    return null_safe_join(agg, med, keys, "left").select(
        *keys, "n_plans", "min_deductible", "median_deductible", "max_deductible")


DEDUCTIBLE_PIVOT_COLUMNS = {
    "combined_individual": (COMBINED_DEDUCTIBLE, INDIVIDUAL), "combined_family": (COMBINED_DEDUCTIBLE, FAMILY),
    "medical_individual": (MEDICAL_DEDUCTIBLE, INDIVIDUAL), "medical_family": (MEDICAL_DEDUCTIBLE, FAMILY),
    "drug_individual": (DRUG_DEDUCTIBLE, INDIVIDUAL), "drug_family": (DRUG_DEDUCTIBLE, FAMILY),
}


def deductible_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plan and year with in-network deductible amounts by type and family cost."""
    def payload(p):
        arr = J.items(p, "deductibles")
        cols = [J.num(PF.first_match(arr, network_tier=IN_NETWORK, type=t, family_cost=f), "amount").alias(n)
                for n, (t, f) in DEDUCTIBLE_PIVOT_COLUMNS.items()]
        return F.struct(J.text(p, "id").alias("plan_id"), arr.isNotNull().alias("has_deductibles"), *cols)
    plans = _deductible_plans(spark, data_dir, payload).where("plan.has_deductibles")
    return plans.select("year", "plan_id", *[f"plan.{n}" for n in DEDUCTIBLE_PIVOT_COLUMNS])


def moop_deductible_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose in-network individual deductible exceeds their out-of-pocket maximum."""
    def payload(p):
        kw = dict(network_tier=IN_NETWORK, family_cost=INDIVIDUAL)
        return F.struct(J.text(p, "id").alias("plan_id"), J.text(p, "metal_level").alias("metal_level"),
                        PF.max_amount(J.items(p, "deductibles"), **kw).alias("deductible"),
                        PF.max_amount(J.items(p, "moops"), **kw).alias("moop"))
    plans = _deductible_plans(spark, data_dir, payload).select("year", "plan_id", "plan.metal_level", "plan.deductible", "plan.moop")
    return plans.where(F.col("deductible") > F.col("moop"))


def approx_distinct_plans_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plans and distinct offers (county, ZIP, plan) per state and year."""
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: J.text(p, "id"))
    r = rows.where(F.col("plan").isNotNull())
    return r.groupBy("state", "year").agg(
        F.approx_count_distinct("plan", rsd).alias("approx_plans"),
        F.approx_count_distinct(F.struct("countyfips", "zipcode", "plan"), rsd).alias("approx_offers"))


def approx_premium_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile premiums per state, year and metal level."""
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: F.struct(
        J.num(p, "premium").alias("premium"), J.text(p, "metal_level").alias("metal_level")))
    r = without_copies(rows.select("response_id", "position", "state", "year", "plan.*")).where(F.col("premium").isNotNull())
    q = F.percentile_approx("premium", [0.1, 0.5, 0.9], accuracy)
    return (r.groupBy("state", "year", "metal_level").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "year", "metal_level", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))



_OFFERS = f"""{Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lo", "countyfips, year, plan_id")},
offers AS (SELECT countyfips, year, plan_id, state, {Q.text('plan', 'name')} AS plan_name,
                  {Q.num('plan', 'premium')} AS premium, {Q.text('plan', 'metal_level')} AS metal_level FROM lo)"""

SEARCH_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "cur", "countyfips, state, zipcode, year, plan_id")},
r AS (SELECT countyfips, state, zipcode, year, plan_id, {Q.text('plan', 'name')} AS plan_name,
             {Q.num('plan', 'premium')} AS premium FROM cur),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY countyfips, state, zipcode, year
                                        ORDER BY premium ASC NULLS LAST, plan_id) AS INTEGER) AS rank FROM r)
SELECT countyfips, state, zipcode, year, rank, plan_id, plan_name, premium FROM k WHERE rank <= 25
"""

STATE_YEAR_ROLLUP_SQL = f"""
WITH {_OFFERS}
SELECT CAST(CASE grouping(state, year, metal_level) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       state, year, metal_level, count(*) AS n_offers, count(DISTINCT plan_id) AS n_plans, avg(premium) AS avg_premium
FROM offers GROUP BY ROLLUP (state, year, metal_level)
"""

PREMIUM_STATS_BY_STATE_SQL = f"""
WITH {_OFFERS}
SELECT state, year, metal_level, count(*) AS n_offers, min(premium) AS min_premium, median(premium) AS median_premium,
       max(premium) AS max_premium, avg(premium) AS avg_premium
FROM offers WHERE premium IS NOT NULL GROUP BY ALL
"""

PREMIUM_OUTLIERS_SQL = f"""
WITH {_OFFERS},
o AS (SELECT * FROM offers WHERE premium IS NOT NULL),
m AS (SELECT state, year, metal_level, median(premium) AS m FROM o GROUP BY ALL),
d AS (SELECT o.*, m.m, abs(o.premium - m.m) AS dev FROM o JOIN m ON {Q.on('o', 'm', ['state', 'year', 'metal_level'])}),
mad AS (SELECT state, year, metal_level, median(dev) AS mad FROM d GROUP BY ALL),
s AS (SELECT d.*, 0.6745 * (d.premium - d.m) / mad.mad AS score FROM d JOIN mad ON {Q.on('d', 'mad', ['state', 'year', 'metal_level'])}
      WHERE mad.mad > 0)
SELECT countyfips, state, year, metal_level, plan_id, premium, m AS median_premium, score FROM s WHERE abs(score) > 3.5
"""

SECOND_LOWEST_SILVER_PREMIUM_SQL = f"""
WITH {_OFFERS},
s AS (SELECT *, dense_rank() OVER (PARTITION BY countyfips, year ORDER BY premium) AS dr
      FROM offers WHERE metal_level = 'Silver' AND premium IS NOT NULL)
SELECT countyfips, year, CAST(count(*) AS INTEGER) AS n_silver, min(premium) AS lowest_premium,
       min(premium) FILTER (WHERE dr = 2) AS benchmark_premium, min(plan_id) FILTER (WHERE dr = 2) AS benchmark_plan_id
FROM s GROUP BY ALL
"""

CHEAPEST_PLANS_PER_COUNTY_SQL = f"""
WITH {_OFFERS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY countyfips, year, metal_level ORDER BY premium, plan_id) AS INTEGER) AS rank
      FROM offers WHERE premium IS NOT NULL)
SELECT countyfips, year, metal_level, rank, plan_id, plan_name, premium FROM r WHERE rank <= 3
"""

PREMIUM_RANK_WITHIN_COUNTY_SQL = f"""
WITH {_OFFERS}
SELECT countyfips, year, plan_id, metal_level, premium,
       CAST(dense_rank() OVER (PARTITION BY countyfips, year, metal_level ORDER BY premium) AS INTEGER) AS dense_rank,
       CAST(count(*) OVER (PARTITION BY countyfips, year, metal_level) AS INTEGER) AS n_in_group,
       premium / min(premium) OVER (PARTITION BY countyfips, year, metal_level) AS pct_of_min
FROM offers WHERE premium IS NOT NULL
"""

YEAR_OVER_YEAR_PREMIUM_CHANGE_SQL = f"""
WITH {_OFFERS}, o AS (SELECT * FROM offers WHERE premium IS NOT NULL)
SELECT a.countyfips, a.plan_id, a.year, b.premium AS prev_premium, a.premium,
       (a.premium - b.premium) / b.premium * 100 AS change_pct
FROM o a JOIN o b ON a.countyfips = b.countyfips AND a.plan_id = b.plan_id AND b.year = a.year - 1
"""

PLAN_CHURN_BY_COUNTY_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
s AS (SELECT DISTINCT countyfips, year, {Q.text('plan', 'id')} AS plan_id FROM good_plans WHERE {Q.text('plan', 'id')} IS NOT NULL),
cy AS (SELECT DISTINCT countyfips, year FROM s)
SELECT cy.countyfips, cy.year,
       (SELECT count(*) FROM s WHERE s.countyfips = cy.countyfips AND s.year = cy.year) AS n_plans,
       (SELECT count(*) FROM s WHERE s.countyfips = cy.countyfips AND s.year = cy.year AND NOT EXISTS (
          SELECT 1 FROM s p WHERE p.countyfips = s.countyfips AND p.year = s.year - 1 AND p.plan_id = s.plan_id)) AS n_new,
       (SELECT count(*) FROM s WHERE s.countyfips = cy.countyfips AND s.year = cy.year AND EXISTS (
          SELECT 1 FROM s p WHERE p.countyfips = s.countyfips AND p.year = s.year - 1 AND p.plan_id = s.plan_id)) AS n_continuing,
       (SELECT count(*) FROM s p WHERE p.countyfips = cy.countyfips AND p.year = cy.year - 1 AND NOT EXISTS (
          SELECT 1 FROM s WHERE s.countyfips = p.countyfips AND s.year = p.year + 1 AND s.plan_id = p.plan_id)) AS n_dropped
FROM cy WHERE EXISTS (SELECT 1 FROM s p WHERE p.countyfips = cy.countyfips AND p.year = cy.year - 1)
"""

PLAN_OFFER_HISTORY_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
v AS (SELECT countyfips, state, zipcode, year, {Q.text('plan', 'id')} AS plan_id, {Q.num('plan', 'premium')} AS premium,
             fetched_at, response_id, position FROM good_plans WHERE {Q.text('plan', 'id')} IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(response_id) OVER w IS NULL OR lag(premium) OVER w IS DISTINCT FROM premium THEN 1 ELSE 0 END AS st
      FROM v WINDOW w AS (PARTITION BY countyfips, state, zipcode, year, plan_id ORDER BY fetched_at, response_id, position)),
p AS (SELECT *, sum(st) OVER (PARTITION BY countyfips, state, zipcode, year, plan_id
                              ORDER BY fetched_at, response_id, position ROWS UNBOUNDED PRECEDING) AS period FROM f),
g AS (SELECT countyfips, state, zipcode, year, plan_id, period, min(fetched_at) AS valid_from,
             arg_min(premium, (fetched_at, response_id, position)) AS premium, CAST(count(*) AS INTEGER) AS n_versions
      FROM p GROUP BY ALL)
SELECT countyfips, state, zipcode, year, plan_id, valid_from, premium,
       lead(valid_from) OVER (PARTITION BY countyfips, state, zipcode, year, plan_id ORDER BY period) AS valid_to,
       lead(valid_from) OVER (PARTITION BY countyfips, state, zipcode, year, plan_id ORDER BY period) IS NULL AS is_current,
       n_versions
FROM g
"""

PREMIUM_CORRECTIONS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
v AS (SELECT countyfips, year, {Q.text('plan', 'id')} AS plan_id, {Q.num('plan', 'premium')} AS premium,
             fetched_at, response_id, position FROM good_plans),
l AS (SELECT *, lag(premium) OVER w AS old_premium, lag(fetched_at) OVER w AS last_old_at
      FROM v WHERE plan_id IS NOT NULL AND premium IS NOT NULL
      WINDOW w AS (PARTITION BY countyfips, year, plan_id ORDER BY fetched_at, response_id, position))
SELECT countyfips, year, plan_id, fetched_at AS first_new_at, old_premium, premium AS new_premium,
       (premium - old_premium) / old_premium * 100 AS change_pct, last_old_at
FROM l WHERE old_premium <> premium
"""

ISSUER_MARKET_SHARE_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
r AS (SELECT state, year, countyfips, {Q.text('plan', 'id')} AS plan_id,
             {Q.text("json_extract(plan, '$.issuer')", 'id')} AS issuer_id,
             {Q.text("json_extract(plan, '$.issuer')", 'name')} AS issuer_name FROM good_plans),
per AS (SELECT state, year, issuer_id, count(DISTINCT plan_id) AS n_plans, count(DISTINCT countyfips) AS n_counties FROM r GROUP BY ALL),
nm AS (SELECT state, year, issuer_id, arg_min(issuer_name, (-n, issuer_name)) AS issuer_name FROM (
         SELECT state, year, issuer_id, issuer_name, count(*) AS n FROM r WHERE issuer_name IS NOT NULL GROUP BY ALL) GROUP BY ALL),
tot AS (SELECT state, year, count(DISTINCT plan_id) AS n_state FROM r GROUP BY ALL)
SELECT per.state, per.year, per.issuer_id, nm.issuer_name, n_plans, n_counties, n_plans / n_state AS share
FROM per LEFT JOIN nm ON {Q.on('per', 'nm', ['state', 'year', 'issuer_id'])}
         JOIN tot ON per.state = tot.state AND per.year = tot.year
"""

_LATEST = f"""{Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lp", "year, plan_id")}"""


def _max_amount_sql(arr_key: str, extra: str = "") -> str:
    return (f"list_max(list_transform(list_filter(json_extract(plan, '$.{arr_key}[*]'), lambda d: "
            f"{Q.text('d', 'network_tier')} = '{IN_NETWORK}' AND {Q.text('d', 'family_cost')} = '{INDIVIDUAL}' {extra}), "
            f"lambda d: {Q.num('d', 'amount')}))")


DEDUCTIBLE_SUMMARY_SQL = f"""
WITH {_LATEST},
d AS (SELECT state, year, plan_id, {Q.text('plan', 'metal_level')} AS metal_level,
             {_max_amount_sql('deductibles', f"AND {Q.text('d', 'type')} IN ('{COMBINED_DEDUCTIBLE}', '{MEDICAL_DEDUCTIBLE}')")} AS deductible
      FROM lp)
SELECT state, year, metal_level, count(*) AS n_plans, min(deductible) AS min_deductible,
       median(deductible) AS median_deductible, max(deductible) AS max_deductible
FROM d WHERE deductible IS NOT NULL GROUP BY ALL
"""

MOOP_DEDUCTIBLE_CHECK_SQL = f"""
WITH {_LATEST},
d AS (SELECT year, plan_id, {Q.text('plan', 'metal_level')} AS metal_level,
             {_max_amount_sql('deductibles')} AS deductible, {_max_amount_sql('moops')} AS moop FROM lp)
SELECT * FROM d WHERE deductible > moop
"""


def _pivot_col(t: str, f: str) -> str:
    first = (f"list_filter(json_extract(plan, '$.deductibles[*]'), lambda d: {Q.text('d', 'network_tier')} = '{IN_NETWORK}' "
             f"AND {Q.text('d', 'type')} = '{t}' AND {Q.text('d', 'family_cost')} = '{f}')[1]")
    return Q.num(first, "amount")


DEDUCTIBLE_PIVOT_SQL = f"""
WITH {_LATEST}
SELECT year, plan_id, {', '.join(f'{_pivot_col(t, f)} AS {n}' for n, (t, f) in DEDUCTIBLE_PIVOT_COLUMNS.items())}
FROM lp WHERE json_type(plan, '$.deductibles') = 'ARRAY'
"""
