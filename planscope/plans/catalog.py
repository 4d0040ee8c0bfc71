"""Plans as linked and cleaned tables: the plan catalog, repaired benefits, and plans that others beat."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions import plan_fields as PF
from planscope.functions.codes import IN_NETWORK, INDIVIDUAL, MENTAL_HEALTH_TYPES, NOT_COVERED
from planscope.functions.display import parse_display
from planscope.operators import flatten as FL
from planscope.operators.responses import PLACE, null_safe_join
from planscope.operators.versions import good_plan_rows, latest, latest_offers, latest_plans
from planscope.plans import sql_fragments as Q
from planscope.session import checkpoint_dir, shared_folder
from planscope.sources.tables import plan_responses

PLAN = ["year", "plan_id"]
_DETAILS = ("plan_name", "issuer_id", "metal_level", "plan_type", "design_type")


def _benefits(p: Column) -> Column:
    return F.transform(PF.benefits(p), FL.benefit_struct).alias("benefits")


def _catalog_entry(p: Column) -> Column:
    return F.struct(
        J.text(p, "id").alias("plan_id"), J.text(p, "name").alias("plan_name"), J.text(J.get(p, "issuer"), "id").alias("issuer_id"),
        J.text(p, "metal_level").alias("metal_level"), J.text(p, "type").alias("plan_type"),
        J.text(p, "design_type").alias("design_type"), _benefits(p), J.items(p, "deductibles").alias("deductibles"))


def _entries(plans: DataFrame) -> DataFrame:
    """One row per cost-sharing entry of ``plans`` (year, plan_id, benefits), values still as received."""
    return plans.select(*PLAN, F.explode("benefits").alias("b")).select(*PLAN, "b.type", "b.name", "b.covered", F.explode("b.entries").alias("e"))


def build_plan_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write plans, offers, cost_sharings and deductibles as linked tables under ``out_dir`` and return the plans.

    A plan's details are those of its latest version in a year and are stored once, however many places offer it;
    ``offers`` holds its latest premium at each place. Running again replaces the tables.
    """
    out = out_dir or shared_folder(spark, "plan-catalog")
    checkpoint_dir(spark)
    responses = plan_responses(spark, data_dir)
    premium = good_plan_rows(responses, lambda p: F.struct(J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium")))
    latest(premium, [*PLACE, "plan_id"]).select(*PLACE, "plan_id", "plan.premium").write.mode("overwrite").parquet(f"{out}/offers")

    plans = latest_plans(responses, _catalog_entry, carry=()).select(
        *PLAN, *[f"plan.{c}" for c in (*_DETAILS, "benefits", "deductibles")]).checkpoint()
    _entries(plans).select(
        *PLAN, J.as_string(F.col("type")).alias("benefit_type"), J.as_string(F.col("name")).alias("benefit_name"),
        J.as_boolean(F.col("covered")).alias("covered"), J.as_string(F.col("e.network_tier")).alias("network_tier"),
        J.as_number(F.col("e.copay_amount")).alias("copay"), J.as_number(F.col("e.coinsurance_rate")).alias("coinsurance_rate"),
        J.as_string(F.col("e.display_string")).alias("display_string"),
    ).write.mode("overwrite").parquet(f"{out}/cost_sharings")
    d = F.col("d")
    plans.select(*PLAN, F.explode("deductibles").alias("d")).select(
        *PLAN, *[J.text(d, k).alias(k) for k in ("network_tier", "type", "family_cost", "display_string")], J.num(d, "amount").alias("amount"),
    ).write.mode("overwrite").parquet(f"{out}/deductibles")

    n_entries = F.aggregate("benefits", F.lit(0), lambda n, b: n + F.coalesce(F.array_size(b["entries"]), F.lit(0)))
    size = lambda c: F.coalesce(c, F.lit(0))
    places = spark.read.parquet(f"{out}/offers").groupBy(*PLAN, "countyfips").agg(
        F.count(F.lit(1)).alias("n"), F.min("premium").alias("low"), F.max("premium").alias("high")).groupBy(*PLAN).agg(
        F.count(F.lit(1)).alias("n_counties"), F.sum("n").alias("n_places"), F.min("low").alias("min_premium"), F.max("high").alias("max_premium"))
    plans.select(*PLAN, *_DETAILS, size(F.array_size("benefits")).alias("n_benefits"), size(n_entries).alias("n_cost_sharings"),
                 size(F.array_size("deductibles")).alias("n_deductibles")).join(places, PLAN).write.mode("overwrite").parquet(f"{out}/plans")
    return spark.read.parquet(f"{out}/plans")


def _repaired(value: Column, parsed: Column) -> Column:
    """A number, also when it came as text; else what the display text says."""
    text = J.as_string(value)
    return F.coalesce(J.as_number(value), F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.cast("double")), parsed)


def clean_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-sharing entries of the latest plan versions, repaired for analysis.

    Costs sent as text or left out are read from the text or the display text; care that isn't covered has no
    costs; each benefit type goes by its most frequent name (ties: the smallest); equal rows appear once.
    """
    plans = latest_plans(plan_responses(spark, data_dir), lambda p: F.struct(J.text(p, "id").alias("plan_id"), _benefits(p)),
                         carry=()).select(*PLAN, "plan.benefits")
    named = plans.select(F.explode("benefits").alias("b")).select(
        J.as_string(F.col("b.type")).alias("benefit_type"), J.as_string(F.col("b.name")).alias("name"))
    names = named.where("name IS NOT NULL").groupBy("benefit_type", "name").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "benefit_type").agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("benefit_name"))

    said = parse_display(J.as_string(F.col("e.display_string")))
    rows = _entries(plans).withColumn("said", said).select(
        *PLAN, J.as_string(F.col("type")).alias("benefit_type"),
        F.when(F.col("said.not_covered"), False).otherwise(J.as_boolean(F.col("covered"))).alias("covered"),
        J.as_string(F.col("e.network_tier")).alias("network_tier"),
        _repaired(F.col("e.copay_amount"), F.col("said.copay")).alias("copay"),
        _repaired(F.col("e.coinsurance_rate"), F.col("said.coinsurance_rate")).alias("coinsurance_rate"), "said.after_deductible")
    has_cost = F.coalesce("covered", F.lit(True))
    rows = rows.withColumns({c: F.when(has_cost, F.col(c)) for c in ("copay", "coinsurance_rate")}).distinct()
    return null_safe_join(rows, names, ["benefit_type"], "left").select(
        *PLAN, "benefit_type", "benefit_name", "covered", "network_tier", "copay", "coinsurance_rate", "after_deductible")


def _care_terms(care: Column, i: int) -> list[Column]:
    """Copay, coinsurance rate and deductible rule of one service; infinite where it isn't covered."""
    entry = care["entry"]
    display = F.coalesce(J.text(entry, "display_string"), F.lit(""))
    covered = F.coalesce(J.as_boolean(care["covered"]), F.lit(False)) & (display != NOT_COVERED)
    never = F.lit(float("inf"))
    return [F.when(covered, J.num(entry, "copay_amount")).otherwise(never).alias(f"copay_{i}"),
            F.when(covered, J.num(entry, "coinsurance_rate")).otherwise(never).alias(f"rate_{i}"),
            F.when(covered, F.lower(display).contains("after deductible")).otherwise(True).alias(f"after_{i}")]


def dominated_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers beaten on every count: a cheaper plan of the same county and year has no worse term.

    Terms are the in-network individual deductible and out-of-pocket maximum, and what the four mental-health
    services cost. Offers that lack a term are left out. Offers with equal price and terms are compared as one, so
    the work depends on how many different ones a county has.
    """
    own = dict(network_tier=IN_NETWORK, family_cost=INDIVIDUAL)

    def payload(p):
        # Within the lambda each benefit is looked up once; its values are typed after the shuffle.
        care = F.transform(F.array(*[PF.first_benefit(p, t) for t in MENTAL_HEALTH_TYPES]),
                           lambda b: F.struct(J.get(b, "covered").alias("covered"), PF.first_entry(b).alias("entry")))
        return F.struct(J.text(p, "id").alias("plan_id"), J.num(p, "premium").alias("premium"),
                        PF.max_amount(J.items(p, "deductibles"), **own).alias("deductible"),
                        PF.max_amount(J.items(p, "moops"), **own).alias("moop"), care.alias("care"))

    care = [c for i in range(len(MENTAL_HEALTH_TYPES)) for c in _care_terms(F.col("plan.care")[i], i)]
    offers = latest_offers(plan_responses(spark, data_dir), payload, carry=()).select(
        "countyfips", "year", "plan_id", "plan.premium", "plan.deductible", "plan.moop", *care).dropna()
    market, terms = ["countyfips", "year"], [c for c in offers.columns if c not in ("countyfips", "year", "plan_id", "premium")]
    kinds = offers.groupBy(*market, "premium", *terms).agg(F.count(F.lit(1)).alias("n"), F.min("plan_id").alias("plan_id"))
    this, other = kinds.drop("n", "plan_id").alias("this"), kinds.alias("other")
    beats = F.col("other.premium") < F.col("this.premium")
    for c in market:
        beats &= F.col(f"other.{c}") == F.col(f"this.{c}")
    for c in terms:
        beats &= F.col(f"other.{c}") <= F.col(f"this.{c}")
    beaten = this.join(other, beats).groupBy(*[F.col(f"this.{c}") for c in this.columns]).agg(
        F.sum("other.n").cast("int").alias("n_better"), F.min(F.struct("other.premium", "other.plan_id")).alias("best"))
    return offers.join(beaten, [*market, "premium", *terms]).select(
        *market, "plan_id", "premium", "n_better", F.col("best.plan_id").alias("better_plan_id"),
        F.col("best.premium").alias("better_premium"), (F.col("premium") - F.col("best.premium")).alias("saving"))


def _first(items: str, key: str, value: str) -> str:
    return f"list_filter({items}, lambda x: {Q.text('x', key)} = '{value}')[1]"


def _largest_own(key: str) -> str:
    own = f"{Q.text('x', 'network_tier')} = '{IN_NETWORK}' AND {Q.text('x', 'family_cost')} = '{INDIVIDUAL}'"
    return f"list_max(list_transform(list_filter({Q.arr('plan', key)}, lambda x: {own}), lambda x: {Q.num('x', 'amount')}))"


_SERVICES = range(len(MENTAL_HEALTH_TYPES))
_TERMS = ["deductible", "moop", *[f"{name}_{i}" for i in _SERVICES for name in ("copay", "rate", "after")]]

DOMINATED_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lo", "countyfips, year, plan_id")},
b AS (SELECT countyfips, year, plan_id, {Q.num('plan', 'premium')} AS premium, {_largest_own('deductibles')} AS deductible,
             {_largest_own('moops')} AS moop, {', '.join(f"{_first(Q.arr('plan', 'benefits'), 'type', t)} AS b{i}" for i, t in enumerate(MENTAL_HEALTH_TYPES))} FROM lo),
e AS (SELECT *, {', '.join(f"{_first(Q.arr(f'b{i}', 'cost_sharings'), 'network_tier', IN_NETWORK)} AS e{i}" for i in _SERVICES)} FROM b),
c AS (SELECT *, {', '.join(f"coalesce({Q.flag(f'b{i}', 'covered')}, false) AND coalesce({Q.text(f'e{i}', 'display_string')}, '') <> '{NOT_COVERED}' AS c{i}" for i in _SERVICES)} FROM e),
t AS (SELECT countyfips, year, plan_id, premium, deductible, moop, {', '.join(f"""
        CASE WHEN c{i} THEN {Q.num(f'e{i}', 'copay_amount')} ELSE 'inf'::DOUBLE END AS copay_{i},
        CASE WHEN c{i} THEN {Q.num(f'e{i}', 'coinsurance_rate')} ELSE 'inf'::DOUBLE END AS rate_{i},
        NOT c{i} OR contains(lower(coalesce({Q.text(f'e{i}', 'display_string')}, '')), 'after deductible') AS after_{i}""" for i in _SERVICES)} FROM c),
o AS (SELECT * FROM t WHERE premium IS NOT NULL AND {' AND '.join(f'{x} IS NOT NULL' for x in _TERMS)})
SELECT a.countyfips, a.year, a.plan_id, a.premium, count(*) AS n_better, arg_min(w.plan_id, (w.premium, w.plan_id)) AS better_plan_id,
       min(w.premium) AS better_premium, a.premium - min(w.premium) AS saving
FROM o a JOIN o w ON a.countyfips = w.countyfips AND a.year = w.year AND w.premium < a.premium AND {' AND '.join(f'w.{x} <= a.{x}' for x in _TERMS)}
GROUP BY a.countyfips, a.year, a.plan_id, a.premium
"""

_LATEST = f"""{Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "lp", "year, plan_id")}"""


def _repaired_sql(key: str, parsed: str) -> str:
    as_text = Q.text("cs", key)
    return f"coalesce({Q.num('cs', key)}, CASE WHEN regexp_full_match({as_text}, '[0-9]+([.][0-9]+)?') THEN CAST({as_text} AS DOUBLE) END, {parsed})"


CLEAN_BENEFITS_SQL = f"""
WITH {_LATEST},
{Q.children_cte("lp", "bens", "plan", "benefits", "ben")},
{Q.children_cte("bens", "entries", "ben", "cost_sharings", "cs")},
n AS (SELECT {Q.text('ben', 'type')} AS benefit_type, {Q.text('ben', 'name')} AS name, count(*) AS n FROM bens GROUP BY ALL),
names AS (SELECT * FROM n WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY benefit_type ORDER BY n DESC, name) = 1),
d AS (SELECT *, lower(trim({Q.text('cs', 'display_string')})) AS d FROM entries),
p AS (SELECT *, CASE WHEN regexp_full_match(d, '[$][0-9,]+([.][0-9]+)?( copay after deductible)?')
                     THEN CAST(replace(regexp_extract(d, '[0-9,.]+'), ',', '') AS DOUBLE) WHEN d LIKE 'no charge%' THEN 0 END AS p_copay,
                CASE WHEN regexp_full_match(d, '[0-9.]+%( coinsurance after deductible)?')
                     THEN CAST(regexp_extract(d, '[0-9.]+') AS DOUBLE) / 100 WHEN d LIKE 'no charge%' THEN 0 END AS p_rate FROM d),
r AS (SELECT year, plan_id, {Q.text('ben', 'type')} AS benefit_type,
             CASE WHEN d = 'not covered' THEN false ELSE {Q.flag('ben', 'covered')} END AS covered, {Q.text('cs', 'network_tier')} AS network_tier,
             {_repaired_sql('copay_amount', 'p_copay')} AS copay, {_repaired_sql('coinsurance_rate', 'p_rate')} AS coinsurance_rate,
             CASE WHEN p_copay IS NOT NULL OR p_rate IS NOT NULL OR d = 'not covered' THEN d LIKE '%after deductible' END AS after_deductible FROM p)
SELECT DISTINCT year, plan_id, r.benefit_type, name AS benefit_name, covered, network_tier, CASE WHEN coalesce(covered, true) THEN copay END AS copay,
       CASE WHEN coalesce(covered, true) THEN coinsurance_rate END AS coinsurance_rate, after_deductible
FROM r LEFT JOIN names ON r.benefit_type IS NOT DISTINCT FROM names.benefit_type
"""

BUILD_PLAN_CATALOG_SQL = f"""
WITH {_LATEST},
{Q.latest_cte("(SELECT * FROM ids WHERE plan_id IS NOT NULL)", "offers", f"{Q.PLACEK}, plan_id")},
places AS (SELECT year, plan_id, count(DISTINCT countyfips) AS n_counties, count(*) AS n_places, min({Q.num('plan', 'premium')}) AS min_premium,
                  max({Q.num('plan', 'premium')}) AS max_premium FROM offers GROUP BY ALL)
SELECT year, plan_id, {Q.text('plan', 'name')} AS plan_name, {Q.text("json_extract(plan, '$.issuer')", 'id')} AS issuer_id,
       {Q.text('plan', 'metal_level')} AS metal_level, {Q.text('plan', 'type')} AS plan_type, {Q.text('plan', 'design_type')} AS design_type,
       coalesce(len({Q.arr('plan', 'benefits')}), 0) AS n_benefits,
       coalesce(list_sum(list_transform({Q.arr('plan', 'benefits')}, lambda b: coalesce(len({Q.arr('b', 'cost_sharings')}), 0))), 0)::INTEGER AS n_cost_sharings,
       coalesce(len({Q.arr('plan', 'deductibles')}), 0) AS n_deductibles, n_counties, n_places, min_premium, max_premium
FROM lp JOIN places USING (year, plan_id)
"""
