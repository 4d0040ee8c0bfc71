"""Field-level quality of the plan documents on the chosen pages.

Missing required keys, values of the wrong JSON type, and which top-level
keys each plan year carries. Nested arrays are unnested level by level with
``posexplode`` so every finding carries its exact path.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators.responses import COLLECTION
from planscope.plans.tables import plan_rows_table
from planscope.sources.tables import plan_responses

KEY = [*COLLECTION, "position"]

# Keys every element of each level must hold (presence only; null passes).
REQUIRED = {
    "plan": ("id", "name", "premium"),
    "benefit": ("type", "name", "covered"),
    "entry": ("network_tier", "copay_amount", "coinsurance_rate", "display_string"),
    "deductible": ("network_tier", "type", "amount", "family_cost"),
}

# Expected JSON type of each checked key, per level.
EXPECTED = {
    "plan": {"id": "string", "name": "string", "type": "string", "premium": "number",
             "ehb_premium": "number", "benefits": "array", "deductibles": "array"},
    "benefit": {"type": "string", "name": "string", "covered": "boolean", "cost_sharings": "array"},
    "entry": {"network_tier": "string", "display_string": "string", "copay_amount": "number",
              "coinsurance_rate": "number"},
    "deductible": {"network_tier": "string", "type": "string", "display_string": "string",
                   "family_cost": "string", "amount": "number"},
}


def _levels(plans: DataFrame) -> dict[str, tuple[DataFrame, str, Column]]:
    """Each level as (rows, object column, path prefix column)."""
    b = plans.select(*KEY, "plan", F.posexplode(J.items(F.col("plan"), "benefits")).alias("bi", "benefit"))
    e = b.select(*KEY, "bi", F.posexplode(J.items(F.col("benefit"), "cost_sharings")).alias("ci", "entry"))
    d = plans.select(*KEY, F.posexplode(J.items(F.col("plan"), "deductibles")).alias("di", "deductible"))
    return {
        "plan": (plans, "plan", F.lit("")),
        "benefit": (b, "benefit", F.concat(F.lit("benefits["), F.col("bi"), F.lit("]."))),
        "entry": (e, "entry", F.concat(F.lit("benefits["), F.col("bi"), F.lit("].cost_sharings["), F.col("ci"), F.lit("]."))),
        "deductible": (d, "deductible", F.concat(F.lit("deductibles["), F.col("di"), F.lit("]."))),
    }


def missing_key_rows(plans: DataFrame) -> DataFrame:
    """Required keys absent from plans, benefits, cost-sharing entries and deductibles.

    Entries are always checked; a benefit only when it has an entry; a plan
    only when it has a cost-sharing or deductible entry.
    """
    levels = _levels(plans)
    has_entry = F.exists(J.items(F.col("plan"), "benefits"),
                         lambda b: F.coalesce(F.array_size(J.items(b, "cost_sharings")), F.lit(0)) > 0)
    has_ded = F.coalesce(F.array_size(J.items(F.col("plan"), "deductibles")), F.lit(0)) > 0
    gates = {
        "plan": F.coalesce(has_entry, F.lit(False)) | has_ded,
        "benefit": F.coalesce(F.array_size(J.items(F.col("benefit"), "cost_sharings")), F.lit(0)) > 0,
        "entry": F.lit(True),
        "deductible": F.lit(True),
    }
    out = None
    for level, (rows, obj, prefix) in levels.items():
        paths = F.array(*[F.when(~J.has_key(F.col(obj), k), F.concat(prefix, F.lit(k))) for k in REQUIRED[level]])
        part = (rows.where(gates[level]).select(*KEY, F.explode(paths).alias("path"))
                .where(F.col("path").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out


_CHECKS = {"string": J.is_string, "number": J.is_number, "boolean": J.is_boolean, "array": J.is_array}


def type_mismatch_rows(plans: DataFrame) -> DataFrame:
    """Present, non-null values whose JSON type differs from the expected one."""
    out = None
    for level, (rows, obj, prefix) in _levels(plans).items():
        found = []
        for k, kind in EXPECTED[level].items():
            x = J.get(F.col(obj), k)
            bad = x.isNotNull() & ~F.is_variant_null(x) & ~_CHECKS[kind](x)
            found.append(F.when(bad, F.struct(F.concat(prefix, F.lit(k)).alias("path"), J.json_type(x).alias("json_type"),
                                              F.to_json(x).alias("value_text"))))
        part = (rows.select(*KEY, F.explode(F.array(*found)).alias("m")).where(F.col("m").isNotNull())
                .select(*KEY, "m.path", "m.json_type", "m.value_text"))
        out = part if out is None else out.unionByName(part)
    return out


def schema_drift(plans: DataFrame) -> DataFrame:
    """Per plan year and top-level key: plans carrying it, plans with it null, and the share."""
    entries = plans.select("year", F.explode(F.try_variant_get(F.col("plan"), "$", "map<string,variant>")).alias("key", "value"))
    per_key = entries.groupBy("year", "key").agg(
        F.count(F.lit(1)).alias("n_plans"), F.count_if(F.is_variant_null("value")).alias("n_null"))
    per_year = plans.groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    return per_key.join(per_year, "year").select(
        "year", "key", "n_plans", "n_null", (F.col("n_plans") / F.col("n_year")).alias("share"))


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required keys absent from the plans on the chosen pages, with their paths."""
    return missing_key_rows(plan_rows_table(plan_responses(spark, data_dir)))


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan fields whose JSON value has an unexpected type, with path and value."""
    return type_mismatch_rows(plan_rows_table(plan_responses(spark, data_dir)))


def plan_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level plan keys appear in each plan year, and how often."""
    return schema_drift(plan_rows_table(plan_responses(spark, data_dir)))


def _sql():
    from planscope.plans import sql_fragments as Q

    key = f"{Q.COLL}, position"
    levels = {
        "plan": ("page_plans", "plan", "''"),
        "benefit": ("bens", "ben", "'benefits[' || ben_idx || '].'"),
        "entry": ("ents", "cs", "'benefits[' || ben_idx || '].cost_sharings[' || cs_idx || '].'"),
        "deductible": ("deds", "ded", "'deductibles[' || ded_idx || '].'"),
    }
    base = f"""WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
{Q.children_cte("page_plans", "bens", "plan", "benefits", "ben")},
{Q.children_cte("bens", "ents", "ben", "cost_sharings", "cs")},
{Q.children_cte("page_plans", "deds", "plan", "deductibles", "ded")}"""
    gates = {
        "plan": "(coalesce(len(list_filter(json_extract(plan, '$.benefits[*]'), lambda b: "
                "json_type(b, '$.cost_sharings') = 'ARRAY' AND json_array_length(b, '$.cost_sharings') > 0)), 0) > 0 "
                "OR (json_type(plan, '$.deductibles') = 'ARRAY' AND json_array_length(plan, '$.deductibles') > 0))",
        "benefit": "(json_type(ben, '$.cost_sharings') = 'ARRAY' AND json_array_length(ben, '$.cost_sharings') > 0)",
        "entry": "true", "deductible": "true",
    }
    missing = []
    for level, (src, obj, prefix) in levels.items():
        for k in REQUIRED[level]:
            missing.append(f"SELECT {key}, {prefix} || '{k}' AS path FROM {src} "
                           f"WHERE {gates[level]} AND NOT {Q.has(obj, k)}")
    jt = ("CASE json_type({o}, '$.\"{k}\"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
          "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number' "
          "WHEN 'DOUBLE' THEN 'number' WHEN 'HUGEINT' THEN 'number' END")
    want = {"string": "string", "number": "number", "boolean": "boolean", "array": "array"}
    mism = []
    for level, (src, obj, prefix) in levels.items():
        for k, kind in EXPECTED[level].items():
            t = jt.format(o=obj, k=k)
            mism.append(f"SELECT {key}, {prefix} || '{k}' AS path, {t} AS json_type, "
                        f"CAST(json_extract({obj}, '$.\"{k}\"') AS VARCHAR) AS value_text FROM {src} "
                        f"WHERE {t} IS NOT NULL AND {t} <> '{want[kind]}'")
    drift = f"""WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
k AS (SELECT year, unnest(json_keys(plan)) AS key, plan FROM page_plans WHERE json_type(plan) = 'OBJECT'),
y AS (SELECT year, count(*) AS n_year FROM page_plans GROUP BY 1)
SELECT k.year, key, count(*) AS n_plans, count(*) FILTER (WHERE json_type(plan, '$."' || key || '"') = 'NULL') AS n_null,
       count(*) / n_year AS share
FROM k JOIN y USING (year) GROUP BY k.year, key, n_year"""
    return (base + "\n" + "\nUNION ALL\n".join(missing),
            base + "\n" + "\nUNION ALL\n".join(mism), drift)


MISSING_FIELDS_SQL, TYPE_MISMATCHES_SQL, PLAN_SCHEMA_DRIFT_SQL = _sql()
