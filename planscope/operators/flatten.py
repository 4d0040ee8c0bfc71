"""Unnest plan documents into flat benefit, deductible and plan tables.

Each ``*_payload`` function maps one plan (VARIANT) to a narrow typed struct.
Jobs apply it with ``transform`` over a response's ``plans`` array *before*
choosing pages, so only the needed fields are shuffled; the ``*_rows``
functions then explode the chosen pages. A value that is absent, JSON null or
of the wrong JSON type becomes NULL; text is kept exactly as received.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators.responses import COLLECTION

BENEFIT_COLUMNS = [
    "plan_id", "plan_name", "premium", "benefit_type", "benefit_name", "covered",
    "network_tier", "copay", "coinsurance_rate", "display_string",
]
DEDUCTIBLE_COLUMNS = [
    "plan_id", "network_tier", "deductible_type", "deductible_amount", "family_cost", "display_string",
]


def cost_sharing_struct(c: Column) -> Column:
    return F.struct(*[J.get(c, k).alias(k) for k in ("network_tier", "copay_amount", "coinsurance_rate", "display_string")])


def benefit_struct(b: Column) -> Column:
    return F.struct(
        J.get(b, "type").alias("type"), J.get(b, "name").alias("name"), J.get(b, "covered").alias("covered"),
        F.transform(J.items(b, "cost_sharings"), cost_sharing_struct).alias("entries"),
    )


def benefit_payload(p: Column) -> Column:
    """Plan -> the raw values flattening needs, still as VARIANT leaves.

    Only plain field lookups run inside ``transform`` (evaluated without code
    generation); the JSON type checks run after the explode, in generated code.
    """
    return F.struct(
        J.get(p, "id").alias("id"), J.get(p, "name").alias("name"), J.get(p, "premium").alias("premium"),
        F.transform(J.items(p, "benefits"), benefit_struct).alias("benefits"),
    )


def deductible_struct(d: Column) -> Column:
    return F.struct(*[J.get(d, k).alias(k) for k in ("network_tier", "type", "amount", "family_cost", "display_string")],
                    J.has_key(d, "display_string").alias("has_display"))


def deductible_payload(p: Column) -> Column:
    return F.struct(J.get(p, "id").alias("id"), F.transform(J.items(p, "deductibles"), deductible_struct).alias("deductibles"))


#: Columns of :func:`benefit_rows` for pages of collections.
BENEFIT_SCHEMA = (
    "run_id long, countyfips string, state string, zipcode string, year int, plan_id string, plan_name string, "
    "premium double, benefit_type string, benefit_name string, covered boolean, network_tier string, copay double, "
    "coinsurance_rate double, display_string string"
)


def benefit_rows(pages: DataFrame, key: Sequence[str] = COLLECTION, plans_col: str = "plans") -> DataFrame:
    """One row per cost-sharing entry of every benefit of every plan.

    ``pages[plans_col]`` must hold :func:`benefit_payload` structs. Plans
    without benefits and benefits without entries give no row; uncovered
    benefits and identical entries are kept.
    """
    key = list(key)
    rows = (
        pages.select(*key, F.explode(plans_col).alias("p"))
        .select(*key, "p.id", "p.name", "p.premium", F.explode("p.benefits").alias("b"))
        .select(*key, "id", "name", "premium", "b.type", F.col("b.name").alias("bname"), "b.covered",
                F.explode("b.entries").alias("e"))
    )
    return rows.select(
        *key, J.as_string(F.col("id")).alias("plan_id"), J.as_string(F.col("name")).alias("plan_name"),
        J.as_number(F.col("premium")).alias("premium"), J.as_string(F.col("type")).alias("benefit_type"),
        J.as_string(F.col("bname")).alias("benefit_name"), J.as_boolean(F.col("covered")).alias("covered"),
        J.as_string(F.col("e.network_tier")).alias("network_tier"), J.as_number(F.col("e.copay_amount")).alias("copay"),
        J.as_number(F.col("e.coinsurance_rate")).alias("coinsurance_rate"),
        J.as_string(F.col("e.display_string")).alias("display_string"),
    )


def deductible_rows(pages: DataFrame, key: Sequence[str] = COLLECTION, plans_col: str = "plans") -> DataFrame:
    """One row per deductible entry; ``display_string`` is "" when the key is absent."""
    key = list(key)
    rows = pages.select(*key, F.explode(plans_col).alias("p")).select(*key, "p.id", F.explode("p.deductibles").alias("d"))
    display = F.when(F.col("d.has_display"), J.as_string(F.col("d.display_string"))).otherwise(F.lit(""))
    return rows.select(
        *key, J.as_string(F.col("id")).alias("plan_id"), J.as_string(F.col("d.network_tier")).alias("network_tier"),
        J.as_string(F.col("d.type")).alias("deductible_type"), J.as_number(F.col("d.amount")).alias("deductible_amount"),
        J.as_string(F.col("d.family_cost")).alias("family_cost"), display.alias("display_string"),
    )


# Top-level plan keys the service returns, in response order, with their
# column types.
PLAN_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"), ("name", "string"), ("premium", "double"), ("ehb_premium", "double"),
    ("metal_level", "string"), ("type", "string"), ("design_type", "string"), ("state", "string"),
    ("issuer", "string"), ("hsa_eligible", "boolean"), ("market", "string"), ("benefits", "string"),
    ("deductibles", "string"), ("moops", "string"), ("has_national_network", "boolean"),
    ("quality_rating", "string"), ("disease_mgmt_programs", "string"), ("brochure_url", "string"),
]


def plan_column(p: Column, key: str, kind: str) -> Column:
    """One top-level plan value as a column of ``kind``.

    Numbers become double and true/false boolean; a string column keeps text
    exactly and holds any other value as its JSON text.
    """
    x = J.get(p, key)
    if kind == "double":
        return J.as_number(x)
    if kind == "boolean":
        return J.as_boolean(x)
    nested = J.is_array(x) | J.is_object(x)
    return (
        F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
        .when(nested, F.to_json(x))
        .when(J.is_string(x), F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def plans_columns(p: Column, columns: Sequence[tuple[str, str]] = PLAN_COLUMNS) -> list[Column]:
    """One column per plan key, named like it.

    Keys named like a request column, as ``state``, get the prefix ``plan_``, and underscores if that is a key too.
    """
    taken, names = {*COLLECTION, "position"}, {k for k, _ in columns}
    result = []
    for key, kind in columns:
        name = f"plan_{key}" if key in taken else key
        while name != key and name in names:
            name += "_"
        result.append(plan_column(p, key, kind).alias(name))
    return result


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns that exist; names match exactly (case and spaces).

    ``DataFrame.drop`` resolves names case-insensitively by default, so the
    kept columns are selected by position instead.
    """
    drop = set(names)
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(df.columns) if c not in drop])
