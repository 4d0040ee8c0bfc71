"""Response-level building blocks: classify, choose pages, list plan rows.

Vocabulary used across the package:

* **place**: ``(countyfips, state, zipcode, year)`` as sent to the service.
* **collection**: one run paging through one place, ``(run_id, *place)``.
* **page key**: ``(*collection, page_offset)``.
* **good response**: status 200 and a body that is one JSON object with no
  ``error`` key (even ``"error": null``). Rows sharing a ``response_id`` are
  copies of one delivery.
* **page**: per page key, the good response with the greatest attempt, then
  the greatest response_id.
* **plan row**: an element of a response's ``plans`` array, with
  ``position = page_offset + index``.

Group keys always treat a null zipcode as one value (Spark groups and window
partitions do); joins on these keys use null-safe equality.

Every function here is narrow (no shuffle) except :func:`pick_pages` and
:func:`one_per_response`, which shuffle once on their key. Callers project the body down to the fields they need *before*
those calls so only narrow columns cross the shuffle.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planscope.functions import json as J

PLACE = ["countyfips", "state", "zipcode", "year"]
COLLECTION = ["run_id", *PLACE]
PAGE = [*COLLECTION, "page_offset"]

# Outcome labels of a landed response, in the order they are tested.
HTTP_ERROR, INVALID_JSON, ERROR_BODY, OK = "http_error", "invalid_json", "error_body", "ok"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; keeps one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("inner", "left", "left_outer"):
        return out.drop(*[f"__r_{k}" for k in keys])
    return out.select(*[F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys],
                      *[c for c in out.columns if c not in keys and not c.startswith("__r_")])


def _with_pair(responses: DataFrame) -> DataFrame:
    """Add ``__pair``: the body of a response with status 200, parsed inside an array.

    The parser ignores what follows a value, so the array must then have two elements. Parsing happens inside a one-row
    ``inline`` generator: filters and projections above refer to its output column, so Catalyst cannot copy this work
    into each of them and every body is parsed once.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    return responses.select("*", F.inline(F.array(F.struct(F.when(F.col("status") == 200, pair).alias("__pair")))))


def _is_one_object() -> Column:
    second, third = F.try_variant_get("__pair", "$[1]", "int"), F.try_variant_get("__pair", "$[2]", "variant")
    return (second == 0) & third.isNull() & J.is_object("__pair", "$[0]")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, VARIANT) and ``outcome`` to each response row.

    The body is parsed only for status 200; ``doc`` is NULL unless the body is
    one JSON object. It is taken out inside a generator too, and so copied once.
    """
    doc = F.when(_is_one_object(), F.try_variant_get("__pair", "$[0]", "variant"))
    return (
        _with_pair(responses).select("*", F.inline(F.array(F.struct(doc.alias("doc"))))).drop("__pair")
        .withColumn(
            "outcome",
            F.when(F.col("status") != 200, F.lit(HTTP_ERROR))
            .when(F.col("doc").isNull(), F.lit(INVALID_JSON))
            .when(J.has_key(F.col("doc"), "error"), F.lit(ERROR_BODY))
            .otherwise(F.lit(OK)),
        )
    )


def good_responses(responses: DataFrame) -> DataFrame:
    """Good responses with their parsed ``doc``; copies are still present."""
    return with_outcome(responses).where(F.col("outcome") == OK)


def good_plans(responses: DataFrame) -> DataFrame:
    """Good responses with their ``plans`` (``array<variant>``), read from the parsed body without a copy of the whole body."""
    no_error = F.try_variant_get("__pair", "$[0].error", "variant").isNull()
    plans = F.try_variant_get("__pair", "$[0].plans", "array<variant>")
    return _with_pair(responses).where(_is_one_object() & no_error).withColumn("plans", plans).drop("__pair")


def one_per_response(df: DataFrame) -> DataFrame:
    """Keep one row per response_id (copies are identical).

    Rows are dealt by id first, so a task sorts its share of the responses and not all that it has read.
    """
    return df.repartition("response_id").dropDuplicates(["response_id"])


def pick_pages(df: DataFrame) -> DataFrame:
    """One row per page key: greatest attempt, then greatest response_id.

    Copies share both sort values, so the same window also drops them. Rows are
    dealt by page first, so a task sorts its share and not all that it has read.
    """
    w = Window.partitionBy(*PAGE).orderBy(F.col("attempt").desc(), F.col("response_id").desc())
    return df.repartition(*PAGE).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def plans_of(doc: Column | str = "doc") -> Column:
    """The body's ``plans`` array as ``array<variant>`` (NULL when absent or null)."""
    return J.items(F.col(doc) if isinstance(doc, str) else doc, "plans")


def explode_plans(df: DataFrame, plans_col: str = "plans", out: str = "plan") -> DataFrame:
    """One row per element of ``plans_col`` with its ``position``.

    Responses without plans are left out afterwards: a filter before would read all plans once more.
    """
    others = [c for c in df.columns if c != plans_col]
    return (
        df.select(*others, F.posexplode_outer(plans_col).alias("__idx", out)).where(F.col("__idx").isNotNull())
        .withColumn("position", F.col("page_offset") + F.col("__idx"))
        .drop("__idx")
    )


def version_order() -> Column:
    """Sort key of plan versions: later fetch, then greater response_id, then lower position."""
    return F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("position")).alias("neg_position"))
