"""Column expressions over one plan document (VARIANT) and its nested arrays."""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.functions.codes import IN_NETWORK


def benefits(p: Column) -> Column:
    return J.items(p, "benefits")


def entries(b: Column) -> Column:
    return J.items(b, "cost_sharings")


def first_benefit(p: Column, benefit_type: str) -> Column:
    """The first benefit of ``p`` with exactly this type (NULL if none)."""
    return F.get(F.filter(benefits(p), lambda b: F.coalesce(J.text_is(b, "type", benefit_type), F.lit(False))), 0)


def of_first_benefits(p: Column, benefit_types: Sequence[str], value: Callable[[Column, str], Column]) -> Column:
    """An array with ``value(benefit, type)`` for the first benefit of each type (a NULL benefit if none).

    The benefits of ``p`` are read once for all types, and not once for each time that ``value`` uses one.
    """
    def values(found: Column) -> Column:
        return F.array(*[value(F.get(F.filter(found, lambda b: F.coalesce(J.text_is(b, "type", t), F.lit(False))), 0), t) for t in benefit_types])

    found = F.filter(benefits(p), lambda b: F.coalesce(J.text_in(b, "type", benefit_types), F.lit(False)))
    return F.get(F.transform(F.array(found), values), 0)


def first_entry(b: Column, tier: str = IN_NETWORK) -> Column:
    """The first cost-sharing entry of benefit ``b`` in this network tier."""
    return F.get(F.filter(entries(b), lambda c: F.coalesce(J.text_is(c, "network_tier", tier), F.lit(False))), 0)


def first_match(arr: Column, **equals: str) -> Column:
    """First element of ``arr`` whose string fields equal the given values."""
    def cond(x):
        out = F.lit(True)
        for k, v in equals.items():
            out = out & J.text_is(x, k, v)
        return F.coalesce(out, F.lit(False))
    return F.get(F.filter(arr, cond), 0)


def max_amount(arr: Column, types: tuple[str, ...] | None = None, **equals: str) -> Column:
    """Greatest numeric ``amount`` among elements of ``arr`` matching the string fields."""
    def cond(x):
        out = F.lit(True)
        for k, v in equals.items():
            out = out & J.text_is(x, k, v)
        if types is not None:
            out = out & J.text_in(x, "type", types)
        return F.coalesce(out, F.lit(False))
    return F.array_max(F.filter(F.transform(F.filter(arr, cond), lambda x: J.num(x, "amount")),
                                lambda a: a.isNotNull()))


def normalize_text(c: Column) -> Column:
    """Lower-case, turn each run of white space into one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
