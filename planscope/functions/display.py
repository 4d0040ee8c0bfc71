"""Parse the service's cost-sharing display text into structured fields.

Recognised forms, compared without case and edge spaces: "$X", "$X Copay
after deductible", "P%", "P% Coinsurance after deductible", "No Charge",
"No Charge after deductible" and "Not Covered". X may use thousands commas
and cents.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = r"([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"
PERCENT = r"([0-9]+(?:\.[0-9]+)?)"

COPAY = rf"^\${AMOUNT}\z"
COPAY_AFTER = rf"^\${AMOUNT} copay after deductible\z"
RATE = rf"^{PERCENT}%\z"
RATE_AFTER = rf"^{PERCENT}% coinsurance after deductible\z"
NO_CHARGE = "no charge"
NO_CHARGE_AFTER = "no charge after deductible"
NOT_COVERED = "not covered"


def _amount(t: Column, pattern: str) -> Column:
    whole = F.regexp_replace(F.regexp_extract(t, pattern, 1), ",", "")
    cents = F.regexp_extract(t, pattern, 2)
    return F.concat(whole, cents).cast("double")


def parse_display(display: Column) -> Column:
    """struct(parsed, copay, coinsurance_rate, after_deductible, not_covered) for one text."""
    t = F.lower(F.trim(display))
    copay = F.when(t.rlike(COPAY), _amount(t, COPAY)).when(t.rlike(COPAY_AFTER), _amount(t, COPAY_AFTER)).when(
        t.isin(NO_CHARGE, NO_CHARGE_AFTER), F.lit(0.0))
    rate = F.when(t.rlike(RATE), F.regexp_extract(t, RATE, 1).cast("double") / 100).when(
        t.rlike(RATE_AFTER), F.regexp_extract(t, RATE_AFTER, 1).cast("double") / 100).when(
        t.isin(NO_CHARGE, NO_CHARGE_AFTER), F.lit(0.0))
    after = t.rlike(COPAY_AFTER) | t.rlike(RATE_AFTER) | (t == NO_CHARGE_AFTER)
    not_covered = t == NOT_COVERED
    parsed = t.rlike(COPAY) | t.rlike(RATE) | t.isin(NO_CHARGE) | after | not_covered
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, copay).alias("copay"),
        F.when(parsed, rate).alias("coinsurance_rate"),
        F.when(parsed, after).alias("after_deductible"),
        F.when(parsed, not_covered).alias("not_covered"),
    )
