"""Intervals of the design comparison: their figures against SQL, and how often they hold the truth."""
import numpy as np
import pandas as pd
import pytest

from helpers import assert_same, duck, rows_of, sf_dir
from planscope.plans import confidence as C


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_figures_agree_with_sql(spark, folder):
    found = C.mental_health_confidence(spark, sf_dir(folder)).cache()
    assert_same(found.select("year", "design_type", "benefit_type", "n_plans", "covered_share", "mean_copay"), duck(sf_dir(folder)), C.DESIGN_FIGURES_SQL)
    for r in found.collect():
        assert r.covered_low <= r.covered_share <= r.covered_high
        assert (r.mean_copay is None) == (r.copay_low is None) and (r.mean_copay is None or r.copay_low <= r.mean_copay <= r.copay_high)
    assert rows_of(found) == rows_of(C.mental_health_confidence(spark, sf_dir(folder)).repartition(3))


def test_intervals_hold_the_truth():
    """Plans drawn from a made-up market: about 95 % of intervals hold its share and mean."""
    rng, hits = np.random.default_rng(4), np.zeros(2)
    for i in range(200):
        covered, copay = rng.random(80) < 0.7, rng.choice([10.0, 20.0, 60.0], 80)
        values = pd.DataFrame({"covered": covered, "copay": np.where(covered, copay, np.nan)})
        values = values.groupby(["covered", "copay"], dropna=False).size().reset_index(name="n")
        _, _, low, high, _, copay_low, copay_high = C.resampled_figures(values, i)
        hits += [low <= 0.7 <= high, copay_low <= 30 <= copay_high]
    assert (hits >= 178).all()
