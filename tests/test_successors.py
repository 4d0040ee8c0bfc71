"""Ended plans matched with new ones, against taking the best pair again and again."""
import numpy as np
import pytest

from helpers import duck, sf_dir
from planscope.plans import sql_fragments as Q
from planscope.plans.successors import match_best_first, plan_successors


def best_pairs(pairs):
    """``pairs``: (order, left, right)."""
    used, chosen = set(), []
    for _, left, right in sorted(pairs):
        if ("l", left) not in used and ("r", right) not in used:
            used |= {("l", left), ("r", right)}
            chosen.append((left, right))
    return sorted(chosen)


def test_no_better_pair_is_left(spark):
    rng = np.random.default_rng(3)
    pairs = [((int(rng.integers(0, 4)), a, b), a, b) for a in range(30) for b in range(25) if rng.random() < 0.4]
    found = match_best_first(spark.createDataFrame(pairs, "o struct<x int, a int, b int>, a int, b int"), "a", "b", "o")
    assert sorted((r.a, r.b) for r in found.collect()) == best_pairs(pairs)
    assert match_best_first(spark.createDataFrame([], "o int, a int, b int"), "a", "b", "o").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_agrees_with_plain_matching(spark, folder):
    con = duck(sf_dir(folder))
    con.execute(f"""CREATE TABLE latest AS WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE}, ids AS (SELECT *, {Q.text('plan', 'id')} AS plan_id FROM good_plans),
      {Q.latest_cte("ids", "l", "year, plan_id")} SELECT year, plan_id, plan FROM l WHERE plan_id IS NOT NULL""")
    terms, counties = {}, {}
    for year, plan in con.execute("SELECT year, plan_id FROM latest").fetchall():
        terms[year, plan] = set()
    for year, plan, *term in con.execute(f"""WITH {Q.children_cte('latest', 'b', 'plan', 'benefits', 'ben')}, {Q.children_cte('b', 'c', 'ben', 'cost_sharings', 'cs')}
          SELECT year, plan_id, {Q.text('ben', 'type')}, {Q.text('cs', 'network_tier')}, {Q.text('cs', 'display_string')} FROM c""").fetchall():
        terms[year, plan].add(tuple(term))
    for year, county, plan in con.execute(f"WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE} SELECT DISTINCT year, countyfips, {Q.text('plan', 'id')} FROM good_plans").fetchall():
        counties.setdefault((year, plan), set()).add(county)
    expected = {}
    for year in {y for y, _ in terms}:
        old, new = ({p for y, p in terms if y == z} for z in (year - 1, year))
        pairs, facts = [], {}
        for a in old - new:
            expected[year, a] = (None, None, None)
            for b in new - old:
                x, y, shared = terms[year - 1, a], terms[year, b], len(counties[year - 1, a] & counties[year, b])
                if shared:
                    facts[a, b] = len(x & y) / len(x | y) if x | y else 0.0, shared
                    pairs.append(((-facts[a, b][0], -shared, a, b), a, b))
        expected |= {(year, a): (b, *facts[a, b]) for a, b in best_pairs(pairs)}
    found = plan_successors(spark, sf_dir(folder))
    assert found.columns == ["year", "plan_id", "successor_id", "similarity", "shared_counties"]
    rows = found.collect()
    assert len(rows) == len(expected) > 0 and {(r.year, r.plan_id): tuple(r[2:]) for r in rows} == expected
