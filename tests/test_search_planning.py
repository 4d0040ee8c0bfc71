"""Places to search, fetch tasks and unseen plans, against plain greedy choices and SQL."""
import heapq

import numpy as np
import pytest

from helpers import assert_same, duck, sf_dir
from planscope.plans import search_planning as S
from planscope.plans import sql_fragments as Q


def greedy_cover(sets):
    left, chosen = set().union(*sets.values()), []
    while left:
        best = min(sets, key=lambda s: (-len(sets[s] & left), s))
        chosen.append(best)
        left -= sets[best]
    return sorted(chosen)


def test_covers_like_the_plain_greedy_choice(spark):
    rng = np.random.default_rng(5)
    sets = {p: {g: set(rng.choice(40, int(rng.integers(1, 12)), replace=False).tolist()) for g in range(30)} for p in range(4)}
    rows = [(p, g, i) for p, groups in sets.items() for g, items in groups.items() for i in items]
    found = S.covering_sets(spark.createDataFrame(rows, "p int, g int, i int"), "p", "g", "i").collect()
    assert {p: sorted(r.g for r in found if r.p == p) for p in sets} == {p: greedy_cover(s) for p, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chosen_places_return_every_plan(spark, folder):
    sql = f"WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE} SELECT DISTINCT {Q.PLACEK}, {Q.text('plan', 'id')} AS id FROM good_plans WHERE id IS NOT NULL"
    places = {}
    for *place, plan in duck(sf_dir(folder)).execute(sql).fetchall():
        places.setdefault(place[3], {}).setdefault(tuple(x or "" for x in place[:3]), set()).add(plan)
    found = S.fewest_search_places(spark, sf_dir(folder)).collect()
    for year, sets in places.items():
        chosen = [r for r in found if r.year == year]
        returned = [sets[tuple(x or "" for x in r[:3])] for r in chosen]
        assert set().union(*returned) == set().union(*sets.values()) and [len(s) for s in returned] == [r.n_plans for r in chosen]
        assert len(chosen) == len(greedy_cover(sets))


def test_longest_jobs_are_dealt_first():
    rng = np.random.default_rng(6)
    for _ in range(50):
        sizes = [(int(s), int(rng.integers(1, 40))) for s in rng.choice(np.arange(1, 60), 6, replace=False)]
        tasks = [0] * int(rng.integers(1, 9))
        for size, count in sorted(sizes, reverse=True):
            for _ in range(count):
                heapq.heapreplace(tasks, tasks[0] + size)
        dealt = np.array(S.share_out(sizes, len(tasks)))
        assert dealt.sum(axis=1).tolist() == [c for _, c in sorted(sizes, reverse=True)]
        assert sorted((dealt * np.array([[s] for s, _ in sorted(sizes, reverse=True)])).sum(axis=0).tolist()) == sorted(tasks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_tasks_are_balanced(spark, folder):
    sql = f"""WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE},
      places AS (SELECT DISTINCT {Q.PLACEK} FROM search_places WHERE regexp_full_match(countyfips, '[0-9]{{5}}') AND regexp_full_match(state, '[A-Z]{{2}}') AND regexp_full_match(zipcode, '[0-9]{{5}}'))
      SELECT {Q.PLACEK}, greatest(1, ceil(coalesce((SELECT max(last_total) FROM summary s WHERE s.countyfips = p.countyfips AND s.year = p.year),
        (SELECT max(last_total) FROM summary s WHERE s.countyfips = p.countyfips), 0) / 25)) FROM places p"""
    expected = {tuple(r[:4]): r[4] for r in duck(sf_dir(folder)).execute(sql).fetchall()}
    rows = S.fetch_task_schedule(spark, sf_dir(folder)).collect()
    assert len(rows) == len(expected) and {tuple(r[:4]): r.expected_pages for r in rows} == expected
    loads = [sum(r.expected_pages for r in rows if r.task == t) for t in range(8)]
    assert {r.task for r in rows} <= set(range(8))
    assert all(loads[r.task] - min(loads) <= r.expected_pages for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_unseen_plans_agree_with_sql(spark, folder):
    assert_same(S.unseen_plans_estimate(spark, sf_dir(folder)), duck(sf_dir(folder)), S.UNSEEN_PLANS_SQL)


def test_unseen_plans_of_known_losses(spark):
    """Made-up collections that each return a plan with known chance: the interval holds the true loss in most counties."""
    import json
    from datetime import datetime
    from planscope.sources.fetch import LANDED_SCHEMA
    rng, hits, rows, lost = np.random.default_rng(7), 0, [], {}
    for county in range(40):
        chance, seen = rng.uniform(0.2, 0.6, 100), set()
        for run in range(5):
            ids = [f"p{i}" for i in np.flatnonzero(rng.random(100) < chance)]
            seen |= set(ids)
            body = json.dumps({"total": len(ids), "plans": [{"id": i} for i in ids]})
            rows.append((len(rows), run, f"{county:05}", "TX", "75001", 2025, 0, 100, 1, 200, body, datetime(2025, 1, 1), datetime(2025, 1, 1)))
        lost[f"{county:05}"] = 100 - len(seen)
    for r in S.unseen_plans(spark.createDataFrame(rows, LANDED_SCHEMA)).collect():
        hits += r.unseen_low <= lost[r.countyfips] <= r.unseen_high
    assert hits >= 32
