"""Successive searches aligned, against plain lists and subsequences."""
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck, sf_dir
from planscope.operators.sequences import longest_increasing
from planscope.plans import sql_fragments as Q
from planscope.plans.alignment import align_collections, mark_moved


def fewest_moves(values):
    """Elements outside a longest increasing subsequence, by its definition on growing prefixes."""
    best = []
    for i, v in enumerate(values):
        best.append(1 + max((best[j] for j in range(i) if values[j] < v), default=0))
    return len(values) - max(best, default=0)


def test_longest_increasing():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 5, 8] * 20 + [60]:
        values = rng.permutation(n).tolist()
        kept = longest_increasing(values)
        chosen = [v for v, k in zip(values, kept) if k]
        assert chosen == sorted(chosen) and n - len(chosen) == fewest_moves(values)
        if n <= 8:
            assert not any(list(c) == sorted(c) for c in combinations(values, len(chosen) + 1))


def test_fewest_rows_move(spark):
    rng = np.random.default_rng(2)
    orders = {}
    for key in range(40):
        order = list(range(int(rng.integers(1, 60))))
        for _ in range(int(rng.integers(0, 5))):
            order.insert(int(rng.integers(0, len(order))), order.pop(int(rng.integers(0, len(order)))))
        orders[key if key else None] = order
    rows = [(k, 3 * i, 2 * p + 1) for k, order in orders.items() for i, p in enumerate(order)]
    marked = mark_moved(spark.createDataFrame(rows, "k int, a long, b long"), ["k"], "a", "b")
    found = {r.k: r for r in marked.groupBy("k").agg(F.sort_array(F.collect_list(F.struct("a", "b", "moved"))).alias("rows")).collect()}
    for key, order in orders.items():
        kept = [x.b for x in found[key].rows if not x.moved]
        assert len(found[key].rows) == len(order) and kept == sorted(kept) and len(order) - len(kept) == fewest_moves(order)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_agrees_with_plain_lists(spark, folder):
    sql = f"""WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE}, {Q.COLLECTION_SUMMARY_CTE},
      begun AS (SELECT {Q.COLL}, min(fetched_at) AS begun FROM pages GROUP BY ALL),
      ids AS (SELECT {Q.COLL}, {Q.text('plan', 'id')} AS plan_id, min(position) AS position FROM page_plans GROUP BY ALL)
      SELECT {', '.join('s.' + c for c in Q.PLACE_COLS)}, begun, s.run_id, plan_id, position FROM summary s JOIN begun b ON {Q.on('s', 'b', Q.COLLECTION_COLS)}
      LEFT JOIN ids i ON {Q.on('s', 'i', Q.COLLECTION_COLS)} WHERE complete ORDER BY ALL"""
    places = {}
    for *place, begun, run, plan, position in duck(sf_dir(folder)).execute(sql).fetchall():
        plans = places.setdefault(tuple(place), {}).setdefault((begun, run), {})
        if plan is not None:
            plans[plan] = position
    expected, moves = {}, {}
    for place, runs in places.items():
        ordered = sorted(runs.items())
        for ((_, before), old), ((_, run), new) in zip(ordered, ordered[1:]):
            expected |= {(run, *place, p): (before, new.get(p), old.get(p)) for p in old.keys() | new.keys()}
            moves[run, *place] = fewest_moves([old[p] for p in sorted(new, key=new.get) if p in old])
    rows = align_collections(spark, sf_dir(folder)).collect()
    assert {tuple(r[:6]): tuple(r[6:9]) for r in rows} == expected and len(rows) == len(expected) and (expected or folder == "odd")
    for r in rows:
        assert r.n_moved == moves[tuple(r[:5])]
        assert (r.change == "lost") == (r.position is None) and (r.change == "appeared") == (r.previous_position is None)
    for key, n in moves.items():
        assert n == sum(r.change == "moved" for r in rows if tuple(r[:5]) == key)
