from itertools import combinations

import pytest
from planscope.operators.graph import components


def test_components_on_a_chain_and_a_star(spark):
    # Made-up graph: a chain a-b-c-d through hubs, a star around hub h, and a loner.
    edges = [(1, "a", "p1"), (1, "b", "p1"), (1, "b", "p2"), (1, "c", "p2"), (1, "c", "p3"), (1, "d", "p3"),
             (1, "x", "h"), (1, "y", "h"), (1, "z", "h"), (1, "q", "solo"), (2, "d", "p1"), (2, "a", "p1")]
    df = spark.createDataFrame(edges, "year int, node string, hub string")
    got = {(r.year, r.node): (r.component_id, r.component_size) for r in components(df, ["year"], "node", "hub").collect()}
    assert got[(1, "d")] == ("a", 4) and got[(1, "z")] == ("x", 3) and got[(1, "q")] == ("q", 1)
    assert got[(2, "d")] == ("a", 2)


def _brute(sets, threshold):
    out = set()
    for (y1, p1, s1), (y2, p2, s2) in combinations(sets, 2):
        if y1 != y2:
            continue
        a, b = set(s1), set(s2)
        j = len(a & b) / len(a | b)
        if j >= threshold:
            out.add((y1, min(p1, p2), max(p1, p2), round(j, 9)))
    return out
