"""Ranked search against scoring every document, on made-up texts."""
import math
import re
from collections import Counter

import numpy as np
import pytest

from planscope.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def score_all(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    result = []
    for item in {i for i, _ in queries}:
        asked = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc_id, c, n in counts:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("group", [1000, 7])
def test_against_all_scores(spark, group):
    rng = np.random.default_rng(3)
    vocabulary = [f"Wort{i}" if i % 3 else f"é{i}ß" for i in range(900)]
    share = 1 / np.arange(1, 901)
    draw = lambda n: " ".join(rng.choice(vocabulary, int(n), p=share / share.sum()))
    docs = [(i, draw(rng.integers(1, 60))) for i in range(700)] + [(700, draw(9000)), (701, "a " * 3000), (702, ""), (703, None), (None, draw(50)), (704, "?!"), (5, draw(20))]
    docs += [(800 + i, docs[3][1]) for i in range(30)]
    queries = [(i, draw(rng.integers(1, 25))) for i in range(20)] + [(20, docs[3][1]), (21, ""), (22, None), (None, "wort1"), (3, "WORT2, a"), (23, "unknown")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(queries, "item_id long, text string"), group=group)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == score_all(docs, queries, 10)


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], "doc_id string, text string, item_id string")
    some = spark.createDataFrame([("a", "b c", "i")], "doc_id string, text string, item_id string")
    assert rank_documents(empty, some).count() == rank_documents(some, empty).count() == 0
    assert [r.doc_id for r in rank_documents(some, some).collect()] == ["a"]
