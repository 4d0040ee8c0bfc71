"""Groups of similar documents against all pairs, on made-up chains and clusters of near copies."""
import re

import numpy as np
import pytest

from planscope.llm.ngram_join import similar_groups


def expected(rows, k, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (id_, _) in enumerate(rows):
        if id_ is not None:
            least[root(i)] = min(least.get(root(i), id_), id_)
    return sorted(((id_, len(s), least.get(root(i)) if s else id_) for i, ((id_, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_against_all_pairs(spark, k, percent):
    rng = np.random.default_rng(k)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "one two", "ONE\ttwo", "one two three", "z " * 20000]
    passage = list(rng.choice(vocabulary, 60))
    for n in (12, 40, 90, 150):
        base = list(rng.choice(vocabulary, n))
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + n // 30)):
                copy[rng.integers(0, n)] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base  # chains whose ends differ
    texts += [" ".join([*passage, *rng.choice(vocabulary, rng.integers(1, 90))]) for _ in range(60)]
    ids = rng.permutation(len(texts)).tolist()
    rows = [*zip(ids, texts), (None, texts[20]), (ids[30], texts[30]), (ids[31], texts[90])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(3)
    found = similar_groups(docs, k, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows, k, percent)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
