"""Fingerprints against exact similarity and a plain restatement of the neighbour rule, on rows made up here."""
import hashlib
from collections import Counter

import numpy as np

from planscope.llm.fingerprints import compare_neighbours, fingerprint, likeness


def exact(a, b):
    pairs = [Counter(zip(t.lower().split(), t.lower().split()[1:])) for t in (a, b)]
    return sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())


def test_collisions_match_generalised_jaccard():
    rng = np.random.default_rng(3)
    errors = []
    for share in np.linspace(0, 1, 60):
        a = " ".join(rng.choice([f"w{i}" for i in range(12)], 300))  # few words, so that pairs repeat
        cut = int(len(a) * share)
        b = a[:cut] + " " + " ".join(rng.choice([f"v{i}" for i in range(12)], 300 - int(300 * share)))
        errors.append(likeness(fingerprint(a), fingerprint(b)) - exact(a, b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    texts = {i * 3: " ".join(rng.choice(["ä", "bb", "ccc", "déf", "e"], rng.integers(0, 40))) for i in range(100)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(301, None, "x"), (302, " ", "x"), (303, "long one " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    found = {r.doc_id: r for r in compare_neighbours(docs, partitions=7).collect()}
    assert len(found) == len(rows)
    for i, (id_, text, _) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = found[id_]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprint(text).tobytes().hex() and r.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert compare_neighbours(spark.createDataFrame([], schema)).count() == 0
    one = compare_neighbours(spark.createDataFrame([(5, "just one text here")], schema)).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    same = spark.createDataFrame([(7, "a copy"), (7, "a copy"), (None, "x"), (None, None), (7, "b")] * 3, schema)
    assert compare_neighbours(same, partitions=4).count() == 15
