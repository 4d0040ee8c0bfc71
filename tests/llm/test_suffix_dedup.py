"""Repeated byte strings against brute force, on made-up texts."""
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from planscope.llm import suffix_dedup
from planscope.llm.suffix_dedup import without_repeats


def brute_force(texts, length):
    """The expected (n_bytes, n_removed, n_spans, kept) of texts in the order of their ids."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return result


def made_up_texts(rng):
    draw = lambda n: "".join(rng.choice(list("abcdeéß 漢"), n))
    passages = [draw(int(n)) for n in rng.integers(15, 200, 12)]
    texts = ["", None, "a" * 500, "ha " * 200, "b" + "a" * 300, draw(19), passages[0]]
    for _ in range(120):
        parts = [draw(int(rng.integers(0, 40))) + str(rng.choice(passages))[int(rng.integers(0, 12)) :] for _ in range(int(rng.integers(1, 5)))]
        texts.append("".join(parts))
    return texts + texts[20:40]


@pytest.mark.parametrize("length", [17, 20, 100])
def test_against_brute_force(spark, length):
    texts = made_up_texts(np.random.default_rng(length))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_hash string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, length)


def test_crowded_suffixes():
    """The same result when all samples stand for few windows each."""
    texts = made_up_texts(np.random.default_rng(4))
    data = [t.encode() for t in texts if t]
    keys = [suffix_dedup.sample_suffixes(np.frombuffer(d, np.uint8), np.full(len(d), len(d)), 40).key for d in data]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(data))), "text_hash": [0] * len(data), "text": [d.decode() for d in data], "keys": [k.view(np.int64) for k in keys]})
    rows = pa.Table.from_batches(suffix_dedup._suffixes(batch, 40, np.concatenate(keys)))
    spans = {(i, s, e) for i, s, e, a in zip(*(rows.column(c).to_pylist() for c in ("id", "at", "stop", "after"))) if a is None}
    rest = rows.filter(pc.is_valid(rows.column("after"))).sort_by([("key", "ascending"), ("after", "ascending")])
    more = suffix_dedup._repeats(rest, 40)
    spans |= set(zip(*(more.column(c).to_pylist() for c in ("id", "start", "stop"))))
    for i, (expected, text) in enumerate(zip(brute_force([d.decode() for d in data], 40), data)):
        gone = np.zeros(len(text), bool)
        for _, start, stop in (s for s in spans if s[0] == i):
            gone[start:stop] = True
        assert int(gone.sum()) == expected[1]


def test_texts_longer_than_a_block(spark):
    rng = np.random.default_rng(7)
    draw = lambda n: rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    long, passage = draw(3 << 20), draw(5000)
    edge = (1 << 20) - 2500  # the copy lies across the edge of two blocks
    docs = spark.createDataFrame([(1, passage), (2, long[:edge] + passage + long[edge:])], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    assert found == {1: (0, 0), 2: (5000, 1)}


def test_odd_rows(spark):
    text = hashlib.sha512(b"a").hexdigest()
    rows = [("b", text), ("a", text), ("a", text), (None, text), ("c", None), ("c", text[1:] + "x"), ("c", "x" + text[:-1])]
    docs = spark.createDataFrame(rows, "name string, body string")
    found = sorted((str(r.name), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(docs, 100, "name", "body").collect())
    assert found == [("None", 128, 0, 0), ("a", 128, 0, 0), ("a", 128, 0, 0), ("b", 128, 128, 1), ("c", 0, 0, 0), ("c", 128, 127, 1), ("c", 128, 127, 1)]
    assert without_repeats(docs.limit(0), 100, "name", "body").count() == 0
