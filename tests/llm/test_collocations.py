"""Phrases against plain counting, and the counters against dictionaries, on made-up texts."""
import re
from collections import Counter

import numpy as np
import pytest

from planscope.llm.collocations import Numbering, highest, phrases
from planscope.llm.counting_filter import merge, pack, unpack


@pytest.mark.parametrize("bits", [1, 7, 8, 30, 63])
def test_filters_keep_keys_and_counts(bits):
    rng = np.random.default_rng(bits)
    lists = []
    for n in (0, 1, 500, 3000):
        keys = np.unique(rng.integers(0, 1 << bits, n, dtype=np.uint64))
        counts = rng.integers(1, 600, len(keys))
        lists.append(unpack(pack(keys, counts, bits)))
        assert (lists[-1][0] == keys).all() and (lists[-1][1] == counts).all()
    expected = Counter()
    for keys, counts in lists:
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    assert dict(zip(*(x.tolist() for x in merge(lists)))) == expected


@pytest.mark.parametrize("numbering", [Numbering(2, 0), Numbering(5, 5), Numbering(21, 3), Numbering(30, 27), Numbering(31, 31)])
def test_keys_can_be_turned_back(numbering):
    numbers = np.random.default_rng(1).integers(1, 1 << numbering.bits, (3, 200))
    numbers[2, ::2] = 0
    for part, key, phrase in zip(*numbering.keys(*numbers), numbers.T):
        assert key < 1 << 3 * numbering.bits - numbering.parts
        assert [int(x[0]) for x in numbering.phrases(int(part), np.array([key]))] == phrase.tolist()


def count_all(rows, least):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            found = re.findall(r"[^ \t]+", "".join(c.lower() if c.isascii() else c for c in piece))
            words[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    result = []
    for phrase, a in counts.items():
        lang, *w = phrase
        if a < least or len(w) == 1:
            continue
        if len(w) == 2 and any(2 * f >= a and f >= least and len(p) == 4 and p[0] == lang and tuple(w) in (p[1:3], p[2:4]) for p, f in counts.items()):
            continue
        score, _, left, right = min((1000000 * a * a // (counts[lang, *w[:k]] * counts[lang, *w[k:]]), k, counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w)))
        result.append((lang, " ".join(w), a, left, right, words[lang], score))
    return sorted(result)


def test_against_plain_counting(spark):
    rng = np.random.default_rng(9)
    vocabulary = ["New", "york", "été", "the", "of", "x,y", "a", "(b)", "A", "É"] + [f"w{i}" for i in range(60)]
    share = 1 / np.arange(1, 71)
    rows = []
    for i in range(300):
        chosen = rng.choice(vocabulary, int(rng.integers(0, 60)), p=share / share.sum())
        text = "".join(w + str(rng.choice([" ", " ", "  ", "\t", ". ", "\n", "\xa0"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.04, 0.01])) for w in chosen)
        rows.append((["de", "en", None, "und"][i % 4], text))
    rows += [("de", None), ("fr", ""), (None, "one"), ("en", "the the the the " * 50), ("en", "the the the the " * 50)]
    found = phrases(spark.createDataFrame(rows, "lang string, text string").repartition(4), least=5)
    assert found.columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
    expected = count_all(rows, 5)
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected
    ranked = [(p, r) for lang in ("de", "en", "und") for r, p in enumerate(sorted((p for p in expected if p[0] == lang), key=lambda p: (-p[6], -p[2], p[1].encode()))[:9], 1)]
    assert sorted(((*r[:7],), r["rank"]) for r in highest(found, 9).collect()) == sorted(ranked)
    assert phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
