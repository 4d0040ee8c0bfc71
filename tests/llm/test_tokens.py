"""Token counts and packing against the tokenizer library, on rows made up here."""
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from planscope.llm.sequence_packing import WindowPacker, pack_sequences
from planscope.llm.token_counts import count_tokens
from planscope.llm.tokenizer import CorpusTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", None, " ", "plain words here", "two  spaces   three \n and a line\n\n  end  ", "a<|endoftext|>b <|endoftext|>",
    "Größe: 1234 €  x 　y, \U0001f600‍", "x" * 5000, "long text with words " * 8000, "it's they'll 'S\t\tq\r\n", "plain words here",
]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, doc long")


def test_ids_and_pieces_match_the_library(expected):
    ours = CorpusTokenizer(PATH)
    assert ours.fast is not None
    assert ours.encode([t or "" for t in TEXTS]) == expected
    for text, ids in zip(TEXTS, expected):
        assert sum(ours.encode(list(ours.pieces(text or "", 40))), []) == ids


def test_counts(spark, expected):
    rows = count_tokens(docs(spark), PATH, limit=512, piece_chars=100).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len((t or "").encode()), len(e), len(e) > 512) for i, (t, e) in enumerate(zip(TEXTS, expected))]
    assert count_tokens(docs(spark).limit(0), PATH, limit=512).count() == 0


def test_packing_holds_every_id_once(spark, expected):
    rows = pack_sequences(docs(spark).coalesce(1), PATH, end_id=1, size=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert sorted(pieces) == list(range(len(TEXTS)))
    for i, ids in enumerate(expected):
        ids, at = np.array([*ids, 1], dtype="<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    lengths = []
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        assert [r.offset for r in s] == [sum(x.length for x in s[:i]) for i in range(len(s))]
        lengths.append(sum(r.length for r in s))
    assert max(lengths) <= 256
    assert sum(n & (n - 1) != 0 for n in lengths) <= 1
    assert pack_sequences(docs(spark).limit(0), PATH, end_id=1).count() == 0


def test_level_rule_prefers_uneven_levels():
    packer = WindowPacker(10)
    for doc, n in enumerate([6, 4, 7, 3]):
        packer.add(doc, np.arange(n, dtype="<u4"))
    assert [[p[0] for p in w] for w in packer.done] == [[0, 1], [2, 3]]


def test_open_windows_stay_bounded():
    packer = WindowPacker(100, max_open=8)
    for doc in range(500):
        packer.add(doc, np.arange(70, dtype="<u4"))  # no two of them fit one window whole
        assert packer.levels.sum() <= 8
    packer.finish()
    assert sum(len(p[2]) for w in packer.done for p in w) == 500 * 70
    assert len(packer.done) <= 352
