"""Language and toxicity models: held-out accuracy on the tables, and made-up odd rows."""
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planscope.llm.language_id import document_languages, fit_languages, identify_languages
from planscope.llm.samples import labelled_sample
from planscope.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, term_automaton, window_features
from planscope.sources.tables import read_table
from planscope.session import checkpoint_dir

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def accepted(automaton, word):
    state = 1
    for c in word:
        state = automaton.step[state, automaton.symbol[ord(c)]]
    return automaton.term[state], automaton.edits[state]


def test_automaton_against_edit_distance():
    rng = np.random.default_rng(1)
    terms = ["abcab", "bcabca", "cab", "aäbcc", "abcaa"]
    automaton = term_automaton(terms)
    words = ["".join(rng.choice(list("abcä"), n)) for n in rng.integers(1, 8, 3000)] + terms
    for word in words:
        near = min((distance(word, t), i) for i, t in enumerate(terms) if len(t) >= 5 or word == t)
        term, edits = accepted(automaton, word)
        assert (term >= 0) == (near[0] <= 1)
        assert term < 0 or edits == near[0] == distance(word, terms[term])


def test_windows_tell_quotations():
    automaton = term_automaton(["grumbler", "oaf"])  # made-up insults
    texts = pa.array(["You grumbler and oaf", 'They said "you grumbler" and left', "Gramblers", None, "oafs", "GRUMBLER"])
    counts = np.expm1(window_features(texts, automaton)).round().astype(int).tolist()
    assert counts == [[2, 2, 2, 0, 0], [0, 0, 0, 0, 1], [0, 0, 0, 0, 0], [0, 0, 0, 0, 0], [0, 0, 0, 0, 0], [1, 1, 1, 0, 0]]


def test_toxicity_on_held_out_labels(spark):
    checkpoint_dir(spark)
    scored = document_toxicity(spark, DATA).join(read_table(spark, DATA, "labels"), "doc_id").where("held_out")
    right, n, found, toxic = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*"), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")).first()
    assert n > 500 and right > 0.97 and found > 0.9 * toxic


def test_languages_on_held_out_documents(spark):
    found = document_languages(spark, DATA).join(read_table(spark, DATA, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    n, right = found.agg(F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert n > 1500 and right > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, lang_score string"
    rows = [(i, t, l, "x") for i in range(40) for t, l in (("the cat sat on the mat", "en"), ("der hund lief durch den wald", "de"), ("le chat est dans la maison", "fr"))]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)] + [(None, None, None, None), (900, "", "en", None), (901, "12 ... €", "de", None)], schema)
    model = fit_languages(docs)
    odd = spark.createDataFrame([(1, None, None, None), (None, "", None, None), (3, "12 € !", "en", None), (4, "the mat", None, None), (4, "the mat " * 50000, None, None)], schema)
    assert [r.lang_pred for r in identify_languages(odd.coalesce(1), model).collect()] == ["und", "und", "und", "en", "en"]
    assert identify_languages(odd, fit_languages(docs.limit(0))).where("lang_pred = 'und'").count() == 5
    assert identify_languages(odd.limit(0), model).count() == 0
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(1, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    learnt = fit_toxicity(docs, labels)
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, learnt).collect())
    assert score_toxicity(odd, fit_toxicity(docs.limit(0), labels)).where("predicted = 0").count() == 5


def test_sample_of_a_frequent_label(spark):
    rows = spark.range(8_000_000).select("id", F.when(F.col("id") < 3, "rare").otherwise("frequent").alias("label"))
    found = {r.label: r["count"] for r in labelled_sample(rows, "id", "label", 7).groupBy("label").count().collect()}
    assert found["rare"] == 3 and 1 <= found["frequent"] <= 20
