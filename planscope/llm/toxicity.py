"""Toxicity scores from a learnt lexicon, misspellings included, and the words around each hit.

The lexicon's trie is intersected with the Levenshtein automata of its terms
once, which gives one deterministic automaton for all terms within an edit.
Texts run through it as arrays: one table lookup per letter, for all words of a
batch at a time, and most words leave it after two or three letters.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.samples import held_out, labelled_sample
from planscope.llm.text_arrays import slices
from planscope.sources.tables import read_table

_TABLE = 0x3000  # characters from here on are letters outside every lexicon
_QUOTES = "\"“”„«»‟❝❞"


class TermAutomaton(NamedTuple):
    """``step[state, symbol]`` is the next state; 0 is dead and 1 the start."""

    step: np.ndarray
    term: np.ndarray  # the term that a word ending in a state is, or -1
    edits: np.ndarray
    symbol: np.ndarray  # of each character: 0 no letter, 1 a letter of no term, else one of the terms'


def term_automaton(terms: list[str], min_fuzzy: int = 5) -> TermAutomaton:
    """Accepts every term, and for terms of ``min_fuzzy`` letters or more also words one edit away."""
    lowered = [chr(c).lower() if len(chr(c).lower()) == 1 else chr(c) for c in range(_TABLE)]
    letters = sorted({c for t in terms for c in t if ord(c) < _TABLE})
    number = {c: i + 2 for i, c in enumerate(letters)}
    symbol = np.array([number.get(c, 1) if c.isalpha() else 0 for c in lowered], dtype=np.int32)

    children, ends, longest = [{}], [-1], [0]
    for i, term in enumerate(terms):
        node, path = 0, [0]
        for c in term:
            if (s := number.get(c, 1)) not in children[node]:
                children[node][s] = len(children)
                children.append({})
                ends.append(-1)
                longest.append(0)
            node = children[node][s]
            path.append(node)
        ends[node] = i
        for n in path:
            longest[n] = max(longest[n], len(term))

    def closed(items: set[tuple[int, int]]) -> frozenset:
        """With the nodes that a missing letter leads to; nodes that only short terms pass allow no edit."""
        items |= {(child, 1) for node, edits in items if not edits for child in children[node].values()}
        return frozenset((n, e) for n, e in items if not e or ((n, 0) not in items and longest[n] >= min_fuzzy))

    def accepts(state: frozenset) -> tuple[int, int]:
        found = [(e, ends[n]) for n, e in state if ends[n] >= 0 and (not e or len(terms[ends[n]]) >= min_fuzzy)]
        return min(found, default=(0, -1))

    start = closed({(0, 0)})
    states, rows, queue = {frozenset(): 0, start: 1}, {}, [start]
    while queue:
        state = queue.pop()
        row = rows[states[state]] = np.zeros(len(letters) + 2, dtype=np.int32)
        exact = [n for n, e in state if not e]
        edited = {(n, 1) for n in exact} | {(c, 1) for n in exact for c in children[n].values()}  # an added or a wrong letter
        symbols = range(1, len(letters) + 2) if exact else {s for n, _ in state for s in children[n]}
        for s in symbols:
            after = closed({(children[n][s], e) for n, e in state if s in children[n]} | edited)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row[s] = states[after]
    found = [(0, -1)] * len(states)
    for state, i in states.items():
        found[i] = accepts(state)
    step = np.zeros((len(states), len(letters) + 2), dtype=np.int32)
    for i, row in rows.items():
        step[i] = row
    return TermAutomaton(step, np.array([t for _, t in found]), np.array([e for e, _ in found]), symbol)


def window_features(texts: pa.Array, automaton: TermAutomaton, window: int = 12) -> np.ndarray:
    """Per text: distinct terms used, most terms within ``window`` words, uses, misspelt uses, quoted uses (as logarithms).

    A use is quoted if a quotation mark stands at most ``window`` words before it
    and another one at most as many after it; quoted uses count only as such.
    """
    texts = pc.fill_null(texts, "")
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = np.where(points < _TABLE, automaton.symbol[np.minimum(points, _TABLE - 1)], 1)
    inside = symbols > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][sizes > 0]
    first[heads] = inside[heads]
    start = np.flatnonzero(first)
    state, word, at = np.ones(len(start), np.int32), np.arange(len(start)), start.copy()
    limit = bounds[np.searchsorted(bounds, start, side="right")]
    hits, ends = [], []
    while len(word):
        over = at >= limit[word]
        read = np.where(over, 0, symbols[np.minimum(at, len(symbols) - 1)]) if len(symbols) else at
        done = read == 0
        hits.append(word[done])
        ends.append(state[done])
        state = automaton.step[state[~done], read[~done]]
        word, at = word[~done][state > 0], at[~done][state > 0] + 1
        state = state[state > 0]
    hits, ends = np.concatenate([*hits, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*ends, np.zeros(0, np.int32)]).astype(np.int64)
    matched = automaton.term[ends] >= 0
    order = np.argsort(hits[matched])
    hits, ends = hits[matched][order], ends[matched][order]
    terms, edits = automaton.term[ends], automaton.edits[ends]
    doc = np.searchsorted(bounds, start[hits], side="right") - 1

    # Distances to quotation marks in words of the same text.
    marks = np.flatnonzero(np.isin(points, [ord(c) for c in _QUOTES]))
    quoted = np.zeros(len(hits), bool)
    if len(marks) and len(hits):
        mark_word, mark_doc = np.searchsorted(start, marks), np.searchsorted(bounds, marks, side="right") - 1
        after = np.searchsorted(marks, start[hits])
        left, right = np.maximum(after - 1, 0), np.minimum(after, len(marks) - 1)
        quoted = (after > 0) & (after < len(marks)) & (mark_doc[left] == doc) & (mark_doc[right] == doc)
        quoted &= (hits - mark_word[left] <= window) & (mark_word[right] - hits <= window)

    count = lambda rows: np.bincount(doc[rows], minlength=len(texts))
    open_ = np.flatnonzero(~quoted)
    different = np.unique(doc[open_] * (len(automaton.term) + 1) + terms[open_], return_index=True)[1]
    near = np.searchsorted(hits[open_], hits[open_] + window, side="right")
    near = np.minimum(near, np.searchsorted(doc[open_], doc[open_], side="right")) - np.arange(len(open_))
    densest = np.zeros(len(texts), np.int64)
    np.maximum.at(densest, doc[open_], near)
    return np.log1p(np.column_stack([count(open_[different]), densest, count(open_), count(np.flatnonzero(~quoted & (edits > 0))), count(np.flatnonzero(quoted))]))


def logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights and, last, the bias of a ridge logistic regression, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights, penalty = np.zeros(rows.shape[1]), np.append(np.full(rows.shape[1] - 1, ridge), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty + 1e-9), slope)
    return weights


class ToxicityModel(NamedTuple):
    terms: list[str]
    automaton: TermAutomaton
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(window_features(texts, self.automaton) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, min_share: float = 0.002, min_precision: float = 0.9, max_terms: int = 400) -> ToxicityModel:
    """Learns the lexicon and the weights from about ``per_label`` documents of each label outside the held-out fold.

    A term is a word in at least ``min_share`` of the toxic sample (three texts
    at least) that is ``min_precision`` as often toxic as not, both samples
    counted as equally large; at most the ``max_terms`` most frequent ones are
    kept. A document with both labels counts as toxic.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled_sample(known, "doc_id", "toxic", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # bounded by per_label
    sample = sample.where(F.col("text").isNotNull()).groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    share = F.sum("toxic") / F.lit(max(toxic, 1))
    other = F.sum(1 - F.col("toxic")) / F.lit(max(clean, 1))
    found = (words.where("length(word) > 2").groupBy("word").agg(F.sum("toxic").alias("uses"), share.alias("share"), other.alias("other"))
             .where((F.col("uses") >= max(3, min_share * toxic)) & (F.col("share") >= min_precision * (F.col("share") + F.col("other"))))
             .orderBy(F.desc("uses"), "word").limit(max_terms).collect())
    terms = [r.word for r in found]
    automaton = term_automaton(terms)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = window_features(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["toxic", "features"])

    learnt = sample.select("text", F.col("toxic").cast("int")).mapInArrow(features, "toxic int, features array<double>").toArrow()
    rows = np.array(learnt.column("features").to_pylist(), dtype=float).reshape(-1, 5)
    weights = logistic(rows, learnt.column("toxic").to_numpy()) if len(sizes) == 2 else np.array([0.0] * 5 + [5.0 if toxic else -5.0])
    return ToxicityModel(terms, automaton, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``score`` from 0 to 1, and ``predicted`` (1 from a score of 0.5).

    The whole text is read, and nothing else of the row. A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.score(batch.column("text")))], names=["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(scores, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
