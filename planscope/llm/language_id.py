"""Language identification in two steps: the family first, then the language within it.

Close relatives share most letter sequences, so a model that must tell all
languages apart at once spends its weights on the easy contrasts. Here linear
support vector machines first separate families, and then each pair of languages of one
family has a machine of its own.
"""
from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.samples import held_out, labelled_sample
from planscope.llm.text_arrays import LOWER, PUNCTUATION, slices, utf8
from planscope.sources.tables import read_table

#: Families of common languages by ISO code; a code that isn't listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(["en", "de", "nl", "sv", "da", "no", "is", "af"], "germanic"),
    **dict.fromkeys(["fr", "es", "it", "pt", "ro", "ca", "gl"], "romance"),
    **dict.fromkeys(["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"], "slavic"),
}
UNDETERMINED = "und"
DIMENSIONS = 4096
_ROWS = 128  # texts profiled at once


def letter_profiles(texts: pa.Array) -> np.ndarray:
    """Per text, the shares of hashed letters with their two neighbours; all zero without letters."""
    data, offsets = utf8(texts)
    plain = np.where(PUNCTUATION[data] | ((data >= 48) & (data < 58)), np.uint8(32), LOWER[data]).astype(np.uint32)
    before, after = np.full(len(plain), 32, np.uint32), np.full(len(plain), 32, np.uint32)
    before[1:], after[:-1] = plain[:-1], plain[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[heads] = 32
    after[heads[1:] - 1] = 32
    at = np.flatnonzero(plain != 32)
    place = ((before[at] * np.uint32(65536) + plain[at] * np.uint32(256) + after[at]) * np.uint32(2654435761)) >> np.uint32(20)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))[at]
    counts = np.bincount(doc * DIMENSIONS + place, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def linear_svm(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, epochs: int = 20) -> np.ndarray:
    """Weights of a support vector machine with squared hinge loss, by dual coordinate descent; the last one is the bias."""
    rows = np.hstack([rows, np.full((len(rows), 1), 0.1, rows.dtype)])
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    norms, order = (rows * rows).sum(axis=1) + 0.5 / cost, np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (rows[i] @ weights) - 1 + 0.5 * alpha[i] / cost
            new = max(alpha[i] - slope / norms[i], 0.0)
            weights += (new - alpha[i]) * signs[i] * rows[i]
            alpha[i] = new
    return weights


class LanguageModel:
    """Machines for each pair of families, and for each pair of languages of one family."""

    def __init__(self, profiles: np.ndarray, languages: list[str], families: Mapping[str, str]):
        known = sorted(set(languages))
        self.members: dict[str, list[str]] = {}
        for language in known:
            self.members.setdefault(families.get(language, language), []).append(language)
        of = np.array([families.get(x, x) for x in languages])
        self.groups = [(sorted(self.members), of)] + [(m, np.array(languages)) for m in self.members.values()]
        self.pairs, weights = [], []
        for names, label in self.groups:
            for a, b in combinations(names, 2):
                rows = np.flatnonzero((label == a) | (label == b))
                self.pairs.append((a, b))
                weights.append(linear_svm(self._scaled(profiles[rows]), np.where(label[rows] == a, 1.0, -1.0)))
        self.groups = [names for names, _ in self.groups]
        self.weights = np.array(weights, dtype=np.float32).reshape(-1, DIMENSIONS + 1)

    @staticmethod
    def _scaled(profiles: np.ndarray) -> np.ndarray:
        """Square roots of shares have length 1, and keep rare letters from vanishing beside frequent ones."""
        return np.sqrt(profiles)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how clear it is: the smallest margin on the way, as a number from 0 to 1."""
        margins = self._scaled(profiles) @ self.weights[:, :-1].T + 0.1 * self.weights[:, -1]
        first, winners, clear = 0, [], []
        for names in self.groups:
            votes = np.zeros((len(profiles), len(names)))
            least = np.full((len(profiles), len(names)), 10.0)
            for i, j in combinations(range(len(names)), 2):
                m = margins[:, first]
                first += 1
                votes[:, i] += (m >= 0) + np.tanh(m) / 1000
                votes[:, j] += (m < 0) - np.tanh(m) / 1000
                least[:, i], least[:, j] = np.minimum(least[:, i], m), np.minimum(least[:, j], -m)
            best = votes.argmax(axis=1)
            winners.append(np.array(names)[best])
            clear.append(least[np.arange(len(best)), best])
        language, margin = winners[0].astype(object), clear[0].copy()
        for family, names, margin_within in zip(self.members, winners[1:], clear[1:]):
            rows = winners[0] == family
            language[rows] = names[rows]
            margin[rows] = np.minimum(margin[rows], margin_within[rows])
        return language, 1 / (1 + np.exp(-2 * margin))


def fit_languages(docs: DataFrame, per_language: int = 600, families: Mapping[str, str] = FAMILIES) -> LanguageModel | None:
    """Learns from a sample of about ``per_language`` documents of each language outside the held-out fold.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Rows without text, letters or
    a language are left out; None if nothing is left.
    """
    rows = docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=_ROWS):
            found = letter_profiles(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([p.tobytes() for p in found], pa.binary())], names=["lang", "profile"])

    sample = labelled_sample(rows, "doc_id", "lang", per_language).select("text", "lang")
    learnt = sample.mapInArrow(profiles, "lang string, profile binary").toArrow().sort_by([("lang", "ascending"), ("profile", "ascending")])
    if not learnt.num_rows:
        return None
    table = np.frombuffer(b"".join(learnt.column("profile").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(table, learnt.column("lang").to_pylist(), families)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score`` (replacing columns of these names).

    A null text, one without letters, and every text if there is no model are
    ``und`` with score 0. The whole text counts; the prediction uses no other column.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    docs = docs.select(*(f"`{c}`" for c in kept))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, max_rows=_ROWS):
            texts = batch.column(text)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            language, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if shared.value is not None:
                language, score = shared.value.predict(letter_profiles(texts))
            found = [pa.array(np.where(lettered, language, UNDETERMINED), pa.string()), pa.array(np.where(lettered, score, 0.0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
