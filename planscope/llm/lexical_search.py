"""Ranked search for the words of texts, over bit-sliced signatures.

Documents of similar size are indexed in blocks. A block holds one bitmap over its documents for each slot of a
Bloom filter, so that a term's documents are found by joining a few bitmaps. A term is entered once for each level of
occurrences that it reaches. Signatures may name too many documents or occurrences, never too few: the weighted sum
over a query's terms is an upper bound of a document's score. The documents with the highest bounds are scored
exactly first; then all those whose bound reaches the score of the last of them.
"""
from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.llm.text_arrays import PUNCTUATION, mix, slices, utf8, words
from planscope.session import shared_folder
from planscope.sources.tables import read_table

#: Occurrences from which a term has one more entry in a signature.
_LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256, 1024, 1 << 40])
_HASHES = 5  # slots of an entry
_SLOTS = 10  # slots for each entry of a document, at least
_LENGTH_SHARE = 90  # percent of a score's length allowance that grows with the document's length


def _slots(term: np.ndarray, level: np.ndarray, width: int) -> np.ndarray:
    """The slots of entries in signatures of ``width`` slots, one row per entry."""
    value = mix(term + mix(level.astype(np.uint64)))
    low, high = value & np.uint64(0xFFFFFFFF), value >> np.uint64(32) | np.uint64(1)
    return ((low[:, None] + high[:, None] * np.arange(_HASHES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _counted(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arrays (text, term, occurrences) of the terms of each text, or of the known ones, and all texts' sizes in terms."""
    found = words(*utf8(texts), PUNCTUATION)
    sizes = np.bincount(found.doc, minlength=len(texts))
    doc, term = found.doc, found.hash
    if known is not None:
        use = known[np.minimum(np.searchsorted(known, term), len(known) - 1)] == term
        doc, term = doc[use], term[use]
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(doc), 1), bool), (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])]))
    return doc[new], term[new], np.diff(np.append(new, len(doc))), sizes


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the signatures of all documents that have an id and a term to a new folder."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            doc, term, count, sizes = _counted(batch.column("text"))
            levels = np.searchsorted(_LEVELS, count, side="right")
            entry = np.repeat(np.arange(len(doc)), levels)
            level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
            owner = doc[entry]
            needed = np.bincount(owner, minlength=len(sizes)) * _SLOTS
            width = np.where(needed > 0, 1 << np.ceil(np.log2(np.maximum(needed, 64))).astype(np.int64), 0)
            rows = []
            for w in np.unique(width[width > 0]).tolist():
                members = np.flatnonzero(width == w)
                use = np.flatnonzero(width[owner] == w)
                bitmap = np.zeros((w, len(members)), bool)
                bitmap[_slots(term[entry[use]], level[use], w), np.searchsorted(members, owner[use])[:, None]] = True
                rows.append((batch.column("id").take(pa.array(members)), sizes[members], w, np.packbits(bitmap, axis=1).tobytes()))
            if rows:
                ids, counts, widths, bits = zip(*rows)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in counts])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.concat_arrays(ids)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts))), pa.array(widths, pa.int64()), pa.array(bits, pa.binary())],
                    names=["ids", "sizes", "width", "bits"])

    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(sign, f"ids array<{kind}>, sizes array<long>, width long, bits binary").write.parquet(folder)


class Queries(NamedTuple):
    """A bounded group of queries: their ids, their terms in ascending order, and which query has which term."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray  # ascending by term
    begins: np.ndarray  # per term, the first of its entries in ``query``


def _queries(rows: pa.Table) -> Queries:
    ids = rows.column("id").combine_chunks().dictionary_encode(null_encoding="encode")
    doc, term, _, _ = _counted(rows.column("text").combine_chunks())
    pairs = np.unique(np.array([term, ids.indices.to_numpy()[doc].astype(np.uint64)]), axis=1)
    terms, begins = np.unique(pairs[0], return_index=True)
    return Queries(ids.dictionary, terms, pairs[1].astype(np.int64), np.append(begins, pairs.shape[1]))


class Weights(NamedTuple):
    """What a score depends on besides a document's own terms."""

    weight: np.ndarray  # of each of the queries' terms
    n_docs: int
    n_terms: int

    def scores(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        allowance = 100 - _LENGTH_SHARE + _LENGTH_SHARE * size * self.n_docs // self.n_terms
        return self.weight[term] * (1000000000 * count // (1000 * count + 8 * allowance))


def _by_query(queries: Queries, term: np.ndarray, doc: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """One row per query with the sums of its terms' scores for ``n`` documents."""
    times = np.diff(queries.begins)[term]
    entry = np.arange(times.sum()) + np.repeat(queries.begins[term] - np.cumsum(times) + times, times)
    place = queries.query[entry] * n + np.repeat(doc, times)
    sums = np.bincount(place, weights=np.repeat(score, times), minlength=len(queries.ids) * n)  # exact below 2**53
    return sums.astype(np.int64).reshape(len(queries.ids), n)


def _bounds(queries: Queries, weights: Weights, width: int, bits: bytes, sizes: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of a block's documents, one row per query."""
    bitmap = np.frombuffer(bits, np.uint8).reshape(width, -1)
    have = np.bitwise_and.reduce(bitmap[_slots(queries.terms, np.zeros(len(queries.terms)), width)], axis=1)
    term, doc = np.nonzero(np.unpackbits(have, axis=1, count=len(sizes)))
    most, going = np.zeros(len(term), np.int64), np.arange(len(term))
    for level in range(1, len(_LEVELS)):
        most[going] = _LEVELS[level] - 1
        slot, column = _slots(queries.terms[term[going]], np.full(len(going), level), width), doc[going]
        going = going[(bitmap[slot, column[:, None] >> 3] >> (7 - column[:, None] & 7) & 1).all(axis=1)]
        if not len(going):
            break
    return _by_query(queries, term, doc, weights.scores(term, np.minimum(most, sizes[doc]), sizes[doc]), len(sizes))


def _search(docs: DataFrame, index: DataFrame, queries: Queries, k: int, kind: str, item_kind: str) -> DataFrame:
    spark = docs.sparkSession
    folder = shared_folder(spark, "search")

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms), np.int64)
        for batch in slices(batches, "text", 2 << 20):
            _, term, _, _ = _counted(batch.column("text"), queries.terms)
            total += np.bincount(np.searchsorted(queries.terms, term), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(total)), "docs": total})

    held = np.zeros(len(queries.terms), np.int64)
    for row in docs.select("text").mapInArrow(holding, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        held[row.term] = row.docs
    totals = index.select(F.sum(F.size("sizes")).alias("docs"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    n_docs, n_terms = totals.docs or 0, totals.terms or 1
    weights = Weights(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64), n_docs, n_terms)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each partition, the ``k`` documents with the highest bounds for each query."""
        ids, best = pa.array([], batches_kind), np.zeros((len(queries.ids), 0), np.int64)
        at = np.zeros(best.shape, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                bound = _bounds(queries, weights, batch.column("width")[i].as_py(), batch.column("bits")[i].as_py(), batch.column("sizes")[i].values.to_numpy())
                best = np.concatenate([best, bound], axis=1)
                at = np.concatenate([at, np.broadcast_to(np.arange(bound.shape[1]) + len(ids), bound.shape)], axis=1)
                top = np.argsort(-best, axis=1, kind="stable")[:, :k]
                best, at = np.take_along_axis(best, top, axis=1), np.take_along_axis(at, top, axis=1)
                used, place = np.unique(at, return_inverse=True)
                ids, at = pa.concat_arrays([ids, batch.column("ids")[i].values]).take(pa.array(used)), place.reshape(at.shape)
        query, rank = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(at[query, rank])), pa.array(best[query, rank])], names=["query", "id", "bound"])

    def reaching(least: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    bound = _bounds(queries, weights, batch.column("width")[i].as_py(), batch.column("bits")[i].as_py(), batch.column("sizes")[i].values.to_numpy())
                    query, doc = np.nonzero(bound >= least[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(query), batch.column("ids")[i].values.take(pa.array(doc))], names=["query", "id"])
        return run

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            doc, term, count, sizes = _counted(batch.column("text"), queries.terms)
            term = np.searchsorted(queries.terms, term)
            wanted = batch.column("queries")
            owner, query = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy()
            for first in range(0, batch.num_rows, 256):  # so many texts at a time
                a, b = np.searchsorted(doc, [first, first + 256])
                score = _by_query(queries, term[a:b], doc[a:b] - first, weights.scores(term[a:b], count[a:b], sizes[doc[a:b]]), 256)
                c, d = np.searchsorted(owner, [first, first + 256])
                found = score[query[c:d], owner[c:d] - first]
                some = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array(query[c:d][some]), batch.column("id").take(pa.array(owner[c:d][some])), pa.array(found[some])], names=["query", "id", "score"])

    def scored(candidates: DataFrame, name: str) -> DataFrame:
        candidates.groupBy("id").agg(F.collect_set("query").alias("queries")).write.parquet(f"{folder}/{name}")
        chosen = spark.read.parquet(f"{folder}/{name}")  # from files, Spark knows whether it is small enough to send to all
        return docs.join(chosen, "id").mapInArrow(exact, f"query long, id {kind}, score long")

    def first(rows: DataFrame, by: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "id"))).where(F.col("rank") <= k)

    batches_kind = pa.schema(index.limit(0).toArrow().schema).field("ids").type.value_type
    seeds = first(index.mapInArrow(highest, f"query long, id {kind}, bound long"), "bound")
    least = np.ones(len(queries.ids), np.int64)
    for row in first(scored(seeds.select("query", "id"), "first"), "score").where(F.col("rank") == k).collect():
        least[row["query"]] = row.score
    result = first(scored(index.mapInArrow(reaching(least), f"query long, id {kind}"), "rest"), "score")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([queries.ids.take(batch.column("query")), *(batch.column(c) for c in ("rank", "id", "score"))], names=["item", "rank", "id", "score"])

    return result.select("query", "rank", "id", "score").mapInArrow(named, f"item {item_kind}, rank int, id {kind}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", query_id_column: str = "item_id", text_column: str = "text", group: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: its id, ``rank`` (from 1), the id and ``score``.

    Terms are runs of letters and digits (all characters beyond ASCII are letters), A to Z lower-cased. Rare terms
    weigh more, repeated ones less each time, and long documents need more of them. Equal scores rank by ascending
    id. Each row of ``docs`` with an id counts as a document, repeated ones too; null texts have no terms. Rows of
    ``queries`` with equal ids (null is an id) are one query. Queries are handled in groups of about ``group``, of
    which workers hold the terms; each group reads the documents' texts once and their signatures twice.
    """
    folder = shared_folder(docs.sparkSession, "signatures")
    build_index(docs, folder, id_column, text_column)
    index = docs.sparkSession.read.parquet(folder)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    asked = queries.select(F.col(query_id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind, item_kind = texts.schema["id"].dataType.simpleString(), asked.schema["id"].dataType.simpleString()
    groups = max(1, math.ceil(asked.select("id").distinct().count() / group))
    result = docs.sparkSession.createDataFrame([], f"item {item_kind}, rank int, id {kind}, score long")
    for i in range(groups):
        some = _queries(asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == i).toArrow())
        if len(some.terms):
            found = _search(texts, index, some, k, kind, item_kind)
            result = result.unionByName(found) if groups > 1 else found
    return result.withColumnsRenamed({"item": query_id_column, "id": id_column})


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
