"""Groups of documents whose sets of word n-grams nearly agree (Jaccard similarity).

Two similar sets share at least l of their first elements in any common order,
if each looks at a prefix that is l - 1 elements longer than for a single match.
Rare shingles come first in the order. Each document picks its own l: where its
prefix has frequent shingles, which many others share, a longer prefix that must
match more often leaves fewer pairs to verify.

Documents with equal sets are one node from the start. Groups of near copies are first
linked through central ones, and only pairs that these links leave apart are searched
in full, so a large group costs no square of its size.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.hash_filter import hash_filter, passes
from planscope.llm.text_arrays import mix, shingles, slices, unused_name, utf8, words
from planscope.operators.graph import connected
from planscope.session import checkpoint_dir, shared_folder
from planscope.sources.tables import read_table

_COUNTERS, _BLOCK = 1 << 20, 1 << 14
_LONGEST_MATCH = 3
_VERIFY = 20.0  # cost of verifying a pair, in list entries read


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; with fewer than ``k`` words the whole sequence is one."""
    found = words(*utf8(texts))
    at, value = shingles(found, k)
    doc = found.doc[at]
    total = np.bincount(found.doc, minlength=len(texts))
    for size in range(1, k):
        if (total == size).any():
            short, whole = shingles(found, size)
            own = total[found.doc[short]] == size
            doc, value = np.concatenate([doc, found.doc[short[own]]]), np.concatenate([value, whole[own] + np.uint64(size)])
    order = np.argsort(doc, kind="stable")
    bounds = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    value = value[order]
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(value[a:b])


def _set_key(values: np.ndarray) -> int:
    """A 64-bit key of a set."""
    both = int(np.bitwise_xor.reduce(mix(values))) + int(np.add.reduce(values)) + len(values)
    return int(mix(np.array([both % 2**64], np.uint64)).view(np.int64)[0])


def _counter(values: np.ndarray) -> np.ndarray:
    """Where a shingle is counted: by its last bits, as filters go by the first and rare shingles would crowd there."""
    return (values & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _frequencies(rows: DataFrame, k: int) -> np.ndarray:
    """Counts of all documents' shingles in a table of fixed size, by their last hash bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_counter(np.concatenate(list(_sets(batch.column("text"), k)))), minlength=_COUNTERS)
        yield packed({i: b for i, b in enumerate(total.reshape(-1, _BLOCK))} if total.any() else {})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [np.minimum(c, 2**32 - 1).astype(np.uint32).tobytes() for c in sums.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(counts, pa.binary())], names=["block", "counts"])

    schema = "block int, counts binary"
    found = rows.select("text").mapInArrow(count, schema).repartition(_COUNTERS // _BLOCK, "block").mapInArrow(add, schema).toArrow()
    table = np.zeros((_COUNTERS // _BLOCK, _BLOCK), np.uint32)
    for block, counts in zip(found.column("block").to_pylist(), found.column("counts").to_pylist()):
        table[block] = np.frombuffer(counts, np.uint32)
    return table.ravel()


def _profiles(rows: DataFrame, k: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(id, text_hash, node, n, match, prefix): a document's set key and size, the matches it asks for, and its prefix, rarest shingles first."""
    shared, usual = rows.sparkSession.sparkContext.broadcast(frequencies), float(np.median(frequencies))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for values in _sets(batch.column("text"), k):
                n = len(values)
                if not n:
                    out.append((None, 0, 0, []))
                    continue
                often = shared.value[_counter(values)]
                order = np.lexsort((values, often))
                overlap = -(-percent * n // 100)
                choices = np.arange(1, min(_LONGEST_MATCH, overlap) + 1)
                read = np.cumsum(np.maximum(often[order] - usual, 0) + 1)[np.minimum(n - overlap + choices, n) - 1]
                match = int(choices[np.argmin(read + _VERIFY * read / choices**2)])
                out.append((_set_key(values), n, match, values[order[: n - overlap + match]].view(np.int64)))
            node, n, match, prefix = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(node, pa.int64()), pa.array(n, pa.int32()), pa.array(match, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))], names=["id", "text_hash", "node", "n", "match", "prefix"])

    return rows.mapInArrow(profile, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, node long, n int, match int, prefix array<long>")


def _postings(nodes: DataFrame, common: np.ndarray) -> DataFrame:
    """(node, n, match, place, shingle) for the shingles of each prefix that pass the filter ``common``."""
    shared = nodes.sparkSession.sparkContext.broadcast(common)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            sizes, shingle = prefix.value_lengths().to_numpy(), prefix.flatten().to_numpy()
            owner, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(shingle)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            use = np.flatnonzero(passes(shared.value, shingle))
            told = batch.select(["node", "n", "match"]).take(pa.array(owner[use]))
            yield pa.RecordBatch.from_arrays([*told.columns, pa.array(place[use], pa.int32()), pa.array(shingle[use])], names=["node", "n", "match", "place", "shingle"])

    return nodes.select("node", "n", "match", "prefix").mapInArrow(explode, "node long, n int, match int, place int, shingle long")


def _similar(pairs: DataFrame, rows: DataFrame, k: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar. Only sets of nodes in a pair leave the scan of the texts."""
    pairs.write.parquet(f"{folder}/pairs")
    pairs = rows.sparkSession.read.parquet(f"{folder}/pairs")
    known = rows.sparkSession.sparkContext.broadcast(hash_filter(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [v for v in _sets(batch.column("text"), k) if len(v)]
            keys = np.array([_set_key(v) for v in found], np.int64)
            use = np.flatnonzero(passes(known.value, keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys[use]), pa.array([found[i].tobytes() for i in use], pa.binary())], names=["node", "values"])

    rows.select("text").mapInArrow(collect, "node long, values binary").dropDuplicates(["node"]).write.parquet(f"{folder}/sets")
    sets = rows.sparkSession.read.parquet(f"{folder}/sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("values").alias("set_a")), "a").join(sets.select(F.col("node").alias("b"), F.col("values").alias("set_b")), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(verify, "a long, b long")


def _within(percent: int, x: str, y: str, match: Column) -> Column:
    """Whether two postings of one shingle can be among the first ``match`` that a similar pair shares."""
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    overlap = F.ceil(percent * (nx + ny) / (100 + percent))
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & (F.col(f"{x}.place") < nx - overlap + match) & (F.col(f"{y}.place") < ny - overlap + match)


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id``, ``component`` (a key of the group) and ``text_hash``.

    Words are runs without white space, A to Z in lower case; a text's set has
    its distinct runs of ``k`` words, or the whole text's words if they are fewer.
    Documents are linked where 100 * common >= ``percent`` * all of their
    shingles; ``component_id`` is the smallest id reachable by links. Texts
    without words, or null, have an empty set, no group and no link. A null id is
    ignored where another one is in the group. Repeated rows are output as often
    as they occur.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    folder = shared_folder(spark, "ngram-join")
    _profiles(rows, k, percent, _frequencies(rows, k)).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")

    nodes = profiles.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("match").alias("match"), F.first("prefix").alias("prefix"))
    common = profiles.where("n > 0").select("node", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    common.where("least < most").select("shingle").write.parquet(f"{folder}/common")
    common = spark.read.parquet(f"{folder}/common")
    _postings(nodes, hash_filter(common, "shingle")).join(common, "shingle").write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    # Links with one centre for each shingle: the node with the fewest rarer shingles, so the one nearest to what its copies have in common.
    centres = postings.groupBy("shingle").agg(F.min(F.struct("place", "node", "n")).alias("c"))
    pairs = postings.alias("x").join(centres, "shingle").where((F.col("x.node") != F.col("c.node")) & _within(percent, "x", "c", F.lit(1)))
    pairs = pairs.select(F.least("x.node", "c.node").alias("a"), F.greatest("x.node", "c.node").alias("b")).distinct()
    links = _similar(pairs, rows, k, percent, f"{folder}/stars").checkpoint()
    groups = connected(links)

    # Pairs of different groups: at each shingle, nodes outside its largest group with all others.
    told = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = told.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    apart = told.join(largest, "shingle").select("shingle", "node", "n", "match", "place", "component", "largest").checkpoint()
    match = F.least("x.match", "y.match")
    left = apart.where("component != largest").alias("x")
    pairs = left.join(apart.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                      & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))) & _within(percent, "x", "y", match))
    pairs = pairs.groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).agg(F.count("*").alias("shared"), F.min(match).alias("match"))
    links = links.unionByName(_similar(pairs.where("shared >= match").select("a", "b"), rows, k, percent, f"{folder}/apart"))

    groups = nodes.select("node", "id").join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    told = groups.join(least, "component").select("node", "component_id", "component")
    found = profiles.select("id", "text_hash", "n", "node").join(told, "node", "left")
    return found.select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"), "component", "text_hash")


def keep_one_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that of the smallest id, then of the smallest text hash.

    Documents without words are in no group and all stay.
    """
    groups = similar_groups(docs, k, percent)
    first = groups.where("component is not null").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    text_hash, kept_id, kept_hash = (unused_name(docs.columns, stem) for stem in ("text_hash", "kept_id", "kept_hash"))
    kept = first.select(F.col("first.doc_id").alias(kept_id), F.col("first.text_hash").alias(kept_hash)).distinct()
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    grouped = hashed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    alone = hashed.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    chosen = grouped.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash)), "left_semi").dropDuplicates(["doc_id", text_hash])
    return chosen.unionByName(alone).drop(text_hash)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), k=3, percent=90)
