"""Document fingerprints whose agreement estimates how much two texts have in common.

Consistent weighted sampling draws, for each of a fingerprint's samples, one
term of the text, such that two texts draw the same with a probability equal to
their generalised Jaccard similarity: sum of the smaller weights over sum of
the larger ones. Terms are pairs of neighbouring words, weighted by their count.
"""
from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.text_arrays import mix, shingles, words
from planscope.sources.tables import read_table

SAMPLES = 128
_ROWS = 1 << 16


@functools.lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers by a term's last 16 hash bits and by sample: two gamma(2, 1) variables, a uniform one, and the outcome for weight 1."""
    number = np.arange(_ROWS * SAMPLES, dtype=np.uint64)
    uniform = [((mix(number * np.uint64(5) + np.uint64(i + 1)) >> np.uint64(40)).astype(np.float32) + 0.5) / 2**24 for i in range(5)]
    rate, size = -np.log(uniform[0] * uniform[1]), np.log(-np.log(uniform[2] * uniform[3]))
    shape = (_ROWS, SAMPLES)
    return rate.reshape(shape), size.reshape(shape), uniform[4].reshape(shape), (size - rate * (1 - uniform[4])).reshape(shape)


def fingerprint(text: str) -> np.ndarray:
    """The samples as 16-bit numbers. A single word is a term of its own; a text without words has zeros only."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found = words(data, np.array([0, len(data)]))
    if not len(found.hash):
        return np.zeros(SAMPLES, np.uint16)
    terms, counts = np.unique(shingles(found, min(2, len(found.hash)))[1], return_counts=True)
    rate, size, shift, single = _draws()
    best, drawn = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(terms), 4096):  # bounds the memory for very long texts
        block, count = terms[at : at + 4096], counts[at : at + 4096]
        rows = (block & np.uint64(_ROWS - 1)).astype(np.int64)
        outcome, level = single[rows], None
        if (often := np.flatnonzero(count > 1)).size:
            r, b = rate[rows[often]], shift[rows[often]]
            level = np.floor(np.log(count[often, None]).astype(np.float32) / r + b)
            outcome[often] = size[rows[often]] - r * (level - b + 1)
        least = outcome.argmin(axis=0)
        value = outcome[least, np.arange(SAMPLES)]
        sample = block[least]
        if level is not None:
            place = np.searchsorted(often, least)
            place[place == len(often)] = 0
            sample = sample + np.where(often[place] == least, level[place, np.arange(SAMPLES)], 0).astype(np.int64).view(np.uint64)
        drawn = np.where(value < best, sample, drawn)
        best = np.minimum(best, value)
    return (mix(drawn) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples."""
    return float((a == b).mean())


def _by_ranges(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs`` (id, text) dealt by ranges of id, each range sorted in one partition and followed by the next one's first row.

    The column ``extra`` marks the rows that follow; the first range follows the
    last one. Only range bounds and one id per range reach the driver.
    """
    value = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    bounds = docs.approxQuantile("id", [i / partitions for i in range(1, partitions)], 0.2 / partitions) if partitions > 1 else []
    cuts = [-float("inf"), *sorted(set(bounds)), float("inf")]
    ranged = docs.withColumn("value", value)
    if len(cuts) > 2:
        ranged = Bucketizer(splits=cuts, inputCol="value", outputCol="range").transform(ranged).withColumn("range", F.col("range").cast("int"))
    else:
        ranged = ranged.withColumn("range", F.lit(0))
    heads = sorted((r["range"], r["head"]) for r in ranged.groupBy("range").agg(F.min("value").alias("head")).collect())
    before = docs.sparkSession.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "value double, follows int")
    own = F.struct(F.col("range").alias("part"), F.lit(False).alias("extra"))
    both = F.array(own, F.struct(F.col("follows").alias("part"), F.lit(True).alias("extra")))
    with_heads = ranged.join(F.broadcast(before), "value", "left")  # one row per range
    dealt = with_heads.select("id", "text", F.inline(F.when(F.col("follows").isNull(), F.array(own)).otherwise(both)))
    return dealt.repartitionById(max(1, len(cuts) - 1), F.col("part")).sortWithinPartitions("part", "extra", "id", "text").select("id", "text", "part", "extra")


def compare_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", partitions: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness.

    The edited copy has the last half of the text's characters (rounded down)
    replaced by as many, or all, from the start of the next text in order of id;
    the last text is followed by the first. Null ids come first, rows of one id
    are ordered by text, and a null text is an empty one. Columns: the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint``
    (hexadecimal), ``near_edited`` and ``near_next``.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, out, kind = None, [], None
        for batch in batches:
            kind = batch.column("id").type
            for id_, text, part, extra in zip(*(batch.column(c) for c in ("id", "text", "part", "extra"))):
                part, extra, text = part.as_py(), extra.as_py(), text.as_py()
                if extra and (last is None or last[3] != part):
                    continue  # only the first row that follows a range is its neighbour
                own = fingerprint(text)
                if last is not None:
                    before, kept, old, _ = last
                    edited = before[1][: len(before[1]) - len(before[1]) // 2] + text[: len(before[1]) // 2]
                    new = fingerprint(edited)
                    out.append((before[0], len(before[1]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), kept, new.tobytes().hex(), likeness(old, new), likeness(old, own)))
                last = None if extra else ((id_.as_py(), text), own.tobytes().hex(), own, part)
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*out))], names=names)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*out))], names=names)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _by_ranges(rows, partitions).mapInArrow(compare, schema).withColumnRenamed("id", id_column)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_neighbours(read_table(spark, data_dir, "documents"))
