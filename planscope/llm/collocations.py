"""Phrases whose words occur together more often than apart, per language.

Frequent words get short numbers, so that two or three of them fit one integer. An invertible permutation spreads
these integers: a part of the bits names the partition that counts a phrase, the others are its key there. Workers
count the phrases of some texts in counting filters, one for each partition, and these are merged.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.llm.counting_filter import CountingFilter, merge, pack, unpack
from planscope.llm.text_arrays import LOWER, cut, mix, slices, utf8, words
from planscope.session import shared_folder
from planscope.sources.tables import read_table

_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))  # bytes that end a piece of text
_SPACES = _ENDS | np.isin(np.arange(256), list(b" \t"))
_PER_PARTITION = 1 << 22  # phrase occurrences that one partition counts


class Numbering(NamedTuple):
    """How phrases of numbered words become keys: ``bits`` per word, and ``parts`` bits that name a partition."""

    bits: int
    parts: int

    def keys(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partitions and keys of phrases; a third word of 0 stands for none."""
        b, p = np.uint64(self.bits), np.uint64(self.parts)
        rest = second.astype(np.uint64) << b | third.astype(np.uint64)
        quotient = first.astype(np.uint64) ^ mix(rest) >> np.uint64(64 - self.bits)
        return quotient & (np.uint64(1) << p) - np.uint64(1), (quotient >> p) << np.uint64(2 * self.bits) | rest

    def phrases(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        b, double = np.uint64(self.bits), np.uint64(2 * self.bits)
        rest = keys & (np.uint64(1) << double) - np.uint64(1)
        quotient = keys >> double << np.uint64(self.parts) | np.uint64(part)
        return quotient ^ mix(rest) >> np.uint64(64 - self.bits), rest >> b, rest & (np.uint64(1) << b) - np.uint64(1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per few texts: their distinct words with counts, and all their words as places in that list."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, "text", 4 << 20)):
        langs = batch.column("lang").dictionary_encode()
        hashes, codes, known = [], [], []
        for part in slices([batch.append_column("code", langs.indices)], "text", 1 << 20):
            data, offsets = utf8(part.column("text"))
            found = words(data, offsets, _SPACES)
            if not len(found.hash):
                continue
            ended = np.concatenate([[0], np.cumsum(_ENDS[data])])
            begins = np.ones(len(found.hash), bool)
            begins[1:] = (found.doc[1:] != found.doc[:-1]) | (ended[found.start[1:]] > ended[found.stop[:-1]])
            lang = part.column("code").to_numpy()[found.doc]
            value, first = np.unique(mix(found.hash + lang.astype(np.uint64)), return_index=True)
            known.append(pa.table({"value": value, "lang": lang[first], "word": cut(LOWER[data], found.start[first], found.stop[first], pa.string())}))
            hashes.append(mix(found.hash + lang.astype(np.uint64)))
            codes.append(begins)
        if not hashes:
            continue
        value, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        known = pa.concat_tables(known)
        known = known.take(pa.array(np.unique(known.column("value").to_numpy(), return_index=True)[1]))
        lang = known.column("lang").to_numpy()
        code = ((place + 1) * np.where(np.concatenate(codes), -1, 1)).astype(np.int32)  # negative where a piece begins
        total = np.bincount(lang, weights=count, minlength=len(langs.dictionary)).astype(np.int64)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield pa.RecordBatch.from_arrays(
            [pa.array([task << 32 | number]), pa.array([code.tobytes()]), one(known.column("word").combine_chunks()), one(langs.dictionary.take(pa.array(lang))), one(pa.array(count)), one(langs.dictionary), one(pa.array(total))],
            names=["slice", "codes", "words", "langs", "counts", "each", "totals"])


def _count(numbering: Numbering, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of two and three frequent words in each slice, as one filter per partition."""
    size = 3 * numbering.bits - numbering.parts
    for batch in batches:
        for row in range(batch.num_rows):
            code = np.frombuffer(batch.column("codes")[row].as_py(), np.int32)
            number = np.zeros(np.abs(code).max() + 1, np.int64)
            ids = batch.column("ids")[row].values
            number[ids.field("place").to_numpy() + 1] = ids.field("id").to_numpy()
            word, joined = number[np.abs(code)], code > 0
            two = np.flatnonzero((word[:-1] > 0) & (word[1:] > 0) & joined[1:])
            three = two[np.isin(two + 1, two, assume_unique=True)]
            parts, keys = numbering.keys(np.concatenate([word[two], word[three]]), np.concatenate([word[two + 1], word[three + 1]]), np.concatenate([np.zeros(len(two), np.int64), word[three + 2]]))
            order = np.argsort(parts.astype(np.uint32 if numbering.parts > 16 else np.uint16), kind="stable")
            bounds = np.searchsorted(parts[order], np.arange((1 << numbering.parts) + 1, dtype=np.uint64))
            rows = []
            for part in np.flatnonzero(np.diff(bounds)).tolist():
                some, count = np.unique(keys[order[bounds[part] : bounds[part + 1]]], return_counts=True)
                rows.append((part, *pack(some, count, size)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", *CountingFilter._fields])


def _merge(numbering: Numbering, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases counted at least ``least`` times, from filters in the order of their partitions."""
    part, waiting, size = None, [], 0

    def frequent() -> pa.RecordBatch:
        keys, counts = merge(waiting)
        use = counts >= least
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (*numbering.phrases(part, keys[use]), counts[use])], names=["first", "second", "third", "count"])

    for batch in batches:
        for row in batch.to_pylist():
            if waiting and row["part"] != part:
                yield frequent()
                waiting, size = [], 0
            part = row.pop("part")
            waiting.append(unpack(CountingFilter(**row)))
            size += len(waiting[-1][0])
            if len(waiting) > 1 and size > 2 * max(len(waiting[0][0]), 1 << 18):
                waiting = [merge(waiting)]
                size = len(waiting[0][0])
    if waiting:
        yield frequent()


def phrases(docs: DataFrame, least: int = 10, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """All phrases of two or three words that occur at least ``least`` times, with a score of how they hold together.

    Words are split at spaces and tabs, pieces of text also at punctuation and line ends, which no phrase crosses; A to Z
    are lower-cased. Columns: ``lang`` (null counts as ``und``), ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two parts), ``n`` (all words of the language) and ``score``, a million times ``a * a / (l * r)``, rounded
    down. Of the two ways to part three words the one with the lower score counts, or else the shorter first part. A pair
    goes if half of its occurrences or more lie in one phrase of three. Repeated rows count each time; null texts are empty.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang")).where("text is not null")
    texts.mapInArrow(_encode, "slice long, codes binary, words array<string>, langs array<string>, counts array<long>, each array<string>, totals array<long>").write.parquet(f"{folder}/slices")
    encoded = spark.read.parquet(f"{folder}/slices")
    totals = encoded.select(F.inline(F.arrays_zip("each", "totals"))).groupBy(F.col("each").alias("lang")).agg(F.sum("totals").alias("n"))
    listed = encoded.select("slice", F.posexplode(F.arrays_zip("words", "langs", "counts")).alias("place", "entry")).select("slice", "place", "entry.*")
    frequent = listed.groupBy(F.col("langs").alias("lang"), F.col("words").alias("word")).agg(F.sum("counts").alias("count")).where(F.col("count") >= least)
    frequent.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    frequent = spark.read.parquet(f"{folder}/words")
    # Rows are numbered within each written partition; taking turns between partitions keeps the numbers small.
    task, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    spread = frequent.agg(F.max(task).alias("tasks"), F.max(row).alias("rows"), F.sum("count").alias("words")).first()
    tasks = (spread.tasks or 0) + 1
    frequent = frequent.select("lang", "word", "count", (row * tasks + task + 1).alias("id"))
    bits = max(((spread.rows or 0) + 1) * tasks, 2).bit_length()
    if bits > 31:
        raise ValueError("more frequent words than phrases can be numbered for; raise least")
    numbering = Numbering(bits, min(bits, max(3 * bits - 63, (2 * (spread.words or 0) // _PER_PARTITION).bit_length())))

    ids = listed.join(frequent, (F.col("langs") == F.col("lang")) & (F.col("words") == F.col("word"))).groupBy("slice").agg(F.collect_list(F.struct("place", "id")).alias("ids"))
    filters = encoded.select("slice", "codes").join(ids, "slice").select("codes", "ids").mapInArrow(lambda b: _count(numbering, b), "part long, bits long, quotient long, runs binary, remainders binary, counts binary, large array<long>")
    merged = filters.repartition("part").sortWithinPartitions("part").mapInArrow(lambda b: _merge(numbering, least, b), "first long, second long, third long, count long")
    merged.write.parquet(f"{folder}/phrases")
    counted = spark.read.parquet(f"{folder}/phrases")
    pairs, triples = counted.where("third = 0").drop("third"), counted.where("third > 0")

    inside = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "count").groupBy("pair").agg(F.max("count").alias("longer"))
    kept = pairs.join(inside.select("pair.*", "longer"), ["first", "second"], "left").where("longer is null or 100 * longer < 50 * count")
    heads = pairs.withColumnRenamed("count", "head")
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("count").alias("tail"))
    found = triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
    found = found.select("first", "second", "third", "count", "head", "tail").unionByName(kept.select("first", "second", F.lit(0).cast("long").alias("third"), "count"), allowMissingColumns=True)
    for place in ("first", "second", "third"):
        named = frequent.select(F.col("id").alias(place), F.struct("lang", "word", "count").alias(f"{place}_word"))
        found = found.join(named, place, "left" if place == "third" else "inner")

    def parted(words: int, left: str, right: str) -> Column:
        """The score with the first part of so many words; products need more than 64 bits."""
        exact = "cast({} as decimal(18,0))".format
        score = F.expr(f"({exact('count')} * {exact('count')} * cast(1000000 as decimal(7,0))) div ({exact(left)} * {exact(right)})")
        return F.struct(score.alias("score"), F.lit(words).alias("words"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = parted(1, "first_word.count", "second_word.count")
    three = F.least(parted(1, "first_word.count", "tail"), parted(2, "head", "third_word.count"))
    found = found.withColumn("best", F.when(F.col("third") == 0, two).otherwise(three)).select(
        F.col("first_word.lang").alias("lang"), F.concat_ws(" ", "first_word.word", "second_word.word", "third_word.word").alias("phrase"), F.col("count").alias("a"), "best.l", "best.r", "best.score")
    return found.join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def highest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` phrases of each language with the highest score, then occurrences, then the first by their bytes; with their ``rank``."""
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))  # so that no task ranks all phrases of a large language
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= k)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return highest(phrases(read_table(spark, data_dir, "documents")), 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
