"""Strings that occur earlier in the corpus, found by sorting suffixes outside memory.

Sorting every suffix of a corpus is more than is needed to find strings of one length that repeat. As in induced
sorting, only sample suffixes are sorted as text: in each window of ``length`` bytes the one whose first bytes have
the least hash, so that equal windows have the same sample. Samples whose first bytes occur once can't repeat and go.
Spark deals the others to partitions by their first bytes and sorts them, on disk where memory is short. The order of all other suffixes is induced: that of the suffixes
``d`` bytes before their samples follows from the order ``d - 1`` bytes before by one stable sort of single bytes.
Common prefixes, carried from the sorted samples, tell which neighbours agree over the whole length.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.llm.text_arrays import cut, mix, powers, slices, utf8
from planscope.session import shared_folder
from planscope.sources.tables import read_table

_BLOCK = 20  # bits of a position: windows are handled in blocks of 1 MB, however long a text is
_PART = 4  # windows per row where very many suffixes begin alike
_CROWD = 20000  # suffixes that begin alike are very many from here on
_ROWS = 1 << 16  # suffixes that are induced together, more only where they begin alike


def _lead(length: int) -> int:
    """How many first bytes of a suffix choose the samples: a power of two, a fifth to two fifths of ``length``."""
    return 1 << (2 * length // 5).bit_length() - 1


class Samples(NamedTuple):
    """Sample suffixes of one block of bytes, and the windows that each stands for."""

    at: np.ndarray  # where the suffix begins
    first: np.ndarray  # begin of its first window
    last: np.ndarray  # begin of its last window
    key: np.ndarray  # hash of its first bytes


def sample_suffixes(data: np.ndarray, ends: np.ndarray, length: int) -> Samples:
    """The samples of all windows of ``length`` bytes; ``ends`` holds the end of each byte's text."""
    n = len(data) - length + 1
    if n <= 0:
        return Samples(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    value, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < _lead(length):
        value, size = value[:-size] * powers(size + 1)[size] + value[size:], 2 * size
    value = mix(value)
    place = np.uint64((2 << _BLOCK) - 1)
    least, size, width = (value & ~place) | np.arange(len(value), dtype=np.uint64), 1, length - _lead(length) + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[width - size : width - size + n])
    window = np.flatnonzero(ends[:n] - np.arange(n) >= length)
    at = (least[window] & place).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return Samples(at[new], window[new], window[np.append(new[1:], len(at)) - 1] if len(at) else window, value[at[new]])


def _parts(found: Samples, data: np.ndarray, length: int, crowded: np.ndarray) -> Samples:
    """Samples that begin like very many others stand for few windows each, and go by almost all the bytes of these."""
    split = np.isin(found.key, crowded)
    low, high = (found.at - found.last) // _PART, (found.at - found.first) // _PART
    times = np.where(split, high - low + 1, 1)
    row = np.repeat(np.arange(len(times)), times)
    part = low[row] + np.repeat(np.cumsum(times), times) - np.arange(len(row)) - 1  # descending, so that windows ascend
    at, cut = found.at[row], split[row]
    first = np.where(cut, np.maximum(found.first[row], at - part * _PART - _PART + 1), found.first[row])
    last = np.where(cut, np.minimum(found.last[row], at - part * _PART), found.last[row])
    key, common = found.key[row], np.flatnonzero(cut)
    value = np.zeros(len(common), np.uint64)
    for i in range(length - _PART + 1):
        value = value * powers(2)[1] + data[at[common] - part[common] * _PART + i]
    key[common] = mix(value + part[common].astype(np.uint64))
    return Samples(at, first, last, key)


def _suffixes(batch: pa.RecordBatch, length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows to sort, and stretches of which the batch itself holds an earlier copy (without ``after``)."""
    batch = batch.sort_by([("id", "ascending"), ("text_hash", "ascending")])
    data, offsets = utf8(batch.column("text"))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    other = np.ones(len(offsets) - 1, bool)  # rows that don't repeat the one before
    for column in ("id", "text_hash"):
        values = batch.column(column)
        other[1:] &= pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    text = np.cumsum(np.concatenate([[True], ~other[1:]]))
    shared = np.unique(batch.column("keys").flatten().to_numpy()).view(np.uint64)
    for begin in range(0, len(data), 1 << _BLOCK):
        block = slice(begin, begin + (1 << _BLOCK) + length - 1)
        found = sample_suffixes(data[block], ends[block] - begin, length)
        found = _parts(Samples(*(x[np.isin(found.key, shared)] for x in found)), data[block], length, crowded)
        at, first, last = found.at + begin, found.first + begin, found.last + begin
        step = max(1, (16 << 20) // (2 * length))
        for some in (slice(i, i + step) for i in range(0, len(at), step)):
            a, start, stop = at[some], first[some], last[some] + length
            doc = np.searchsorted(offsets, a, side="right") - 1
            same = cut(data, start, stop).dictionary_encode().indices.to_numpy()
            _, earliest = np.unique(same, return_index=True)
            earliest = earliest[same]
            copy = (text[doc] != text[doc[earliest]]) | (a - offsets[doc] != (a - offsets[doc])[earliest])
            kept = np.flatnonzero(earliest == np.arange(len(a)))
            yield _rows(batch, doc[kept], (a - offsets[doc])[kept], found.key[some][kept], cut(data, start[kept], a[kept]), cut(data, a[kept], stop[kept]), None)
            known = np.flatnonzero(copy)
            if len(known):
                new = np.concatenate([[True], (doc[known][1:] != doc[known][:-1]) | (start[known][1:] > stop[known][:-1])])
                head = known[new]
                tail = known[np.append(np.flatnonzero(new)[1:], len(known)) - 1]
                base = offsets[doc[head]]
                yield _rows(batch, doc[head], start[head] - base, mix(head.astype(np.uint64)), None, None, stop[tail] - base)


def _rows(batch, doc, at, key, before, after, stop) -> pa.RecordBatch:
    n, row = len(doc), pa.array(doc)
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(row), batch.column("text_hash").take(row), pa.array(at), pa.array(key.view(np.int64)),
         pa.nulls(n, pa.binary()) if before is None else before, pa.nulls(n, pa.binary()) if after is None else after, pa.nulls(n, pa.int64()) if stop is None else pa.array(stop)],
        names=["id", "text_hash", "at", "key", "before", "after", "stop"])


def _matrix(column: pa.Array, width: int, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One row of bytes per value, padded with zeros at the end (at the front if ``backwards``), and the sizes."""
    size = pc.binary_length(column).to_numpy()
    table, place = np.zeros((len(size), width), np.uint8), np.arange(width)
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    table[place >= width - size[:, None] if backwards else place < size[:, None]] = data
    return table, size


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Stretches of earlier copies, given suffixes in ascending order of which no other begins like these."""
    names = ["id", "text_hash", "start", "stop"]
    after, size = _matrix(rows.column("after").combine_chunks(), length)
    equal = np.column_stack([after[1:] == after[:-1], np.zeros(len(after) - 1, bool)])
    common = np.concatenate([[0], np.minimum(equal.argmin(axis=1), np.minimum(size[1:], size[:-1])), [0]])
    reach = pc.binary_length(rows.column("before")).to_numpy()
    use = np.flatnonzero(np.maximum(common[:-1], common[1:]) >= length - reach)
    if len(use) < 2:
        return pa.RecordBatch.from_arrays([pa.nulls(0, rows.schema.field("id").type), *[pa.array([], pa.int64())] * 3], names=names)
    common = np.concatenate([[0], np.minimum.reduceat(common[: use[-1] + 1], use[:-1] + 1)])
    rows, size, reach = rows.take(pa.array(use)), size[use], reach[use]
    before, _ = _matrix(rows.column("before").combine_chunks(), int(reach.max()), backwards=True)
    by_place = pc.sort_indices(rows, [(c, "ascending") for c in ("id", "text_hash", "at")]).to_numpy()
    placed = rows.select(["id", "text_hash", "at"]).take(pa.array(by_place))
    moved = np.zeros(len(use), bool)
    for column in placed.columns:
        column = column.combine_chunks()
        moved[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    rank = np.empty(len(use), np.int64)
    rank[by_place] = np.cumsum(moved)

    order, left, found = np.arange(len(use)), np.zeros(len(use), np.int64), []
    for distance in range(int(reach.max()) + 1):
        if distance:
            order = order[reach[order] >= distance]
            byte = before[order, before.shape[1] - distance]
            induced = np.argsort(byte, kind="stable")
            order, byte = order[induced], byte[induced]
            new = np.ones(len(order) + 1, bool)
            new[1:-1] = (byte[1:] != byte[:-1]) | (left[order[1:]] != left[order[:-1]])
            left[order] = np.cumsum(new[:-1])
            order = order[~(new[:-1] & new[1:])]
        here = order[size[order] >= length - distance]
        if not len(here):
            continue
        right = np.cumsum(common < length - distance)[here]
        head = np.flatnonzero(np.concatenate([[True], (right[1:] != right[:-1]) | (left[here[1:]] != left[here[:-1]])]))
        earliest = np.repeat(np.minimum.reduceat(rank[here], head), np.diff(np.append(head, len(here))))
        found.append(here[rank[here] > earliest] * length + distance)
    found = np.sort(np.concatenate(found))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (found[1:] % length == 0)])) if len(found) else found
    row, nearest, furthest = found[new] // length, found[new] % length, found[np.append(new[1:], len(found)) - 1] % length if len(found) else found
    at = rows.column("at").to_numpy()[row]
    rows = rows.select(["id", "text_hash"]).take(pa.array(row)).combine_chunks()
    return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in rows.columns), pa.array(at - furthest), pa.array(at - nearest + length)], names=names)


def repeated_stretches(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: all stretches of bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a text of smaller id, or before in the same text. Columns: the id, ``text_hash``
    (``xxhash64``) and ``stretches``, an array of (start, stop) that may overlap. Texts without such a string have no
    row. Repeated rows count as one text; different texts of one id are compared in the order of their hashes. Rows
    without an id or text aren't compared.
    """
    if length < 10:
        raise ValueError("length must be at least 10")
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "suffixes")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash")).where(F.octet_length("text") >= length).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            ends = np.repeat(offsets[1:], np.diff(offsets))
            for begin in range(0, len(data), 1 << _BLOCK):
                block = slice(begin, begin + (1 << _BLOCK) + length - 1)
                found = sample_suffixes(data[block], ends[block] - begin, length)
                doc = np.searchsorted(offsets, found.at + begin, side="right") - 1
                pairs = pa.table({"key": found.key.view(np.int64), "text_hash": batch.column("text_hash").take(pa.array(doc))})
                pairs = pairs.group_by(["key", "text_hash"], use_threads=False).aggregate([([], "count_all")])
                twice = pairs.filter(pc.greater(pairs.column("count_all"), 1))
                for part in (pairs, twice):
                    yield from part.select(["key", "text_hash"]).to_batches()

    # Only samples that begin like another one go on: at most two a text and block, since more of them tell nothing new.
    alike = Window.partitionBy("key").orderBy("text_hash")
    samples = texts.select("text", "text_hash").mapInArrow(sample, "key long, text_hash long")
    samples = samples.select("key", "text_hash", F.row_number().over(alike).alias("place"), F.lead("key").over(alike).alias("next"))
    samples.where("place > 1 or next is not null").select("key", "text_hash", "place").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # Suffixes that begin like very many others are dealt by more of their bytes. This only balances partitions.
    crowded = np.array([r.key for r in shared.where(F.col("place") == _CROWD).limit(5000).collect()], np.int64).view(np.uint64)
    keys = shared.groupBy("text_hash").agg(F.collect_set("key").alias("keys"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield from _suffixes(batch, length, crowded)

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, enough = [], _ROWS
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("after")))
            yield pa.RecordBatch.from_arrays([known.column(c) for c in ("id", "text_hash", "at", "stop")], names=["id", "text_hash", "start", "stop"])
            waiting.append(batch.filter(pc.is_valid(batch.column("after"))))
            if sum(b.num_rows for b in waiting) >= enough:
                rows = pa.Table.from_batches(waiting)
                keys = rows.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield _repeats(rows.slice(0, whole), length)
                waiting = rows.slice(whole).to_batches()
                enough = max(_ROWS, 2 * (rows.num_rows - whole))
        if sum(b.num_rows for b in waiting):
            yield _repeats(pa.Table.from_batches(waiting), length)

    sorted_columns = f"id {kind}, text_hash long, at long, key long, before binary, after binary, stop long"
    dealt = texts.join(keys, "text_hash").mapInArrow(suffixes, sorted_columns).repartition("key").sortWithinPartitions("key", "after")
    found = dealt.mapInArrow(induce, f"id {kind}, text_hash long, start long, stop long")
    return found.groupBy(F.col("id").alias(id_column), "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, its text without repeated strings, and what was taken out.

    Columns: the id, ``n_bytes`` (of the whole text), ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes; a cut may fall inside a character. Each byte goes that :func:`repeated_stretches` finds. A null
    text is empty. Rows are never merged, and rows without an id stay whole.
    """
    stretches = repeated_stretches(docs, length, id_column, text_column).select(F.col(id_column).alias("found_id"), F.col("text_hash").alias("found_hash"), "stretches")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    joined = texts.join(stretches, (F.col("id") == F.col("found_id")) & (F.xxhash64("text") == F.col("found_hash")), "left").select("id", "text", "stretches")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            found = batch.column("stretches")
            flat, doc = found.flatten(), np.repeat(np.arange(len(found)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, flat.field("start").to_numpy() + offsets[doc], 1)
            np.add.at(edge, flat.field("stop").to_numpy() + offsets[doc], -1)
            gone = np.cumsum(edge[:-1]) > 0
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            begins = offsets[:-1][offsets[:-1] < offsets[1:]]
            head[begins] = gone[begins]
            total, heads = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, head))
            kept = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer((offsets - total).astype(np.int32)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(np.diff(x)) for x in (offsets, total, heads)), kept], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier in the corpus."""
    rows = without_repeats(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
