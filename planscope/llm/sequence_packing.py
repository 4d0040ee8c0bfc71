"""Documents packed into training sequences of one length.

Each worker packs the documents it reads as they come, by the sum-of-squares
rule: among the fill levels that open windows have, a document goes to the one
that leaves the fewest pairs of windows at equal levels. An array of counts per
level decides this without looking at single windows.
"""
from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.text_arrays import slices
from planscope.llm.tokenizer import corpus_tokenizer, ids_array
from planscope.sources.tables import read_table

COLUMNS = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class WindowPacker:
    """Packs pieces of up to ``size`` ids; finished windows collect in ``done``.

    A piece is ``(document, start, ids, document's ids in all)``. At most
    ``max_open`` windows are open at once; beyond that, and at the end, the
    emptiest ones are cut up to fill the fullest, so that none of them needs
    padding. What is left at the very end is cut into lengths of powers of two
    of at least ``least``, and one last padded window.
    """

    def __init__(self, size: int, max_open: int = 256, least: int = 64):
        self.size, self.max_open, self.least = size, max_open, least
        self.levels = np.zeros(size + 1, dtype=np.int64)  # open windows at each fill level
        self.open: dict[int, list[list]] = defaultdict(list)
        self.done: list[list] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.done.append([(doc, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> None:
        n, levels, size = len(piece[2]), self.levels, self.size
        # Change of the sum of squares when a window moves from level h to h + n; a full window leaves the sum.
        change = 2 * (levels[n : size + 1] - levels[: size + 1 - n]) + 2
        change[-1] = 1 - 2 * levels[size - n]
        change[levels[: size + 1 - n] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * levels[n] + 1  # a new window
        level = int(len(change) - 1 - np.argmin(change[::-1]))  # of equal ones the fullest
        window = self._take(level) if level else []
        self._put([*window, piece], level + n)
        if self.levels.sum() > self.max_open:
            self._pour(self.max_open // 2)

    def _take(self, level: int) -> list:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, window: list, level: int) -> None:
        if level == self.size:
            self.done.append(window)
        elif level:
            self.levels[level] += 1
            self.open[level].append(window)

    def _pour(self, keep: int) -> None:
        """Cuts pieces from the emptiest windows to fill the fullest, until ``keep`` are open."""
        while self.levels.sum() > keep:
            used = np.flatnonzero(self.levels)
            low, high = int(used[0]), int(used[-1])
            source, target = self._take(low), self._take(high)
            need = self.size - high
            while need and source:
                doc, start, ids, total = source.pop()
                target.append((doc, start, ids[:need], total))
                if len(ids) > need:
                    source.append((doc, start + need, ids[need:], total))
                need -= len(target[-1][2])
            self._put(target, self.size - need)
            self._put(source, sum(len(p[2]) for p in source))

    def finish(self) -> None:
        self._pour(1)
        for level in np.flatnonzero(self.levels).tolist():
            pieces = self._take(level)
            while level:
                room = 1 << (level.bit_length() - 1)
                room = room if room >= self.least else level
                level -= room
                window = []
                while room:
                    doc, start, ids, total = pieces.pop()
                    window.append((doc, start, ids[:room], total))
                    if len(ids) > room:
                        pieces.append((doc, start + room, ids[room:], total))
                    room -= len(window[-1][2])
                self.done.append(window)


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    A document is its text's ids and then ``end_id``; a null text is empty, so
    its document is that one id. Columns: the document's id, ``start`` (its ids
    before the piece), ``length``, ``ids_crc32`` of the piece's ids as
    little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Every id lies in exactly one piece. Each task
    packs the rows it reads, without a shuffle, and leaves at most one sequence
    whose length is neither ``size`` nor a power of two. Repeated rows are
    packed as often as they occur.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = corpus_tokenizer(tokenizer), WindowPacker(size)
        sequence = TaskContext.get().partitionId() << 33

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in COLUMNS]
            for window in packer.done:
                offset = 0
                for doc, start, ids, total in window:
                    for column, value in zip(columns, (doc, start, len(ids), zlib.crc32(ids), total, sequence, offset)):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names=COLUMNS)

        kind = None
        for batch in slices(batches, "text", 1 << 20):
            kind = batch.column("doc").type
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc").to_pylist(), encoder.encode(texts)):
                ids.append(end_id)
                packer.add(doc, ids_array(ids))
            yield rows(kind)
        if kind is not None:
            packer.finish()
            yield rows(kind)

    chosen = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    packed = chosen.mapInArrow(pack, f"doc {chosen.schema['doc'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COLUMNS[1:]))
    return packed.withColumnRenamed("doc", id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each document closed by id 1."""
    return pack_sequences(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
