"""Texts and words of Arrow string columns as numpy arrays.

A batch of texts is handled as one array of UTF-8 bytes, so that splitting
and hashing words costs a few vectorised passes instead of a Python loop per
word. Word and shingle hashes are 64-bit and the same in every process.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A to Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words: space and the control characters tab to carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes between words when punctuation is no part of them; bytes of non-ASCII letters are word bytes.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit bijection whose output bits all depend on all input bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _FACTOR)
_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd factor, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        base = np.full(max(n, 4096), _FACTOR, dtype=np.uint64)
        base[0] = 1
        _powers = np.multiply.accumulate(base)
    return _powers[:n]


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 1 << 20, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text; a longer text gets a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(total):
            before = total[start - 1] if start else 0
            stop = max(start + 1, min(start + max_rows, int(np.searchsorted(total, before + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which each begins and the last one ends; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def cut(data: np.ndarray, start: np.ndarray, stop: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """The bytes between each start and stop, as a binary or string column."""
    size = stop - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.Array.from_buffers(kind, len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[place])])


def unused_name(columns: Iterable[str], stem: str) -> str:
    """``stem``, lengthened until no column has the name in any case."""
    taken = {c.lower() for c in columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


class Words(NamedTuple):
    """One entry per word, in text order."""

    doc: np.ndarray  # row of the text in its batch
    start: np.ndarray  # position of its first byte
    stop: np.ndarray  # position after its last byte
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITESPACE) -> Words:
    """Words are runs of bytes that aren't separators; their hashes ignore the case of A to Z."""
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    if not len(start):
        return Words(doc, start, stop, np.zeros(0, np.uint64))
    size = stop - start
    begins = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begins, size)
    values = _BYTE[LOWER[data[inside]]] * powers(int(size.max()))[place]
    return Words(doc, start, stop, mix(np.add.reduceat(values, begins)))


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word's index and the hash of every run of ``k`` words inside one text."""
    n = len(found.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for j in range(k):
        value = value * _FACTOR + found.hash[j : j + n]
    at = np.flatnonzero(found.doc[:n] == found.doc[k - 1 :])
    return at, mix(value[at])
