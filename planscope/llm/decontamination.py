"""Benchmark items in documents, also with other numbers, names or units put in.

Both texts are turned into templates: a number, a unit after a number and a name
become placeholders. Runs of template words that a document shares with an item
are joined by hash, and what filled the placeholders must correspond,
since a question given new parameters changes each of them throughout. Runs that are mostly
placeholders say little as templates, so they are joined by their original words.
"""
from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.hash_filter import hash_filter, passes
from planscope.llm.text_arrays import PUNCTUATION, mix, shingles, slices, utf8, words
from planscope.session import checkpoint_dir
from planscope.sources.tables import read_table

UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne
tonnes ounce ounces pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees kmh mph""".split()

NUMBER, NAME, UNIT = 1, 2, 3
_PLACEHOLDER = mix(np.arange(4, dtype=np.uint64) + np.uint64(101))


def _hashes(terms: list[str]) -> np.ndarray:
    return np.sort(words(*utf8(pa.array(terms)), PUNCTUATION).hash)


_UNIT_HASHES = _hashes(UNITS)


def template(texts: pa.Array):
    """Template words of all texts, and what stands in each placeholder (0 for a plain word; the last two bits are its kind).

    A number starts with a digit; a unit is a word of ``UNITS`` after a number; a
    name is a capitalised word inside a sentence. Neighbouring numbers, and
    neighbouring names, are one placeholder. Case and punctuation don't count.
    """
    data, offsets = utf8(texts)
    found = words(data, offsets, PUNCTUATION)
    if not len(found.hash):
        return found, np.zeros(0, np.uint64)
    first, second = data[found.start], data[np.minimum(found.start + 1, found.stop - 1)]
    same = np.zeros(len(first), bool)  # the word before is in the same text
    same[1:] = found.doc[1:] == found.doc[:-1]
    ends = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?\n", np.uint8)))])
    inside = same.copy()
    inside[1:] &= ends[found.start[1:]] == ends[found.stop[:-1]]
    kind = np.zeros(len(first), np.int64)
    kind[(first >= 65) & (first <= 90) & ((second >= 97) & (second <= 122) | (second >= 128)) & inside] = NAME
    kind[(first >= 48) & (first <= 57)] = NUMBER
    after_number = same.copy()
    after_number[1:] &= kind[:-1] == NUMBER
    at = np.minimum(np.searchsorted(_UNIT_HASHES, found.hash), len(_UNIT_HASHES) - 1)
    kind[after_number & (kind != NUMBER) & (_UNIT_HASHES[at] == found.hash)] = UNIT
    begins = np.ones(len(first), bool)
    begins[1:] = ~(same[1:] & (kind[1:] == kind[:-1]) & ((kind[1:] == NUMBER) | (kind[1:] == NAME)))
    keep = np.flatnonzero(begins)
    kind, values = kind[keep], mix(np.add.reduceat(found.hash, keep))
    found = found._replace(doc=found.doc[keep], start=found.start[keep], stop=found.stop[keep], hash=np.where(kind > 0, _PLACEHOLDER[kind], found.hash[keep]))
    return found, np.where(kind > 0, values & ~np.uint64(3) | kind.astype(np.uint64), np.uint64(0))


def _windows(table: DataFrame, sizes: list[int], known: np.ndarray | None) -> DataFrame:
    """(id, window, place, slots, plain, n, n_plain): runs of template words, ``known`` ones only if given.

    ``plain`` runs have more plain words than placeholders; others are hashed with what fills these.
    ``n`` and ``n_plain`` are the text's counts of all and of plain runs. A text with fewer words than the largest size has one run, all of it.
    """
    shared = table.sparkSession.sparkContext.broadcast(known)
    largest = max(sizes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, slots = template(batch.column("text"))
            total = np.bincount(found.doc, minlength=batch.num_rows)
            for size in sizes:
                at, window = shingles(found, size)
                if known is None and size < largest:
                    own = total[found.doc[at]] == size
                    at, window = at[own], window[own]
                words_before = np.concatenate([[0], np.cumsum(slots == 0)])
                plain = 2 * (words_before[at + size] - words_before[at]) > size
                places, original = shingles(found._replace(hash=np.where(slots > 0, slots, found.hash)), size)
                window = np.where(plain, window, original[np.searchsorted(places, at)]) if len(at) else window
                n_plain = np.bincount(found.doc[at], plain, minlength=batch.num_rows).astype(np.int64)
                if shared.value is not None:
                    use = passes(shared.value, window)
                    at, window, plain = at[use], window[use], plain[use]
                filled = slots.view(np.int64)[at[:, None] + np.arange(size)]
                heads = np.searchsorted(found.doc, found.doc[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(found.doc[at])), pa.array(window.view(np.int64)), pa.array(at - heads),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, filled.size + 1, size), pa.int32()), pa.array(filled.ravel())), pa.array(plain), pa.array(total[found.doc[at]] - size + 1), pa.array(n_plain[found.doc[at]])],
                    names=["id", "window", "place", "slots", "plain", "n", "n_plain"])

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(find, f"id {kind}, window long, place long, slots array<long>, plain boolean, n long, n_plain long")


def _consistent(windows: list[dict]) -> tuple[list[int], list[int], int]:
    """Places of all and of plain windows whose fillings correspond in one alignment, and how many fillings are replaced.

    Each filling of the item has the replacement that it has most often. Different
    numbers may become equal, but different names or units may not.
    """
    pairs = [[(i, s, d) for i, (s, d) in enumerate(zip(w["slots"], w["doc_slots"]), w["place"]) if s] for w in windows]
    votes = Counter((s, d) for _, s, d in {p for ps in pairs for p in ps})
    replaced: dict[int, int] = {}
    used = set()
    for (s, d), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0][0] != v[0][1], v[0])):
        if s not in replaced and (s & 3 == NUMBER or d not in used):
            replaced[s] = d
            used.add(d)
    kept = [(w, ps) for w, ps in zip(windows, pairs) if all(replaced.get(s) == d for _, s, d in ps)]
    changed = {s for _, ps in kept for _, s, d in ps if s != d}
    return sorted({w["place"] for w, _ in kept}), sorted({w["place"] for w, _ in kept if w["plain"]}), len(changed)


def benchmark_leaks(docs: DataFrame, items: DataFrame, window: int = 5, min_share: float = 0.5, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``share`` of the item's windows (runs of ``window`` template words) are in
    the document, at least ``min_share``; ``changed`` counts the different
    fillings that the document replaces, so 0 means that those windows are verbatim. At each alignment of
    the two texts, equal fillings must stay equal and different names and units different;
    windows in which they don't are left out. Windows that are mostly placeholders match verbatim only, so an item
    with at least ``window`` others may also reach its share by those alone. An item of fewer words is one window. Null and
    empty texts match nothing; a repeated id counts as one text.

    Documents are read once and not shuffled: a filter of fixed size with all
    items' windows picks the few windows that go on to the join.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    wanted = _windows(items.select(F.col(item_id).alias("id"), "text"), list(range(1, window + 1)), None).distinct().checkpoint()
    known = hash_filter(wanted, "window")
    sizes = sorted({r.size for r in wanted.select(F.size("slots").alias("size")).distinct().collect()}) or [window]

    seen = _windows(docs.select(F.col(doc_id).alias("id"), "text"), sizes, known)
    pairs = seen.select(F.col("id").alias("doc"), "window", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots")).join(
        wanted.select(F.col("id").alias("item"), "window", "place", "slots", "plain", "n", "n_plain"), "window")
    aligned = pairs.groupBy("doc", "item", "n", "n_plain", (F.col("doc_place") - F.col("place")).alias("shift")).agg(
        F.collect_set(F.struct("place", "plain", "slots", "doc_slots")).alias("windows"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, plain, changed = zip(*map(_consistent, batch.column("windows").to_pylist())) if batch.num_rows else [()] * 3
            kept = ["doc", "item", "n", "n_plain"]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(places, pa.list_(pa.int64())), pa.array(plain, pa.list_(pa.int64())), pa.array(changed, pa.int64())], names=[*kept, "places", "plain", "changed"])

    kinds = {f.name: f.dataType.simpleString() for f in aligned.schema}
    matched = aligned.mapInArrow(match, f"doc {kinds['doc']}, item {kinds['item']}, n long, n_plain long, places array<long>, plain array<long>, changed long")
    count = lambda column: F.size(F.array_distinct(F.flatten(F.collect_list(column))))
    found = matched.groupBy("doc", "item", "n", "n_plain").agg(
        count("places").alias("windows"), count("plain").alias("plain"), F.max_by("changed", F.size("places")).cast("int").alias("changed"))
    share = F.greatest(F.col("windows") / F.col("n"), F.when(F.col("n_plain") >= window, F.col("plain") / F.col("n_plain")))
    return found.where(share >= min_share).select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), share.alias("share"), "changed")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other parameters."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark item."""
    leaks = benchmark_leaks(docs, items).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaking"]), "left_anti")
