"""Labelled rows to learn from: the fold that models never see, and bounded samples of the others."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that only tests of a model may use; a null id is in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer, chosen by a hash of ``key``.

    Only the labels' counts reach the driver. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    chosen = F.lit(False)
    for value, count in counts:
        share = min(1 << 64, (per_label << 64) // count)  # of all hashes, so that it stays above 0 for any count
        chosen |= (F.col(label) == F.lit(value)) & (F.xxhash64(key) <= F.lit(share - (1 << 63) - 1))
    return rows.where(chosen)
