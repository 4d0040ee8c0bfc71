"""Running order statistics within groups that may be very large.

A window over a whole group sends the group to one task. These helpers cut
each group into blocks of the ordering column (``order // block``), compute
the statistic inside each block with a window, and carry totals between
blocks with a second window over one row per block. A group holding a third
of all rows is spread over many tasks; the per-block rows are tiny.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planscope.operators.responses import null_safe_join

BLOCK = 4096


def rank_and_running_sum(df: DataFrame, part: Sequence[str], order: str, value: str,
                         rank_col: str = "rank", sum_col: str = "running", block: int = BLOCK) -> DataFrame:
    """Add the 1-based rank by ``order`` (unique within ``part``) and the running sum of ``value``."""
    part = list(part)
    d = df.withColumn("__b", F.floor(F.col(order) / block))
    w = Window.partitionBy(*part, "__b").orderBy(order)
    local = (d.withColumn("__r", F.row_number().over(w))
             .withColumn("__s", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    stats = d.groupBy(*part, "__b").agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__t"))
    before = Window.partitionBy(*part).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = stats.select(*part, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__pn"),
                          F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__pt"))
    out = null_safe_join(local, prefix, [*part, "__b"], "inner")
    return (out.withColumn(rank_col, (F.col("__pn") + F.col("__r")).cast("int"))
            .withColumn(sum_col, F.col("__pt") + F.col("__s"))
            .drop("__b", "__r", "__s", "__pn", "__pt"))


def previous_value(df: DataFrame, part: Sequence[str], order: str, value: str, out_col: str,
                   block: int = BLOCK) -> DataFrame:
    """Add the ``value`` of the previous row by ``order`` within ``part`` (NULL for the first)."""
    part = list(part)
    d = df.withColumn("__b", F.floor(F.col(order) / block))
    w = Window.partitionBy(*part, "__b").orderBy(order)
    local = d.withColumn("__first", F.row_number().over(w) == 1).withColumn("__lag", F.lag(value).over(w))
    last = d.groupBy(*part, "__b").agg(F.max_by(value, F.col(order)).alias("__last"))
    prev_block = last.select(*part, "__b", F.lag("__last").over(Window.partitionBy(*part).orderBy("__b")).alias("__carry"))
    out = null_safe_join(local, prev_block, [*part, "__b"], "inner")
    return (out.withColumn(out_col, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
            .drop("__b", "__first", "__lag", "__carry"))


def previous_by(df: DataFrame, part: Sequence[str], order: Sequence[str], value: Column, out_col: str,
                block: Column) -> DataFrame:
    """Like :func:`previous_value` for a composite ``order`` and a given ``block`` column.

    ``block`` must not decrease along ``order`` (for example the day of a
    timestamp that leads the order).
    """
    part, order = list(part), list(order)
    d = df.withColumn("__b", block).withColumn("__val", value)
    w = Window.partitionBy(*part, "__b").orderBy(*order)
    local = d.withColumn("__first", F.row_number().over(w) == 1).withColumn("__lag", F.lag("__val").over(w))
    last = d.groupBy(*part, "__b").agg(F.max_by("__val", F.struct(*order)).alias("__last"))
    prev_block = last.select(*part, "__b", F.lag("__last").over(Window.partitionBy(*part).orderBy("__b")).alias("__carry"))
    out = null_safe_join(local, prev_block, [*part, "__b"], "inner")
    return (out.withColumn(out_col, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
            .drop("__b", "__val", "__first", "__lag", "__carry"))


def running_sum_by(df: DataFrame, part: Sequence[str], order: Sequence[str], value: Column, out_col: str,
                   block: Column) -> DataFrame:
    """Running sum of ``value`` along a composite ``order``, per block and carried between blocks."""
    part, order = list(part), list(order)
    d = df.withColumn("__b", block).withColumn("__val", value)
    w = Window.partitionBy(*part, "__b").orderBy(*order)
    local = d.withColumn("__s", F.sum("__val").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = d.groupBy(*part, "__b").agg(F.sum("__val").alias("__t"))
    before = Window.partitionBy(*part).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = stats.select(*part, "__b", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__p"))
    out = null_safe_join(local, prefix, [*part, "__b"], "inner")
    return out.withColumn(out_col, F.col("__p") + F.col("__s")).drop("__b", "__val", "__s", "__p")
