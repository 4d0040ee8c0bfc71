"""One schema for nested plans whose fields vary, and a plans table typed by it.

Every task merges the fields of its plans before the shuffle, so what is exchanged grows with the number of different
fields and not with the plans. Values are handled by path, some plans at a time, and not one by one.
"""
from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from planscope.plans.tables import concat_pages
from planscope.session import shared_folder
from planscope.sources.csv_tables import distinct_names

_MOST_PATHS = 100_000  # that a task merges before it hands them on
_PLANS_AT_ONCE = 100  # that a task holds as parsed values


class _Digits(str):
    """A number that neither a double nor a long holds exactly, as its text."""


class _Long(int):
    """A whole number that a double may not hold exactly."""


def _number(text: str) -> float | _Digits:
    value = float(text)
    if len(text) < 17 and "e" not in text and "E" not in text:  # at most 15 digits
        return value
    return value if Decimal(repr(value)) == Decimal(text) else _Digits(text)


def _whole(text: str) -> int | _Digits:
    if len(text) < 16:
        return int(text)
    value = int(text) if len(text) <= 20 else 1 << 63
    return value if abs(value) <= 1 << 53 else _Long(value) if -(1 << 63) <= value < 1 << 63 else _Digits(text)


_DECODER = json.JSONDecoder(parse_float=_number, parse_int=_whole)

# The JSON types, with numbers told apart by what can hold them.
_KINDS = {type(None): "null", bool: "boolean", int: "integer", _Long: "long", float: "double", _Digits: "digits", str: "string", dict: "object", list: "array"}


def _parsed(texts: pa.Array) -> Iterator[list[Any]]:
    """The parsed texts (None for null or empty ones), some at a time."""
    for start in range(0, len(texts), _PLANS_AT_ONCE):
        yield [_DECODER.decode(text) if text else None for text in texts.slice(start, _PLANS_AT_ONCE).to_pylist()]


def _step(key: str) -> str:
    """A key as part of a path; keys that would read as several parts are written as JSON strings."""
    return json.dumps(key, ensure_ascii=False) if not key or any(c in key for c in '.[]"') else key


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each kind of value is found at each path, keys given as a JSON array in ``keys`` (null for elements)."""
    counts: Counter[tuple[tuple[str | None, ...], str]] = Counter()

    def merged() -> pa.RecordBatch:
        rows = [(json.dumps(keys), kind, n) for (keys, kind), n in counts.items()]
        counts.clear()
        return pa.RecordBatch.from_pylist([dict(zip(("keys", "kind", "n"), row)) for row in rows], pa.schema([("keys", pa.string()), ("kind", pa.string()), ("n", pa.int64())]))

    for batch in batches:
        for plans in _parsed(batch.column(0)):
            open_paths: list[tuple[tuple[str | None, ...], list[Any]]] = [((), plans)]
            while open_paths:
                keys, values = open_paths.pop()
                types = Counter(map(type, values))
                if keys:
                    for kind, n in types.items():
                        counts[keys, _KINDS[kind]] += n
                inner: defaultdict[str | None, list[Any]] = defaultdict(list)
                if dict in types:
                    for value in values:
                        if type(value) is dict:
                            for key, found in value.items():
                                inner[key].append(found)
                if list in types and keys:
                    inner[None] = [found for value in values if type(value) is list for found in value]
                open_paths += [((*keys, key), found) for key, found in inner.items()]
            if len(counts) > _MOST_PATHS:
                yield merged()
    yield merged()


def value_kinds(plans: DataFrame, column: str = "plan_json") -> DataFrame:
    """One row per path of keys and kind of value in a column of JSON objects: ``keys``, ``kind`` and ``n``."""
    return plans.select(column).mapInArrow(_count_values, "keys string, kind string, n long").groupBy("keys", "kind").agg(F.sum("n").alias("n"))


def _path(keys: str) -> str:
    path = ""
    for key in json.loads(keys):
        path += "[]" if key is None else f".{_step(key)}" if path else _step(key)
    return path


def merged_schema(kinds: DataFrame) -> DataFrame:
    """One row per path: ``path``, ``n_values``, ``n_null``, ``json_types`` and ``merged_type``.

    Several types merge to "string"; a path that only has nulls is of type "null".
    """
    json_type = F.when(F.col("kind").isin("integer", "long", "double", "digits"), "number").when(F.col("kind") != "null", F.col("kind"))
    found = kinds.groupBy("keys").agg(F.sum("n").alias("n_values"), F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).alias("n_null"), F.array_sort(F.collect_set(json_type)).alias("json_types"))
    merged = F.when(F.size("json_types") == 0, "null").when(F.size("json_types") == 1, F.col("json_types")[0]).otherwise("string")
    return found.select(F.udf(lambda keys: _path(keys), "string")("keys").alias("path"), "n_values", "n_null", "json_types", merged.alias("merged_type"))


class Field:
    """What was found at one path, and below it."""

    def __init__(self) -> None:
        self.kinds: set[str] = set()
        self.inner: dict[str | None, Field] = {}

    def data_type(self) -> DataType:
        """The narrowest type that loses no value; text where values have several types."""
        kinds = self.kinds - {"null"}
        if kinds == {"object"} and self.inner:
            names = distinct_names(sorted(self.inner))
            return StructType([StructField(name, self.inner[key].data_type()) for name, key in zip(names, sorted(self.inner))])
        if kinds == {"array"}:
            return ArrayType(self.inner[None].data_type() if self.inner else StringType())
        if kinds == {"boolean"}:
            return BooleanType()
        if kinds and kinds <= {"integer", "long"}:
            return LongType()
        return DoubleType() if kinds and kinds <= {"integer", "double"} else StringType()

    def column(self, values: list[Any]) -> pa.Array:
        """Parsed values as an Arrow array of :meth:`data_type`."""
        kinds = self.kinds - {"null"}
        if kinds == {"object"} and self.inner:
            keys = sorted(self.inner)
            fields = [self.inner[key].column([None if value is None else value.get(key) for value in values]) for key in keys]
            return pa.StructArray.from_arrays(fields, distinct_names(keys), mask=pa.array([value is None for value in values], pa.bool_()))
        if kinds == {"array"}:
            elements = list(chain.from_iterable(value or () for value in values))
            ends = accumulate((len(value or ()) for value in values), initial=0)
            return pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), self.inner[None].column(elements) if self.inner else pa.array([], pa.string()),
                mask=pa.array([value is None for value in values], pa.bool_()))
        if kinds == {"boolean"}:
            return pa.array(values, pa.bool_())
        if kinds and kinds <= {"integer", "long"}:
            return pa.array(values, pa.int64())
        if kinds and kinds <= {"integer", "double"}:
            return pa.array(values, pa.float64())
        return pa.array(values if kinds <= {"string"} else [None if value is None else _json_text(value) for value in values], pa.string())


def _json_text(value: Any) -> str:
    if isinstance(value, _Digits):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key, ensure_ascii=False)}:{_json_text(inner)}" for key, inner in value.items()) + "}"
    return "[" + ",".join(map(_json_text, value)) + "]" if isinstance(value, list) else json.dumps(value, ensure_ascii=False)


def field_tree(rows: Iterable[tuple[str, str]]) -> Field:
    """The fields of rows of ``keys`` and ``kind``, as one tree."""
    root = Field()
    root.kinds.add("object")
    for keys, kind in rows:
        field = root
        for key in json.loads(keys):
            field = field.inner.setdefault(key, Field())
        field.kinds.add(kind)
    return root


def typed_plans(plans: DataFrame, kinds: DataFrame, column: str = "plan_json") -> DataFrame:
    """``plans`` with the JSON column replaced by ``plan``, a nested column of the schema that ``kinds`` gives.

    Values of a path with several types are kept as JSON text, as are numbers too long for their column. A null and an
    absent key both read as null. Of keys that differ only in case, later ones get a number, as ``Premium_2``. The
    different fields, not the plans, are gathered in one place.
    """
    root = field_tree((row.keys, row.kind) for row in kinds.select(F.col("keys"), "kind").toLocalIterator())
    if not root.inner:
        return plans.withColumn("plan", F.col(column)).drop(column)

    def typed(texts: pa.Array) -> pa.Array:
        columns = [root.column([value if isinstance(value, dict) else None for value in values]) for values in _parsed(texts)]
        return pa.concat_arrays(columns or [root.column([])])

    return plans.withColumn("plan", F.arrow_udf(typed, root.data_type())(column)).drop(column)


def nested_plan_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every field of the plans at every depth with its merged type; writes the plans typed by it to ``out_dir``/plans."""
    out = out_dir or shared_folder(spark, "nested-plans")
    concat_pages(spark, data_dir, as_sent=True).write.parquet(f"{out}/received")
    received = spark.read.parquet(f"{out}/received")
    value_kinds(received).write.parquet(f"{out}/kinds")
    kinds = spark.read.parquet(f"{out}/kinds")
    typed_plans(received, kinds).write.parquet(f"{out}/plans")
    return merged_schema(kinds)
