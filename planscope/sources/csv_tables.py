"""CSV export of the plan tables, readable back to the same values.

Options chosen for an exact round trip: a header line; quotes doubled inside
quoted fields; leading and trailing spaces kept; NULL written as ``\\N`` so it
stays distinct from the empty string; multi-line values allowed on read.
The text ``\\N`` itself gets one more backslash, which :func:`read_csv` takes away.
Files hold a bounded number of rows, since one task has to read a whole file; they
are gzipped, as nested values repeat their keys and shrink to a tenth.
Nested plan values are already JSON text in the plans table.
"""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

# Folder names of the exported tables.
TABLE_FOLDERS = {"benefits": "benefit_info", "deductibles": "deductibles_df", "plans": "plans_df"}
# A plan with its nested values takes several kilobytes.
PLAN_ROWS_PER_FILE = 10_000


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every string column, by position, so that names may be alike."""
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return numbered.select(*[change(F.col(f"c{i}")) if f.dataType == StringType() else F.col(f"c{i}") for i, f in enumerate(df.schema)]).toDF(*df.columns)


def distinct_names(names: Sequence[str]) -> list[str]:
    """Names that differ in more than case: a later one that repeats another gets a number, as ``Premium_2``."""
    result: list[str] = []
    for name in names:
        new, n = name, 2
        while new.lower() in {r.lower() for r in result}:
            new, n = f"{name}_{n}", n + 1
        result.append(new)
    return result


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Replace ``path`` with ``df`` as CSV part files; columns get :func:`distinct_names`."""
    named = _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c)).toDF(*distinct_names(df.columns))
    named.write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip", maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A folder that :func:`write_csv` wrote, with the columns of ``schema`` by position."""
    stored = StructType([StructField(n, f.dataType, f.nullable) for n, f in zip(distinct_names(schema.names), schema)])
    rows = spark.read.options(**READ_OPTIONS).schema(stored).csv(path)
    return _each_text(rows, lambda c: F.when(c.rlike(r"^\\+N$"), F.substring(c, 2, 1 << 30)).otherwise(c)).toDF(*schema.names)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<folder>`` and report rows and columns written.

    The counts come from reading each folder back with its table's schema.
    """
    rows = []
    for name, df in tables.items():
        folder = TABLE_FOLDERS.get(name, name)
        path = f"{out_dir.rstrip('/')}/{folder}"
        write_csv(df, path, *([PLAN_ROWS_PER_FILE] if name == "plans" else []))
        rows.append((folder, read_csv(spark, path, df.schema).count(), len(df.columns)))
    return spark.createDataFrame(rows, "table string, n_rows bigint, n_columns int")
