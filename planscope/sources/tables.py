"""Readers for the landed tables.

All jobs take the folder that holds the tables and read them by name, so the
same code runs on a laptop copy or a cluster path.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def plan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response of the plan search, copies included."""
    return read_table(spark, data_dir, "plan_responses")


def collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collection_runs")


def search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_places")
