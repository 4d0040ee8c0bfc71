"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage reads what the one before has written, so a run that stops can go on
from the last finished stage.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.decontamination import drop_leaks
from planscope.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from planscope.llm.ngram_join import keep_one_of_each_group
from planscope.llm.passage_dedup import cut_passages, repeated_passages
from planscope.llm.sequence_packing import pack_sequences
from planscope.llm.text_arrays import unused_name
from planscope.session import shared_folder
from planscope.sources.tables import read_table

#: The id that ends a document in the tokenizer's vocabulary.
END_ID = 50256


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go, and only those if there are no labels to learn from."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: unused_name(docs.columns, f"own_{c}") for c in docs.columns if c.lower() in ("lang_pred", "lang_score")}
    found = identify_languages(docs.withColumnsRenamed(own), model).where(f"lang_pred != '{UNDETERMINED}'")
    return found.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 of its five-word shingles."""
    return keep_one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 50 words or more stay only in the first document that has them."""
    return cut_passages(docs, repeated_passages(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, verbatim or with other parameters."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language ID", identified),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; their results are kept in a new shared folder."""
    folder, docs = shared_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
