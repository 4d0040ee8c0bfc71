"""Token counts of whole texts."""
from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.text_arrays import slices
from planscope.llm.tokenizer import corpus_tokenizer
from planscope.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id", text_column: str = "text", batch_bytes: int = 1 << 20, piece_chars: int = 1 << 16) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` (more than ``limit`` tokens).

    Texts are encoded in batches of about ``batch_bytes``, and a long text in
    pieces of about ``piece_chars``, cut where no token can reach across; only
    lengths leave the worker. A null text counts as empty: 0 bytes, 0 tokens.
    Rows are never merged: a repeated row or id gives as many output rows.
    ``tokenizer`` is the path of a ``tokenizers`` file on every worker.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = corpus_tokenizer(tokenizer)
        for batch in slices(batches, "text", batch_bytes):
            texts = pc.fill_null(batch.column("text"), "")
            pieces, owner = [], []
            for i, text in enumerate(texts.to_pylist()):
                for piece in encoder.pieces(text, piece_chars):
                    pieces.append(piece)
                    owner.append(i)
            sizes = np.fromiter(map(len, encoder.encode(pieces)), np.int64, len(pieces))
            tokens = np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(tokens)], names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(lengths, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit=512)
