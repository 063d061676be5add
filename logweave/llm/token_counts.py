"""How many tokens each document has, for length filters and token budgets."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.arrow import id_types, texts_of
from logweave.llm.byte_bpe import ByteBpe
from logweave.session import read_table

TOKENIZER = "byte_bpe_50k.json"


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer at ``path``; a Python worker keeps it, with the pieces it has met, for later tasks."""
    return ByteBpe(path)


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library,
    readable on every machine. One row comes out per row in, whatever its id; a
    null or empty text has 0 bytes and 0 tokens. Columns other than doc_id and text
    are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for batch in batches:
            texts = texts_of(batch)
            tokens = bpe.counts(texts)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_types(documents, 'doc_id')[0]}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 1,024-token context."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
