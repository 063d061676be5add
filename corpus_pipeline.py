"""From raw documents to packed training sequences.

Low-quality documents go first, then exact copies, then near copies. What is left is
mixed so that small languages weigh more, and packed into sequences of one length.
Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import exact_dedup, mixing, packing, quality, simhash_dedup
from logweave.llm.token_counts import tokenizer_path
from logweave.session import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash_dedup.drop_near_copies(docs, words=3, radius=3)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs, tokenizer_path())


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.digests(packing.pack(docs, tokenizer_path()))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn on the table of documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
