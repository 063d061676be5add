"""Exact duplicates of documents, found by comparing recipes of content-defined chunks.

Texts are cut where a word begins with one of a few letters, so equal passages are
cut alike wherever they stand. A chunk's identifier is a 64-bit hash of its text.
Equal chunks are first grouped by identifier and content, within tasks before the
shuffle, which verifies the identifiers: if two contents ever share one, their
text is added to it. From then on a document is the short ordered list of its
chunks' identifiers, and only these lists are compared and moved.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.rows import join_hot, keep_rows, text_mark
from logweave.session import read_table, stored

# At least 768 characters up to a word that begins with a, b, c or d; 8,192 where none comes.
CHUNK = r"(?s).{768,8192}?\s[a-d]|.{1,8192}"


def normalised(text: str = "text") -> Column:
    """Text with A-Z in lower case and all else as it is; null counts as empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def chunks(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(CHUNK), F.lit(0))


def shared_identifiers(texts: DataFrame) -> list[int]:
    """Chunk identifiers that stand for more than one content.

    Their number is bounded by chance alone: with n distinct chunks about n * n / 2**65,
    a few hundred for a hundred billion.
    """
    contents = (texts.select(F.explode(chunks("text")).alias("chunk"))
                .groupBy(F.xxhash64("chunk").alias("identifier"), "chunk").agg(F.lit(1)))
    return [r.identifier for r in contents.groupBy("identifier").count().where("count > 1")
            .select("identifier").collect()]


def exact_groups(documents: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts that it is in.

    doc_id; mark, a hash of the text as it stands; keep_id, the largest doc_id of the
    group, whose row stays; group_size; kept; text_sha256 of the text with A-Z in
    lower case.

    Null and empty texts are equal. Exactly one row of each group is kept, also where
    rows repeat an id; a null id is kept only if the group has no other.
    """
    texts = documents.select("doc_id", text_mark().alias("mark"), normalised().alias("text"))
    shared = shared_identifiers(texts)
    identifier = (lambda c: F.struct(F.xxhash64(c).alias("hash"), F.when(F.xxhash64(c).isin(shared), c).alias("text"))
                  if shared else F.xxhash64(c))
    recipes = stored(texts.select("doc_id", "mark", F.monotonically_increasing_id().alias("row"),
                                  F.transform(chunks("text"), identifier).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = (recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row")).where("group_size > 1"))
    alone = F.col("group_size").isNull()
    return join_hot(recipes, groups, "recipe").select(
        "doc_id", "mark", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies; of equal texts the row with the largest id stays."""
    return keep_rows(documents, exact_groups(documents).where("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, letter case aside, and which one of each group stays."""
    return exact_groups(read_table(spark, folder, "documents")).drop("mark")
