"""A quality filter by importance resampling.

Two generative models of hashed n-grams are counted: one of texts that people
labelled as good, one of all texts. A document's importance is the ratio of its
probabilities under the two. Adding Gumbel noise to log importances and taking the
k largest draws k documents without replacement in proportion to importance. k is
as large as it takes to keep a given share of the documents labelled good, so junk
goes and clean documents stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow import id_types, texts_of
from logweave.llm.ngrams import OTHER_WORD, class_counts, log_shares, sampled_ids, trigrams, word_repeats
from logweave.llm.rows import keep_rows, text_mark
from logweave.session import read_table, stored


def log_importance(documents: DataFrame, good: DataFrame) -> DataFrame:
    """doc_id, mark (a hash of the text) and log ratio of the text's probability as a good and as any text.

    ``good`` holds a bounded number of ids.
    """
    kind = id_types(documents, "doc_id")[0]
    counts = class_counts(documents.select("doc_id", "text").join(
        F.broadcast(good.select("doc_id", F.lit(1).alias("class"))), "doc_id", "left")
        .select(F.coalesce("class", F.lit(0)).alias("class"), "text"), classes=2)
    weights = log_shares(counts[1]) - log_shares(counts.sum(axis=0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sum(float(weights[part].sum()) for part in trigrams(text))
                      + float(weights[OTHER_WORD:] @ word_repeats(text)) for text in texts_of(batch)]
            yield pa.record_batch({"doc_id": batch.column(0), "mark": batch.column(2),
                                   "log_importance": pa.array(scores, pa.float64())})

    return documents.select("doc_id", "text", text_mark().alias("mark")).mapInArrow(
        score, f"doc_id {kind}, mark long, log_importance double")


def judge_quality(documents: DataFrame, labels: DataFrame, keep: float = 0.999,
                  most_labels: int = 100_000) -> DataFrame:
    """One row per document: doc_id, mark (a hash of the text), log_importance, sampling_key, kept.

    ``labels`` has doc_id and quality, 1 for good texts; at most ``most_labels`` good
    rows are used, chosen evenly. ``keep`` is the share of them that the sample must
    hold. The noise depends on id and text alone, so a repeated run draws the same
    sample. Null and empty texts have an importance near one and are kept or not by
    their key like any other. Without good labels every document is kept.
    """
    good = stored(sampled_ids(labels.where("quality = 1").select("doc_id").distinct(), most_labels), "good-labels")
    uniform = (F.pmod(F.xxhash64("doc_id", "mark", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(log_importance(documents, good).withColumn(
        "sampling_key", F.col("log_importance") - F.log(-F.log(uniform))), "importance")
    least = scored.join(F.broadcast(good), "doc_id", "left_semi").agg(
        F.percentile_approx("sampling_key", 1 - keep, 100_000)).first()[0]
    return scored.withColumn("kept", F.col("sampling_key") >= F.lit(-np.inf if least is None else least))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality sample holds, each once."""
    return keep_rows(documents, judge_quality(documents, labels).where("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How much more likely each document is as a good text than as any text, and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("mark")
