"""Hashed n-gram counts of texts, for generative models of classes of text.

Features are byte trigrams, hashed to a fixed number of buckets, and for each word
whether it repeats the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrow import texts_of

BITS = 16
OTHER_WORD, SAME_WORD = 1 << BITS, (1 << BITS) + 1
FEATURES = (1 << BITS) + 2
PART = 1 << 20
MULTIPLIER = np.uint32(2654435761)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all byte trigrams of a text, in parts of about a million."""
    data = np.frombuffer(f"\n\n{text}".encode(), np.uint8)
    for at in range(0, len(data) - 2, PART):
        part = data[at:at + PART + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * MULTIPLIER
        yield (mixed >> np.uint32(32 - BITS)).astype(np.int64)


def word_repeats(text: str) -> tuple[int, int]:
    """How many words differ from the one before, and how many repeat it."""
    words = text.split()
    same = sum(map(eq, words, words[1:]))
    return max(len(words) - 1, 0) - same, same


def class_counts(texts: DataFrame, classes: int) -> np.ndarray:
    """Feature counts of each class over all rows of ``texts`` (class int, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes, FEATURES), np.int64)
        for batch in batches:
            for kind, text in zip(batch.column(0).to_pylist(), texts_of(batch)):
                for part in trigrams(text):
                    np.add.at(total[kind], part, 1)
                total[kind, OTHER_WORD:] += word_repeats(text)
        kind, feature = np.nonzero(total)
        yield pa.record_batch({"class": kind, "feature": feature, "times": total[kind, feature]})

    rows = (texts.select("class", "text").mapInArrow(count, "class long, feature long, times long")
            .groupBy("class", "feature").agg(F.sum("times")).collect())  # at most classes x FEATURES rows
    total = np.zeros((classes, FEATURES))
    for kind, feature, times in rows:
        total[kind, feature] = times
    return total


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log probability of each feature within trigrams and within word repeats, smoothed."""
    smooth = counts + 0.1
    return np.concatenate([np.log(part / part.sum(axis=-1, keepdims=True)) for part in
                           (smooth[..., :OTHER_WORD], smooth[..., OTHER_WORD:])], axis=-1)


def sampled_ids(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen evenly by a hash of doc_id."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
