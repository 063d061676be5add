"""Running word count over the text topic.

Each line is lower-cased with Unicode's full, locale-independent mapping
(final sigma included) and split on U+0020 only: leading and inner empty tokens
are words (the empty word), trailing empty tokens are dropped, an empty line is
one empty word and a line of spaces gives none. Tabs, CR, LF and punctuation
stay inside words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lower_tokens
from ..operators.ordered import running_count
from ..session import table_path
from ..sources.topics import distinct_records, read_log


def tokens(log: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return log.select(*keep, F.posexplode(lower_tokens(F.col("value"))).alias("pos", "word"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text topic as positioned lower-case tokens."""
    log = distinct_records(read_log(spark, table_path(folder, "line_log")))
    return tokens(log).select("partition", "offset", F.col("pos").cast("int"), "word")


def count_words(token_rows: DataFrame) -> DataFrame:
    return token_rows.groupBy("word").count()


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word over all lines of the text topic."""
    log = distinct_records(read_log(spark, table_path(folder, "line_log"))
                           .select("topic", "partition", "offset", "value"))
    return count_words(tokens(log))


def word_history(token_rows: DataFrame, granularity: str = "minute") -> DataFrame:
    """Running count of each word in log order (timestamp, partition, offset, pos).

    Frequent words hold a large share of all tokens, so every word's scan is split into
    time slices (``granularity``: a ``date_trunc`` unit) chained by a small carry table.
    """
    df = token_rows.withColumn("_slice", F.date_trunc(granularity, F.col("timestamp")))
    df = running_count(df, keys=["word"], order=["timestamp", "partition", "offset", "pos"],
                       buckets=["_slice"], name="count")
    return df.select("partition", "offset", F.col("pos").cast("int"), "word", "count")


def word_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-token trace of the running word count in log order."""
    log = distinct_records(read_log(spark, table_path(folder, "line_log")))
    return word_history(tokens(log, keep=("partition", "offset", "timestamp")))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write (word, count) to a new output table keyed by word."""
    counts.repartition("word").write.mode("error").parquet(path)
