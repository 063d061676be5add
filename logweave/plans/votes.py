"""Favourite-colour votes: clean the raw vote topic, keep each user's current
colour, and count users per colour with counts that fall when a user moves.

Raw records carry ``user,colour`` text. A vote is valid when the value is not
null, contains a comma, and its second comma field, taken from the lower-cased
value, is exactly one of the allowed colours. Nothing is trimmed, fields after
the second are ignored, and the user (the first field, case kept) may be empty.
Invalid votes never replace an earlier valid vote. "Latest" is log order:
timestamp, then partition, then offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import field, split_keep_inner
from ..operators.ordered import previous_row, running_sum
from ..operators.tables import count_current, encode_long, latest_by_key
from ..session import read_if_written, table_path
from ..sources.topics import ENVELOPE, assign_positions, distinct_records, publish_batch, read_log

# The colours a vote may name, in lower case.
COLOURS = ("red", "green", "blue")
LOG_ORDER = ["timestamp", "partition", "offset"]
SOURCE_ORDER = ["timestamp", "source_partition", "source_offset"]
USER_COLOUR_TOPIC = "user-colours"


def vote_fields(log: DataFrame, allowed: Sequence[str] = COLOURS) -> DataFrame:
    """Add ``user``, ``colour`` and ``reason`` (null for a valid vote) to raw vote records."""
    value = F.col("value")
    second = field(F.lower(value), ",", 1)
    reason = (F.when(value.isNull(), "null_value")
              .when(~value.contains(","), "no_comma")
              .when(second.isNull() | (second == ""), "missing_colour")
              .when(~second.isin(*allowed), "unknown_colour"))
    return (log.withColumn("reason", reason)
            .withColumn("user", F.get(split_keep_inner(value, ","), 0))
            .withColumn("colour", second))


def valid_votes(log: DataFrame, allowed: Sequence[str] = COLOURS) -> DataFrame:
    """Valid votes as (partition, offset, timestamp, user, colour); copies not removed."""
    return (vote_fields(log, allowed).where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "timestamp", "user", "colour"))


def parse_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned votes re-keyed by user, one row per valid record."""
    log = read_log(spark, table_path(folder, "vote_log"))
    return distinct_records(valid_votes(log)).select("partition", "offset", "timestamp", "user", "colour")


def vote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every vote record the count drops, with the first failing rule as reason."""
    log = read_log(spark, table_path(folder, "vote_log"))
    return (distinct_records(vote_fields(log).where(F.col("reason").isNotNull()))
            .select("partition", "offset", "value", "reason"))


def user_colours(votes: DataFrame) -> DataFrame:
    """Each user's colour from their last valid vote in log order."""
    return latest_by_key(votes, "user", LOG_ORDER, ["colour", *LOG_ORDER])


def current_user_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's colour from their last valid vote in log order."""
    votes = valid_votes(read_log(spark, table_path(folder, "vote_log")))
    return user_colours(votes).select("user", "colour", "timestamp", "partition", "offset")


def colour_counts(votes: DataFrame) -> DataFrame:
    """Users per current colour; a colour whose voters all left stays at 0."""
    return count_current(user_colours(votes), "colour", votes.select("colour"))


def colour_vote_count(spark: SparkSession, folder: str) -> DataFrame:
    """Users per current favourite colour; a colour whose voters all moved shows 0."""
    votes = valid_votes(read_log(spark, table_path(folder, "vote_log")))
    return colour_counts(votes)


def vote_history(votes: DataFrame, granularity: str = "hour",
                 colour_granularity: str = "minute") -> DataFrame:
    """Per-vote trace of count updates: retract the user's old colour, add the new.

    Each valid vote gives a step-0 row for the user's previous colour (if any)
    with its count after subtracting one, then a step-1 row for the vote's
    colour with its count after adding one. Both scans are split into time
    slices (``date_trunc`` units): the per-user scan by ``granularity``, and
    the per-colour counts by the finer ``colour_granularity``, since each
    colour may hold a third of all votes while there are only a few colours.
    """
    df = votes.withColumn("_hour", F.date_trunc(granularity, F.col("timestamp")))
    df = previous_row(df, keys=["user"], order=LOG_ORDER, buckets=["_hour"],
                      columns=["colour"], prefix="_prev_")
    steps = F.array(
        F.struct(F.lit(0).alias("step"), F.col("_prev_colour").alias("colour"),
                 F.lit(-1).cast("long").alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col("colour").alias("colour"),
                 F.lit(1).cast("long").alias("delta")))
    deltas = (df.select("partition", "offset", "timestamp",
                        F.date_trunc(colour_granularity, F.col("timestamp")).alias("_hour"),
                        F.inline(steps))
              .where(F.col("colour").isNotNull()))
    traced = running_sum(deltas, keys=["colour"], order=[*LOG_ORDER, "step"],
                         buckets=["_hour"], value=F.col("delta"), name="count")
    return traced.select("partition", "offset", F.col("step").cast("int").alias("step"),
                         "colour", "count")


def colour_vote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vote trace of colour counts: the old colour retracted, then the new one added."""
    votes = distinct_records(valid_votes(read_log(spark, table_path(folder, "vote_log"))))
    return vote_history(votes)


def encode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Colour counts as output records: key is the colour, value 8 big-endian bytes."""
    counts = colour_vote_count(spark, folder)
    return counts.select(F.col("colour").alias("key"), encode_long(F.col("count")).alias("value"))


def distinct_voters_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users who ever validly voted each colour (HyperLogLog++)."""
    votes = valid_votes(read_log(spark, table_path(folder, "vote_log")))
    return (votes.groupBy("colour")
            .agg(F.approx_count_distinct("user", rsd).cast("long").alias("voters")))


def keyed_votes(votes: DataFrame) -> DataFrame:
    """Valid votes, each once, as records keyed by user (case kept), with their place in the source log."""
    return distinct_records(votes).select(
        F.col("user").alias("key"), F.col("colour").alias("value"), "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def publish_user_colours(votes: DataFrame, path: str, batch: int = 0, partitions: int = 16) -> None:
    """Append valid votes keyed by user to the user-colour topic; a batch that is there already adds nothing.

    A user's votes share a partition and keep log order in its offsets. The folder
    ``<path>-ends`` keeps where each batch ended.
    """
    publish_batch(keyed_votes(votes), path, f"{path}-ends", batch, USER_COLOUR_TOPIC, partitions, order=SOURCE_ORDER)


def read_user_colours(spark: SparkSession, path: str) -> DataFrame:
    """The votes of the user-colour topic: user, colour and their place in the source log."""
    records = read_if_written(spark, path, f"{ENVELOPE}, source_partition int, source_offset bigint, batch bigint")
    return records.select(F.col("key").alias("user"), F.col("value").alias("colour"), "timestamp",
                          F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"))


def write_counts(counts: DataFrame, path: str) -> None:
    """Write (group, count) rows to a new count table; one that exists is never replaced."""
    counts.write.mode("error").parquet(path)


def user_colour_records(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Cleaned votes as records of the intermediate keyed topic: key is the user
    (case kept), value the lower-case colour, with the topic coordinates they
    get. A user's votes share a partition and keep log order in offsets."""
    votes = valid_votes(read_log(spark, table_path(folder, "vote_log")))
    placed = assign_positions(keyed_votes(votes), partitions, order=SOURCE_ORDER)
    return placed.select("key", "value", F.lit(USER_COLOUR_TOPIC).alias("topic"), "partition",
                         "offset", "source_partition", "source_offset")


def run_colour_count(spark: SparkSession, folder: str, user_topic: str, counts_table: str) -> DataFrame:
    """The whole colour job: publish cleaned votes keyed by user to the user-colour
    topic, count from that topic, and write (colour, count) to a new count table; returns
    the counts. Running it again over the same log adds nothing to the topic."""
    publish_user_colours(valid_votes(read_log(spark, table_path(folder, "vote_log"))), user_topic)
    write_counts(colour_counts(read_user_colours(spark, user_topic)), counts_table)
    return spark.read.parquet(counts_table)
