"""Jobs over all archived topic logs together: one record set, partition health,
late timestamps, consumer positions, resuming a reader, and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import offset_bucket, prior_max
from ..session import read_table, table_path
from ..sources import positions as pos
from ..sources.topics import RECORD_ID, TOPIC_TABLES, distinct_records, read_log, read_topics as union_logs

AUDIT_GROUP = "audit-reader"


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    logs = [read_log(spark, table_path(folder, t)) for t in TOPIC_TABLES]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """All four topic logs as one record set, each record once."""
    return union_logs(spark, folder)


def mark_late(records: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``_ahead``: the greatest timestamp at lower offsets of the same partition.

    A partition can hold a large share of a topic, so the offset order is cut
    into blocks scanned in parallel.
    """
    df = records.withColumn("_bucket", offset_bucket("offset", bucket_size))
    return prior_max(df, keys=["topic", "partition"], order=["offset"], buckets=["_bucket"],
                     value="timestamp", name="_ahead").drop("_bucket")


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose timestamp is earlier than one at a lower offset of their partition."""
    records = distinct_records(_archives(spark, folder).drop("key", "value"))
    marked = mark_late(records)
    return (marked.where(F.col("_ahead") > F.col("timestamp"))
            .select("topic", "partition", "offset", "timestamp",
                    (F.unix_micros("_ahead") - F.unix_micros("timestamp")).alias("behind_us")))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every topic partition: records, offset range, holes, copies, times, late records."""
    records = (_archives(spark, folder).groupBy(*RECORD_ID)
               .agg(F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("_rows")))
    marked = mark_late(records)
    health = marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("_ahead") > F.col("timestamp"), 1)).alias("late"))
    return health.select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("copies"),
        "first_ts", "last_ts", "late")


def committed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed read position of every consumer group on every topic partition."""
    return pos.committed_positions(read_table(spark, folder, "offset_commits"))


def resume_from_positions(spark: SparkSession, folder: str, group: str = AUDIT_GROUP) -> DataFrame:
    """Records the audit reader has not read yet, from its committed positions."""
    positions = pos.committed_positions(read_table(spark, folder, "offset_commits"))
    return distinct_records(pos.unread_records(_archives(spark, folder), positions, group))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, topic it reads and partition: committed position, end offset and records behind."""
    records = distinct_records(_archives(spark, folder).select("topic", "partition", "offset"))
    return pos.lag(records, read_table(spark, folder, "offset_commits"))


def hourly_throughput(log: DataFrame) -> DataFrame:
    """Records and value bytes per topic, partition and UTC hour of the record time.

    Values are measured before copies are removed, so that only their lengths are shuffled.
    """
    records = distinct_records(log.select(*RECORD_ID, "timestamp", F.octet_length("value").alias("bytes")))
    hour = F.window("timestamp", "1 hour")
    return (records.groupBy("topic", "partition", hour.alias("w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("value_bytes"))
            .select("topic", "partition", F.col("w.start").alias("hour_start"), "records",
                    "value_bytes"))


def topic_hourly_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and value bytes per topic, partition and UTC hour."""
    return hourly_throughput(_archives(spark, folder))
