"""Consumer read positions: committed offsets, resuming a reader, and lag.

A reader (consumer group) commits the next offset to read per topic partition.
The commit made last counts, even when it moves the position back (a reset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import offset_bucket, running_sum

POSITION_KEY = ["group_id", "topic", "partition"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """Current position per (group, topic, partition): latest commit time, then
    the greatest offset among commits made at that time."""
    last = F.max(F.struct("committed_at", "next_offset")).alias("_c")
    return (commits.groupBy(*POSITION_KEY).agg(last)
            .select(*POSITION_KEY, "_c.next_offset", "_c.committed_at"))


def unread_records(records: DataFrame, positions: DataFrame, group: str) -> DataFrame:
    """Records ``group`` has not read: at or after its position per partition, or
    everything in partitions of its topics where it has no commit.

    ``positions`` holds one row per committed partition, so it is bounded by the
    number of topic partitions, not by the data, and is broadcast.
    """
    mine = positions.where(F.col("group_id") == group).select("topic", "partition", "next_offset")
    topics = mine.select("topic").distinct()
    scoped = records.join(F.broadcast(topics), "topic", "left_semi")
    joined = scoped.join(F.broadcast(mine), ["topic", "partition"], "left")
    return (joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def lag(records: DataFrame, commits: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per group, topic it reads and partition of that topic: position, end and lag.

    ``lag`` counts distinct records at or above the position. It is computed
    without pairing records with readers: the positions are merged into the
    offset order of each partition as markers, and a running count of records
    below each marker gives ``records - lag``.
    """
    positions = committed_positions(commits)
    parts = records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_records"))
    marks = positions.select("topic", "partition", F.col("next_offset").alias("offset"),
                             "group_id", F.lit(0).alias("_kind"))
    recs = records.select("topic", "partition", "offset",
                          F.lit(None).cast("string").alias("group_id"), F.lit(1).alias("_kind"))
    merged = (marks.unionByName(recs)
              .withColumn("_bucket", offset_bucket("offset", bucket_size)))
    below = running_sum(merged, keys=["topic", "partition"], order=["offset", "_kind"],
                        buckets=["_bucket"], value=F.col("_kind").cast("long"), name="_below")
    marked = (below.where(F.col("_kind") == 0)
              .select("group_id", "topic", "partition", "_below"))
    readers = commits.select("group_id", "topic").distinct()
    rows = (readers.join(parts, "topic")
            .join(positions.select(*POSITION_KEY, "next_offset"), POSITION_KEY, "left")
            .join(marked, POSITION_KEY, "left"))
    return rows.select(
        *POSITION_KEY, "next_offset", "end_offset",
        (F.col("_records") - F.coalesce(F.col("_below"), F.lit(0))).alias("lag"))
