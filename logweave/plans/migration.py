"""Moving the keyed topic to a new broker, compacted, with the read position of every consumer group.

The new topic numbers its records from 0 without the gaps that compaction leaves, so a
position on the old topic means nothing there. A group's new position is the number of
kept records below its old one: it reads on at the first kept record that it hadn't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import offset_bucket, running_sum
from ..operators.tables import compact
from ..session import new_run_dir, read_table, stored, table_path
from ..sources import positions as pos
from ..sources.topics import read_log, write_topic

COMMITS = ("group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, "
           "old_offset bigint, remaining bigint")


def renumbered(kept: DataFrame, positions: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Records and read positions of a topic with their offsets on a topic without gaps, ``new_offset``.

    Positions are merged into the offset order of the records, where one running count
    numbers both; they are the rows with ``is_record`` 0. The order is scanned in blocks
    of ``bucket_size`` offsets, as one partition may hold much of the topic.
    """
    records = kept.withColumn("is_record", F.lit(1).cast("long"))
    marks = positions.select(*pos.POSITION_KEY, F.col("next_offset").alias("offset"), F.lit(0).cast("long").alias("is_record"))
    merged = stored(records.unionByName(marks, allowMissingColumns=True)
                    .withColumn("block", offset_bucket("offset", bucket_size)), "migration")
    counted = running_sum(merged, keys=["topic", "partition"], order=["offset", "is_record"], buckets=["block"],
                          value=F.col("is_record"), name="count")
    return counted.withColumn("new_offset", F.col("count") - F.col("is_record")).drop("count", "block")


def migrate(log: DataFrame, commits: DataFrame, path: str) -> None:
    """Write the compacted log to ``path``/topic and the groups' positions there to ``path``/commits.

    Delete markers are kept. The positions have the columns of committed positions, so
    readers of the new topic start from them; ``old_offset`` and ``remaining``, the kept
    records still to be read, stand beside them. Positions on partitions that the log lacks are
    left out. Both folders must be new: the commits are written last, so a move without
    them was cut short and is repeated under another path.
    """
    partitions = log.select("topic", "partition").distinct()
    positions = pos.committed_positions(commits).join(partitions, ["topic", "partition"], "left_semi")
    moved = stored(renumbered(compact(log), positions), "migration")
    records = moved.where("is_record = 1")
    write_topic(records.withColumn("offset", F.col("new_offset")), f"{path}/topic", mode="error")
    sizes = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("size"))
    (moved.where("is_record = 0").join(sizes, ["topic", "partition"], "left")
     .select(*pos.POSITION_KEY, F.col("new_offset").alias("next_offset"), F.current_timestamp().alias("committed_at"),
             F.col("offset").alias("old_offset"), (F.coalesce("size", F.lit(0)) - F.col("new_offset")).alias("remaining"))
     .write.mode("error").parquet(f"{path}/commits"))


def migrate_compacted_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Move the account topic; returns each group's old and new position and the records it has yet to read."""
    path = new_run_dir(spark, "moved-topic")
    migrate(read_log(spark, table_path(folder, "record_log")), read_table(spark, folder, "offset_commits"), path)
    return (spark.read.schema(COMMITS).parquet(f"{path}/commits")
            .select(*pos.POSITION_KEY, "old_offset", F.col("next_offset").alias("new_offset"), "remaining"))
