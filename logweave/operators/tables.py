"""Stream-table operators: latest value per key, compaction, change feeds, counts.

A topic read as a *table* keeps each key's last record; a null value deletes
the key. These operators compute that table and what is derived from it, in
batch, with map-side combining so that a hot key is reduced before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import hour_bucket, previous_row


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  drop_deleted: str | None = None) -> DataFrame:
    """Each key's last row along ``order``; rows with a null key are ignored.

    ``max(struct(order..., columns...))`` is a partial aggregate, so a hot key is
    reduced inside each map task before the shuffle. When ``drop_deleted``
    names a column, keys whose last row has it null are removed (deletes).
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns if c not in order])
    out = (df.where(F.col(key).isNotNull())
           .groupBy(key).agg(F.max(packed).alias("_last")))
    picked = [F.col(f"_last._o{order.index(c)}").alias(c) if c in order
              else F.col(f"_last.{c}").alias(c) for c in columns]
    out = out.select(key, *picked)
    if drop_deleted:
        out = out.where(F.col(drop_deleted).isNotNull())
    return out


def compact(log: DataFrame, drop_deletes: bool = False) -> DataFrame:
    """Log compaction: each (topic, partition, key) keeps its record with the greatest offset.

    Records with a null key are dropped; delete markers (null values) stay
    unless ``drop_deletes``. Offsets stay as they were, so gaps appear.
    """
    keys = ["topic", "partition", "key"]
    packed = F.struct("offset", "value", "timestamp")
    out = (log.where(F.col("key").isNotNull())
           .groupBy(*keys).agg(F.max(packed).alias("_last"))
           .select("_last.value", *keys, "_last.offset", "_last.timestamp")
           .select("key", "value", "topic", "partition", "offset", "timestamp"))
    if drop_deletes:
        out = out.where(F.col("value").isNotNull())
    return out


def table_changes(records: DataFrame) -> DataFrame:
    """Change feed of a keyed table: each record with its key's previous value.

    Order is (timestamp, partition, offset); the scan is bucketed by hour so a
    hot key is spread over many tasks.
    """
    df = (records.where(F.col("key").isNotNull())
          .withColumn("_hour", hour_bucket("timestamp")))
    df = previous_row(df, keys=["key"], order=["timestamp", "partition", "offset"],
                      buckets=["_hour"], columns=["value"], prefix="_prev_")
    return df.select("key", "partition", "offset",
                     F.col("_prev_value").alias("old_value"),
                     F.col("value").alias("new_value"))


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per key over all time (partial + final hash aggregate)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count()


def count_current(current: DataFrame, group: str, seen_groups: DataFrame) -> DataFrame:
    """Keys per group in a current-value table, keeping groups that fell to zero.

    ``seen_groups`` lists every group that ever held a key; a group whose keys
    all moved away shows count 0.
    """
    counts = current.groupBy(group).count()
    return (seen_groups.select(group).distinct()
            .join(counts, group, "left")
            .select(group, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def encode_long(value: Column) -> Column:
    """A bigint as exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def decode_long(value: Column) -> Column:
    """Inverse of ``encode_long``."""
    return F.conv(F.hex(value), 16, -10).cast("long")
