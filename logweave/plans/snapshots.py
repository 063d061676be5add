"""Change capture from nightly table snapshots: what was inserted, updated or deleted since the last one.

Snapshots are stored sorted by a hash of their keys, with digests of hash ranges on two
levels. Two snapshots are compared from the top: wide ranges whose digests agree are
done, their narrow ranges needn't be looked at, and rows are read only from narrow
ranges that differ. A quiet table therefore costs little more than its digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.tables import latest_by_key
from ..session import new_run_dir, read_if_written, table_path
from ..sources.topics import ENVELOPE, publish_batch, read_log

WIDE_BITS, NARROW_BITS = 10, 20
TOPIC = "table-changes"
SNAPSHOT_SCHEMA = "key string, value string, wide int, narrow int, day string"
DIGEST_SCHEMA = "wide int, narrow int, rows bigint, first bigint, second bigint, day string"
CHANGE_COLUMNS = ["day", "key", "change", "old_value", "new_value"]


def _range(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("key"), 64 - bits).cast("int")


def _digest(rows: DataFrame, *ranges: str) -> DataFrame:
    return rows.groupBy(*ranges).agg(F.sum("rows").alias("rows"), F.bit_xor("first").alias("first"),
                                     F.bit_xor("second").alias("second"))


def write_snapshots(rows: DataFrame, path: str) -> None:
    """Store snapshots, given as rows of day, key and value with each key once a day, and their digests."""
    (rows.select("key", "value", _range(WIDE_BITS).alias("wide"), _range(NARROW_BITS).alias("narrow"), "day")
     .repartitionByRange("day", "narrow").sortWithinPartitions("day", "narrow")
     .write.mode("append").partitionBy("day").parquet(f"{path}/rows"))
    stored = read_if_written(rows.sparkSession, f"{path}/rows", SNAPSHOT_SCHEMA)
    # Two hashes, since rows that differ must never agree by chance.
    digests = _digest(stored.select("day", "wide", "narrow", F.lit(1).alias("rows"), F.xxhash64("key", "value").alias("first"),
                                    F.xxhash64(F.lit(1), "value", "key").alias("second")), "day", "wide", "narrow")
    (digests.repartitionByRange("day", "narrow").sortWithinPartitions("day", "narrow")
     .write.mode("append").partitionBy("day").parquet(f"{path}/digests"))


def _sides(stored: DataFrame, nights: Sequence[tuple[str | None, str]]) -> DataFrame:
    """Rows of snapshots once for each night that they take part in: ``night``, its new day, and ``is_new``."""
    sides = [(day, new, day == new) for old, new in nights for day in (old, new) if day is not None]
    parts = [F.when(F.col("day") == day, F.struct(F.lit(new).alias("night"), F.lit(is_new).alias("is_new")))
             for day, new, is_new in sides]
    return (stored.where(F.col("day").isin(sorted({day for day, _, _ in sides})))
            .select("*", F.explode(F.array_compact(F.array(*parts))).alias("side")).select("*", "side.*"))


def _differing(digests: DataFrame, level: str) -> DataFrame:
    """Ranges per night whose digests differ, or that one side lacks."""
    sums = _digest(digests, "night", "is_new", level)
    return (sums.groupBy("night", level, "rows", "first", "second").count().where("count = 1")
            .select("night", level).distinct())


def changes_between(spark: SparkSession, path: str, nights: Sequence[tuple[str | None, str]]) -> DataFrame:
    """Keys that differ between stored snapshots: day, key, change, old_value, new_value.

    ``nights`` are pairs of an old and a new day; without an old day the table was empty
    before.
    """
    rows, digests = (_sides(read_if_written(spark, f"{path}/{name}", schema), nights)
                     for name, schema in (("rows", SNAPSHOT_SCHEMA), ("digests", DIGEST_SCHEMA)))
    wide = [r.wide for r in _differing(digests, "wide").select("wide").distinct().collect()]
    if len(wide) < 1 << WIDE_BITS:  # at most that many
        rows, digests = (side.where(F.col("wide").isin(wide)) for side in (rows, digests))
    rows = rows.join(_differing(digests, "narrow"), ["night", "narrow"], "left_semi")
    values = rows.groupBy("night", "key").agg(F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
                                              F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
    change = (F.when(F.col("old_value").isNull(), "insert").when(F.col("new_value").isNull(), "delete")
              .when(F.col("old_value") != F.col("new_value"), "update"))
    return (values.select(F.col("night").cast("date").alias("day"), "key", change.alias("change"), "old_value", "new_value")
            .where(F.col("change").isNotNull()))


def publish_changes(changes: DataFrame, path: str, batch: int, partitions: int = 16) -> None:
    """Append changes to the topic of the table, keyed by key; a delete has a null value. A repeated batch adds nothing."""
    records = changes.select("key", F.col("new_value").alias("value"), F.col("day").cast("timestamp").alias("timestamp"),
                             "day", "change", "old_value")
    publish_batch(records, path, f"{path}-ends", batch, TOPIC, partitions, order=["timestamp"])


def daily_snapshots(log: DataFrame) -> DataFrame:
    """The keyed topic as a table at the end of each UTC day that has records: day, key, value."""
    day = F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy-MM-dd")
    log = log.withColumn("day", day)
    days = F.array(*(F.lit(r.day) for r in log.select("day").distinct().orderBy("day").collect())).cast("array<string>")
    last = latest_by_key(log.where(F.col("key").isNotNull()).withColumn("key_day", F.struct("key", "day")), "key_day",
                         ["timestamp", "partition", "offset"], ["value"])
    # A value stays until the next day on which its key has records.
    until = F.lead("key_day.day").over(Window.partitionBy("key_day.key").orderBy("key_day.day"))
    return (last.withColumn("until", until).where(F.col("value").isNotNull())
            .select(F.explode(F.filter(days, lambda d: (d >= F.col("key_day.day")) & (F.col("until").isNull() | (d < F.col("until")))))
                    .alias("day"), "key_day.key", "value"))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the account table from each nightly snapshot to the next, as published to its topic."""
    out = new_run_dir(spark, "snapshots")
    write_snapshots(daily_snapshots(read_log(spark, table_path(folder, "record_log"))), out)
    days = sorted(r.day for r in read_if_written(spark, f"{out}/digests", DIGEST_SCHEMA).select("day").distinct().collect())
    if days:
        publish_changes(changes_between(spark, out, list(zip([None, *days], days))), f"{out}/topic", batch=0)
    topic = read_if_written(spark, f"{out}/topic", f"{ENVELOPE}, day date, change string, old_value string, batch bigint")
    return topic.withColumnRenamed("value", "new_value").select(*CHANGE_COLUMNS)
