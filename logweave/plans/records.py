"""The keyed account-profile topic read as a table: latest values, compaction,
change feed, per-key counts and a console listing.

Log order is timestamp, then partition, then offset. Keys compare exactly; a
null key is never part of the table and a null value deletes its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import compact, count_by_key, latest_by_key, table_changes
from ..session import table_path
from ..sources.topics import distinct_records, format_records as listing, read_log

LOG_ORDER = ["timestamp", "partition", "offset"]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, table_path(folder, "record_log"))


def latest_values(log: DataFrame) -> DataFrame:
    """Each key's last record in log order; keys whose last record is a delete are gone."""
    return latest_by_key(log, "key", LOG_ORDER, ["value", *LOG_ORDER], drop_deleted="value")


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed topic as a table: each key's latest value; deleted keys gone."""
    return latest_values(_log(spark, folder)).select("key", "value", *LOG_ORDER)


def record_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records per key of the keyed topic over all time."""
    log = (_log(spark, folder).where(F.col("key").isNotNull() & F.col("value").isNotNull())
           .select("topic", "partition", "offset", "key"))
    return count_by_key(distinct_records(log), "key")


def compact_log(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed topic compacted: each key's last record per partition, delete markers kept."""
    return compact(_log(spark, folder))


def compact_log_purged(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed topic compacted, with delete markers removed as well."""
    return compact(_log(spark, folder), drop_deletes=True)


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Write a compacted log to a new location, one folder per topic, in offset order."""
    (compacted.repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode("error").partitionBy("topic").parquet(path))


def record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of the keyed table: each record with its key's previous value."""
    return table_changes(distinct_records(_log(spark, folder)))


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """The console listing line of every record of the keyed topic."""
    return listing(distinct_records(_log(spark, folder)))
