"""Topic logs: the record envelope, reading archived or live topics, writing records.

Every topic is a DataFrame with the column names of Spark's Kafka source, so an
archived Parquet dump and a live broker look alike to the jobs downstream:

    key string, value string, topic string, partition int, offset bigint, timestamp timestamp

A record is identified by (topic, partition, offset). Archives may hold exact
copies of a record (a replayed dump); ``distinct_records`` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import running_count
from ..session import read_if_written, stored, table_path

ENVELOPE = ("key string, value string, topic string, partition int, "
            "offset bigint, timestamp timestamp")
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_ID = ["topic", "partition", "offset"]

# Archived topic logs, by table name, and the topic each one holds.
TOPIC_TABLES = {
    "vote_log": "colour-votes",
    "line_log": "text-lines",
    "change_log": "change-feed",
    "record_log": "account-profiles",
}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived topic log, enforcing the envelope schema on read."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read an archive folder as a stream of records, from its earliest file."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str],
               streaming: bool = True, **options: str) -> DataFrame:
    """Subscribe to broker topics from the earliest record, as envelope rows.

    Needs Spark's Kafka connector on the classpath. Keys and values are decoded
    from bytes to UTF-8 text.
    """
    reader = spark.readStream if streaming else spark.read
    try:
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .options(**options)
              .load())
    except Exception as e:
        _explain_missing_connector(e)
        raise
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


class ConnectorMissing(RuntimeError):
    """Spark's Kafka connector is not on the classpath."""


def _explain_missing_connector(error: Exception) -> None:
    text = str(error)
    if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source: kafka" in text:
        raise ConnectorMissing(
            "Spark's Kafka connector (spark-sql-kafka-0-10) is not on the classpath; add it with "
            "--packages or spark.jars, or read archived topics with read_log") from error


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset); archived copies are exact."""
    return log.dropDuplicates(RECORD_ID)


def read_topics(spark: SparkSession, folder: str,
                tables: Iterable[str] = tuple(TOPIC_TABLES)) -> DataFrame:
    """All archived topic logs of a folder as one record set, each record once."""
    logs = [read_log(spark, table_path(folder, t)) for t in tables]
    union = logs[0]
    for log in logs[1:]:
        union = union.unionByName(log)
    return distinct_records(union)


def format_records(log: DataFrame) -> DataFrame:
    """The listing line a console consumer prints for every record.

    Nulls print as ``null`` and empty text as nothing.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    line = F.concat(F.lit("Key: "), text("key"), F.lit(", Value: "), text("value"),
                    F.lit(", Partitions: "), text("partition"),
                    F.lit(", offset: "), text("offset"))
    return log.select("partition", "offset", line.alias("line"))


def start_listing(log: DataFrame, checkpoint: str):
    """Print the listing line of every record of a stream to the console, as it arrives."""
    return (format_records(log).writeStream.format("console")
            .option("truncate", "false").option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a keyed record: a hash of the key alone, in [0, partitions)."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def assign_positions(records: DataFrame, partitions: int, order: Sequence[str],
                     base_offsets: DataFrame | None = None, spread: int = 1024,
                     partition_by: Column | None = None) -> DataFrame:
    """Give records their topic coordinates without a broker.

    ``partition`` depends on ``partition_by`` alone (the key by default, so equal
    keys share one partition); ``offset`` numbers each partition's records from
    its base (0, or ``next_offset`` from ``base_offsets(partition, next_offset)``)
    without gaps. Within one partition key, offsets follow ``order``. The
    numbering is deterministic, so a retried write reuses the same offsets.

    To keep a partition's numbering parallel, records are sorted by a hash
    bucket of the partition key, then the day of the first order column, then
    the key: within one key that is still the ``order`` sequence, and a hot key
    is split across days.
    """
    first = order[0]
    pkey = F.col("key") if partition_by is None else partition_by
    df = (records
          .withColumn("_pkey", pkey.cast("string"))
          .withColumn("partition", key_partition(F.col("_pkey"), partitions))
          .withColumn("_spread", F.pmod(F.xxhash64(F.col("_pkey"), F.lit(7)), F.lit(spread)))
          .withColumn("_day", F.date_trunc("day", F.col(first))))
    df = running_count(df, keys=["partition"],
                       order=["_spread", "_day", "_pkey", *order],
                       buckets=["_spread", "_day"], name="_n")
    df = df.withColumn("offset", F.col("_n") - 1)
    if base_offsets is not None:
        # one row per topic partition: bounded by the partition count, not the data
        df = (df.join(F.broadcast(base_offsets.select("partition", "next_offset")),
                      "partition", "left")
              .withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0)))
              .drop("next_offset"))
    return df.drop("_pkey", "_spread", "_day", "_n")


def end_offsets(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Next free offset per partition of a file topic (no rows if it holds nothing yet).

    The result has one row per topic partition, so it is small whatever the
    topic's size; it is fixed at call time so that later appends do not move it.
    """
    try:
        existing = spark.read.schema(ENVELOPE).parquet(path)
        rows = (existing.where(F.col("topic") == topic).groupBy("partition")
                .agg((F.max("offset") + 1).alias("next_offset")).collect())
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        rows = []
    return spark.createDataFrame([(r.partition, r.next_offset) for r in rows],
                                 "partition int, next_offset bigint")


def publish(df: DataFrame, path: str, topic: str, partitions: int, key: Column | None,
            order: Sequence[str], columns: Sequence[str] | None = None,
            partition_by: Column | None = None) -> DataFrame:
    """Append rows to a file topic as JSON records and return their coordinates.

    ``key`` decides the partition unless ``partition_by`` is given; unkeyed
    records (``key`` None) are spread over the partitions by their payload. Offsets continue after those already in the
    topic; one writer per topic is assumed. The returned rows (key, value,
    topic, partition, offset, timestamp) are the written records, read back, as
    write receipts.
    """
    cols = list(columns or df.columns)
    spark = df.sparkSession
    base = end_offsets(spark, path, topic)
    records = to_records(df, key if key is not None else F.lit(None), cols)
    if partition_by is None:
        # unkeyed records spread by their payload, which stays the same on a retry
        partition_by = key if key is not None else F.col("value")
    placed = assign_positions(records.withColumn("topic", F.lit(topic)), partitions, order,
                              base_offsets=base, partition_by=partition_by)
    write_topic(placed.withColumn("timestamp", F.current_timestamp()), path)
    written = spark.read.schema(ENVELOPE).parquet(path).where(F.col("topic") == topic)
    return (written.join(F.broadcast(base), "partition", "left")
            .where(F.col("offset") >= F.coalesce("next_offset", F.lit(0)))
            .select(*ENVELOPE_COLUMNS))


def publish_batch(records: DataFrame, path: str, ends: str, batch: int, topic: str, partitions: int,
                  order: Sequence[str], partition_by: Column | None = None) -> None:
    """Append one batch of a stream to a file topic, so that a repeated batch changes nothing.

    ``records`` have a key, a value and a timestamp; other columns are kept beside them.
    A record's position depends on its batch and on where earlier batches ended, which
    the table ``ends`` keeps. So a batch that is repeated after a crash gives every record
    the position it had, and only records that are missing are written.
    """
    spark = records.sparkSession
    base = (read_if_written(spark, ends, "partition int, next_offset bigint, batch bigint")
            .where(F.col("batch") < batch).groupBy("partition").agg(F.max("next_offset").alias("next_offset")))
    placed = assign_positions(records.withColumn("topic", F.lit(topic)), partitions, order, base,
                              partition_by=partition_by)
    beside = [c for c in records.columns if c not in ENVELOPE_COLUMNS]
    placed = placed.select(*ENVELOPE_COLUMNS, *beside, F.lit(batch).cast("long").alias("batch"))
    written = read_if_written(spark, path, placed.schema).where(F.col("batch") == batch)
    (placed.join(written.select("partition", "offset"), ["partition", "offset"], "left_anti")
     .select(*placed.columns).write.mode("append").partitionBy("batch").parquet(path))
    (read_if_written(spark, path, placed.schema).where(F.col("batch") == batch)
     .groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"), F.max("batch").alias("batch"))
     .write.mode("append").parquet(ends))


def publish_rows(rows: DataFrame, path: str, batch: int, topic: str, key: str, columns: Sequence[str],
                 partitions: int = 16) -> None:
    """Append a batch of a stream's results to a file topic as JSON records keyed by a column.

    A repeated batch changes nothing (see ``publish_batch``), since records of one key are
    ordered by their value.
    """
    records = to_records(rows, F.col(key), columns).select("key", "value", F.current_timestamp().alias("timestamp")).persist()
    publish_batch(records, path, f"{path}-ends", batch, topic, partitions, order=["timestamp", "value"])
    records.unpersist()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The records that batches of a stream published to a file topic; none before the first."""
    return read_if_written(spark, path, f"{ENVELOPE}, batch bigint")


def to_records(df: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Serialise rows as keyed JSON records; times as ISO-8601 UTC with microseconds."""
    value = F.to_json(F.struct(*columns),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                       "timeZone": "UTC", "ignoreNullFields": "false"})
    return df.withColumn("key", key.cast("string")).withColumn("value", value)


def parse_records(records: DataFrame, schema: str) -> DataFrame:
    """Typed rows from JSON record values (``to_records`` in reverse).

    Times are read as ISO-8601 with an offset; fields missing from a value
    are null. The record coordinates are kept beside the fields.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    parsed = records.select(*[c for c in ENVELOPE_COLUMNS if c in records.columns and c != "value"],
                            F.from_json("value", schema, options).alias("_v"))
    return parsed.select("*", "_v.*").drop("_v")


def append_new(rows: DataFrame, path: str, keys: Sequence[str], day_column: str) -> None:
    """Append rows to a folder partitioned by day, without those whose keys are stored already.

    A row's day must follow from its keys: only the days of the new rows are read.
    """
    rows = stored(rows, "new-rows")
    days = [r[0] for r in rows.select(day_column).distinct().collect()]  # one value per day
    there = read_if_written(rows.sparkSession, path, rows.schema).where(F.col(day_column).isin(days))
    (rows.join(there.select(*keys), list(keys), "left_anti").select(*rows.columns)
     .repartitionByRange(day_column, *keys)
     .write.mode("append").partitionBy(day_column).parquet(path))


def archive_records(rows: DataFrame, path: str, time_column: str, keys: Sequence[str],
                    day_column: str = "day") -> None:
    """Append typed rows to a folder partitioned by the UTC day of ``time_column``.

    ``keys`` identify a row. Rows that the folder holds are left out, so a replay adds
    nothing and slices of one day add up.
    """
    days = F.floor(F.unix_micros(F.col(time_column)) / F.lit(86400 * 1000000)).cast("int")
    append_new(rows.withColumn(day_column, F.date_add(F.lit("1970-01-01").cast("date"), days)),
               path, keys, day_column)


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append envelope records to a file topic (a Parquet folder)."""
    (records.select(*ENVELOPE_COLUMNS)
     .repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .write.mode(mode).partitionBy("topic").parquet(path))


def write_kafka(records: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish key/value records to a broker topic with durable producer settings."""
    writer = (records.select(F.col("key").cast("string"), F.col("value").cast("string"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic)
              .option("kafka.acks", "all")
              .option("kafka.enable.idempotence", "true")
              .option("kafka.compression.type", "snappy")
              .option("kafka.linger.ms", "20")
              .option("kafka.batch.size", str(32 * 1024))
              .options(**options))
    try:
        writer.save()
    except Exception as e:
        _explain_missing_connector(e)
        raise
