"""Running streaming jobs and keeping their outputs.

Sources: a table folder is read as a file stream, so new files dropped into it
arrive as new records; the read position lives in the query's checkpoint, and a
restarted query resumes from it.

Sinks: keyed results (running counts, latest values) are written as a
changelog. Each micro-batch appends its updated rows tagged with the batch id;
a reader keeps each key's row from the newest batch. A batch replayed after a
crash rewrites the same rows under the same id, so the read view does not
change. Append-only results use Spark's file sink, which commits each batch
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.topics import ENVELOPE

BATCH = "_batch"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream the table ``name`` of a folder, whether it is one file or a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[t]")


def topic_stream(spark: SparkSession, path: str, beside: str = "") -> DataFrame:
    """Stream a file topic that batches are published to; ``beside`` names columns kept beside the envelope.

    The topic may still be empty, without a folder.
    """
    columns = ", ".join(filter(None, [ENVELOPE, beside, "batch bigint"]))
    return spark.readStream.schema(columns).option("basePath", path).parquet(f"{path}/batch=*")


def stage_days(table: DataFrame, path: str, time_column: str = "timestamp") -> list[str]:
    """Write a table to one folder per UTC day of ``time_column``; returns the days in order.

    A stream can then take an archive as it came, day by day (``day_stream``).
    """
    day = F.date_format(F.to_utc_timestamp(time_column, F.current_timezone()), "yyyy-MM-dd")
    (table.withColumn("day", day).repartitionByRange("day", time_column)
     .write.partitionBy("day").parquet(path))
    days = table.sparkSession.read.parquet(path).select(F.col("day").cast("string")).distinct()
    return sorted(r.day for r in days.collect())  # one row per day


def day_stream(spark: SparkSession, path: str, days: Sequence[str]) -> DataFrame:
    """Stream the given days of a staged table, with their ``day``.

    The checkpoint knows the files it has read, so a query may be started again with
    further days and goes on from its state.
    """
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("basePath", path).parquet(f"{path}/day={{{','.join(days)}}}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's updated rows, tagged with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch of a changelog."""
    log = spark.read.parquet(path)
    last = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in columns])).alias("_r")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


def run(stream: DataFrame, checkpoint: str, mode: str = "update",
        batch_fn: Callable[[DataFrame, int], None] | None = None,
        file_sink: str | None = None, partition_by: Sequence[str] = (),
        until_caught_up: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; by default process what is there and stop."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name is not None:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif file_sink is not None:
        writer = writer.format("parquet").option("path", file_sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    else:
        raise ValueError("give batch_fn or file_sink")
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
