"""Session helpers: where jobs keep their work files and how tables are found."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sinks and lineage cuts go under it, never under a
    machine-local temporary folder. The setting is read from the session; a
    job fails clearly when the cluster names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, so work before it is not repeated and a lost executor
    costs only its own tasks. The files stay until the folder is cleared.
    """
    path = new_run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None,
                        partition_bytes: str = "256m") -> None:
    """Runtime settings for large inputs on a cluster.

    Adaptive execution re-plans joins from runtime sizes, splits skewed join
    partitions and coalesces small shuffle partitions; file splits and advisory
    shuffle sizes are set so a task handles a few hundred megabytes; streaming
    state lives in RocksDB so large keyed state spills to local disk and is
    snapshotted to the checkpoint. Set ``shuffle_partitions`` before a streaming
    job first runs: its checkpoint fixes the number.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        spark.conf.set(key, value)
