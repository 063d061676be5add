"""The document index with an account of every record that its stream handles.

Each batch writes its accepted documents to the index and the others to the rejects, and
both writes count what passes through them. The counts make one row of the totals
table per batch, so a batch that is repeated after a crash still counts once. When the
stream starts, stops or fails is reported as it happens.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from ..functions.documents import is_document
from ..plans import changes
from ..session import new_run_dir, read_if_written, table_path
from ..sources import index as idx
from ..sources.topics import RECORD_ID, read_log
from .runner import day_stream, run, stage_days

TOTALS_SCHEMA = "batch bigint, day date, rows_read bigint, copies bigint, indexed bigint, rejected bigint"
LOG = logging.getLogger(__name__)


def log_event(stream: str, event: str, error: str | None) -> None:
    """Log that a stream has started, stopped or failed."""
    if error is None:
        LOG.info("stream %s %s", stream, event)
    else:
        LOG.error("stream %s %s: %s", stream, event, error)


class LifeCycle(StreamingQueryListener):
    """Reports the start and the end of queries of one name, the end with its error if it has one."""

    def __init__(self, name: str, report: Callable[[str, str, str | None], None]):
        self.name, self.report = name, report
        self.running: set[str] = set()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.running.add(str(event.runId))
            self.report(self.name, "started", None)

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) in self.running:
            self.running.remove(str(event.runId))
            self.report(self.name, "failed" if event.exception else "stopped", event.exception)
            self.ended.set()


@contextmanager
def life_cycle(spark: SparkSession, name: str, report: Callable[[str, str, str | None], None]) -> Iterator[None]:
    """Report on the query called ``name`` that starts and ends meanwhile."""
    listener = LifeCycle(name, report)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.ended.wait(timeout=10)  # the last event comes a little later than the end
        spark.streams.removeListener(listener)


def index_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write one batch of change records, with their ``day``, to the index and the rejects, and its totals."""
    spark = batch.sparkSession
    records = (batch.groupBy(*RECORD_ID).agg(F.any_value("value").alias("value"), F.count(F.lit(1)).alias("rows"),
                                             F.max("day").alias("day"))
               .withColumn("accepted", is_document(F.col("value"))).persist())
    counts = {}
    for accepted in (True, False):
        seen = Observation()
        part = records.where(F.col("accepted") == accepted).observe(
            seen, F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"), F.max("day").alias("day"))
        if accepted:
            idx.upsert_documents(changes.as_documents(part), f"{out}/index", batch_id)
        else:
            (changes.as_rejects(part).withColumn("_batch", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(f"{out}/rejects"))
        counts[accepted] = seen.get
    records.unpersist()
    indexed, rejected = (counts[accepted]["records"] for accepted in (True, False))
    rows = sum(count["rows"] or 0 for count in counts.values())
    if rows:
        day = max(count["day"] for count in counts.values() if count["day"])
        (spark.createDataFrame([(batch_id, day, rows, rows - indexed - rejected, indexed, rejected)], TOTALS_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{out}/totals"))


def start_counted_index(log: DataFrame, out: str, report: Callable[[str, str, str | None], None] = log_event) -> None:
    """Index a stream of change records with a ``day`` under ``out``; ``report`` is told of its life cycle."""
    name = f"index {out}"
    idx.ensure_index(log.sparkSession, f"{out}/index")
    with life_cycle(log.sparkSession, name, report):
        run(log, f"{out}/checkpoint", "append", lambda batch, batch_id: index_batch(batch, batch_id, out), name=name)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """One row per batch: its latest day, rows read, copies of records among them, records indexed and rejected."""
    return read_if_written(spark, f"{out}/totals", TOTALS_SCHEMA).dropDuplicates(["batch"]).drop("batch")


def index_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What the indexing stream read, indexed and rejected in each daily batch of the change log."""
    out = new_run_dir(spark, "index-totals")
    for day in stage_days(read_log(spark, table_path(folder, "change_log")), f"{out}/days"):
        start_counted_index(day_stream(spark, f"{out}/days", [day]), out)
    return read_totals(spark, out)
