"""The change feed: captured event streams to topic records, records to an
indexed document store, and typed archives and hourly metrics of the events.

A change record is indexed when its value is one JSON object with no key given
twice at any depth. Its document id is its log position
``topic-partition-offset``, so indexing the same log twice, or replaying a batch
after a crash, writes the same documents again rather than new ones; equal
payloads at different offsets stay different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import (is_document, is_whole, json_kind, member, reject_reason,
                                   string_list, typed_member, whole_member)
from ..functions.mapping import field_mapping
from ..session import new_run_dir, read_table, stored, table_path
from ..sources import index as idx, topics
from ..sources.feeds import dispatched_events
from ..sources.topics import (ENVELOPE, ENVELOPE_COLUMNS, append_new, assign_positions, distinct_records,
                              end_offsets, read_log, write_topic)

BULK_INDEX = "change-index"

ARCHIVE_COLUMNS = ["partition", "offset", "event_id", "kind", "site", "page", "ns", "actor",
                   "automated", "at", "size_old", "size_new", "summary", "tags", "day"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(read_log(spark, table_path(folder, "change_log")))


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads of server-sent event captures, one row per dispatched frame."""
    return dispatched_events(read_table(spark, folder, "feed_capture"))


def as_documents(records: DataFrame) -> DataFrame:
    """Records as documents (id, source), keeping their coordinates."""
    return records.select(idx.document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"),
                          F.col("value").alias("source"), "topic", "partition", "offset")


def accepted_documents(records: DataFrame) -> DataFrame:
    """Accepted records as documents (id, source), keeping their coordinates."""
    return as_documents(records.where(is_document(F.col("value"))))


def as_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be documents with the first failing rule as reason."""
    return records.select("topic", "partition", "offset", "value", reject_reason(F.col("value")).alias("reason"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Those of the records that cannot be documents, with the first failing rule as reason."""
    return as_rejects(records.where(~is_document(F.col("value"))))


def feed_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every change record that is one JSON object, as a document whose id is its log position."""
    return accepted_documents(_records(spark, folder)).select("id", "source")


def document_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Change records that cannot be indexed, with the first failing rule as reason."""
    log = read_log(spark, table_path(folder, "change_log"))
    return rejected_records(distinct_records(log.where(~is_document(F.col("value"))))).select("partition", "offset", "value", "reason")


def field_types(docs: DataFrame) -> DataFrame:
    """Top-level field and JSON type counts over documents."""
    members = F.call_function("try_variant_get", F.call_function("parse_json", F.col("source")),
                              F.lit("$"), F.lit("map<string,variant>"))
    # A variant keeps 1.0 as 1, so the text of a number tells whether it is an integer.
    texts = F.from_json("source", "map<string,string>")
    fields = docs.select(F.explode(members), texts.alias("texts"))
    kind = json_kind(F.col("value"))
    kind = F.when(kind.isin("integer", "number"), F.when(is_whole(F.col("texts")[F.col("key")]), "integer")
                  .otherwise("number")).otherwise(kind)
    return (fields.select(F.col("key").alias("field"), kind.alias("type"))
            .groupBy("field", "type").agg(F.count(F.lit(1)).alias("documents")))


def document_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents carry each top-level field with each JSON type."""
    return field_types(accepted_documents(_records(spark, folder)))


def document_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged nested schema of all documents, as inferred without a mapping."""
    docs = accepted_documents(_records(spark, folder))
    return docs.agg(F.call_function("schema_of_variant_agg",
                                    F.call_function("parse_json", F.col("source")))
                    .alias("schema"))


def bulk_actions(spark: SparkSession, folder: str, index: str = BULK_INDEX) -> DataFrame:
    """Bulk index request lines (action and one-line source) for every accepted document."""
    return idx.bulk_lines(accepted_documents(_records(spark, folder)), index)


def index_upsert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Index the even offsets, then upsert the whole log as a replay would; read back."""
    records = _records(spark, folder)
    location = new_run_dir(spark, "change-index")
    idx.ensure_index(spark, location)
    first = accepted_documents(records.where(F.col("offset") % 2 == 0))
    idx.upsert_documents(first, location, batch=0)
    idx.upsert_documents(accepted_documents(records), location, batch=1)
    return idx.read_index(spark, location)


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def typed_events(docs: DataFrame) -> DataFrame:
    """Change events as typed rows; missing or mistyped fields are null."""
    doc = F.call_function("parse_json", F.col("source"))
    at_micros = F.when(json_kind(member(doc, "$.at")).isin("integer", "number"),
                       F.call_function("try_variant_get", doc, F.lit("$.at"),
                                       F.lit("decimal(38,6)")))
    at = F.timestamp_micros(F.try_multiply(at_micros, F.lit(1000000)).try_cast("long"))
    return docs.select(
        "partition", "offset",
        typed_member(doc, "$.event_id", "string", "string").alias("event_id"),
        typed_member(doc, "$.kind", "string", "string").alias("kind"),
        typed_member(doc, "$.site", "string", "string").alias("site"),
        typed_member(doc, "$.page", "string", "string").alias("page"),
        whole_member(doc, F.col("source"), "$.ns").alias("ns"),
        typed_member(doc, "$.actor", "string", "string").alias("actor"),
        typed_member(doc, "$.automated", "boolean", "boolean").alias("automated"),
        at.alias("at"),
        whole_member(doc, F.col("source"), "$.size.old").alias("size_old"),
        whole_member(doc, F.col("source"), "$.size.new").alias("size_new"),
        typed_member(doc, "$.summary", "string", "string").alias("summary"),
        string_list(doc, "$.tags").alias("tags"),
    ).withColumn("day", utc_date(F.col("at")))


def archive_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted change events as typed rows (missing or mistyped fields null), with their UTC day."""
    return typed_events(accepted_documents(_records(spark, folder))).select(*ARCHIVE_COLUMNS)


def write_archive(rows: DataFrame, path: str) -> None:
    """Append archive rows to day folders, except those of records that the archive holds.

    So slices of one day add up, and a rerun or replay adds nothing.
    """
    append_new(rows, path, ["partition", "offset"], "day")


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Events and net bytes per UTC hour and kind."""
    net = F.when(F.col("size_new").isNotNull() & F.col("size_old").isNotNull(),
                 F.col("size_new") - F.col("size_old"))
    return (events.where(F.col("at").isNotNull())
            .groupBy(F.window("at", "1 hour").alias("w"), "kind")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum(net), F.lit(0)).cast("long").alias("net_bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "kind", "events", "net_bytes"))


def hourly_change_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Change events and net bytes per UTC hour and kind."""
    log = read_log(spark, table_path(folder, "change_log"))
    events = (typed_events(accepted_documents(log))
              .select("partition", "offset", "at", "kind", "size_old", "size_new"))
    return hourly_metrics(events.dropDuplicates(["partition", "offset"]))


def size_summaries(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """A summary of change sizes per UTC hour: window_start, changes, sketch.

    Sketches (KLL) merge into those of longer periods. Ranks read from one are off by
    about 2 / ``accuracy`` at most; a sketch of up to ``accuracy`` sizes is exact.
    """
    size = F.abs(F.try_subtract("size_new", "size_old"))
    return (events.where(F.col("at").isNotNull()).select("at", size.alias("size")).where(F.col("size").isNotNull())
            .groupBy(F.window("at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("changes"), F.kll_sketch_agg_bigint("size", F.lit(accuracy)).alias("sketch"))
            .select(F.col("w.start").alias("window_start"), "changes", "sketch"))


def merged_summaries(summaries: DataFrame, length: str) -> DataFrame:
    """Summaries of longer periods, for example ``"1 day"``, from those of shorter ones."""
    return (summaries.groupBy(F.window("window_start", length).alias("w"))
            .agg(F.sum("changes").alias("changes"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
            .select(F.col("w.start").alias("window_start"), "changes", "sketch"))


def change_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """How large typical and extreme changes are, per UTC hour and day, from stored hourly summaries."""
    events = typed_events(accepted_documents(_records(spark, folder))).select("at", "size_old", "size_new")
    hours = stored(size_summaries(events), "change-sizes")
    periods = hours.withColumn("period", F.lit("hour")).unionByName(
        merged_summaries(hours, "1 day").withColumn("period", F.lit("day")))
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return periods.select("period", "window_start", "changes", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in shares.items()))


def index_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the indexed documents at any depth, with the one type that fits all its values."""
    return field_mapping(accepted_documents(_records(spark, folder)))


def publish_events(events: DataFrame, path: str, topic: str = "change-feed",
                   partitions: int = 16) -> DataFrame:
    """Append ingested payloads unkeyed and unchanged to the change topic.

    Records are spread by capture, keeping each capture's frames in order
    within one partition. Returns the receipts (topic, partition, offset).
    """
    placed = (events.withColumn("key", F.lit(None).cast("string"))
              .withColumn("topic", F.lit(topic))
              .withColumn("_at", F.current_timestamp()))
    base = end_offsets(events.sparkSession, path, topic)
    placed = assign_positions(placed, partitions, order=["_at", "frame_no"], base_offsets=base,
                              partition_by=F.col("capture_id"))
    write_topic(placed.withColumn("timestamp", F.col("_at")), path)
    written = events.sparkSession.read.schema(ENVELOPE).parquet(path).where(F.col("topic") == topic)
    return (written.join(F.broadcast(base), "partition", "left")
            .where(F.col("offset") >= F.coalesce("next_offset", F.lit(0)))
            .select(*ENVELOPE_COLUMNS))


def publish_batch(events: DataFrame, path: str, ends: str, batch: int, topic: str = "change-feed",
                  partitions: int = 16) -> None:
    """Append one batch of a capture stream to the change topic: unkeyed, payloads unchanged.

    A repeated batch changes nothing. A capture's frames keep their order within one partition.
    """
    records = events.withColumn("key", F.lit(None).cast("string")).withColumn("timestamp", F.current_timestamp())
    topics.publish_batch(records, path, ends, batch, topic, partitions,
                         order=["timestamp", "capture_id", "frame_no"], partition_by=F.col("capture_id"))


def run_feed_index(spark: SparkSession, folder: str, index_location: str, rejects_table: str,
                   batch: int = 0, index_table: str | None = None) -> DataFrame:
    """The whole indexing job: create the index if missing, upsert every accepted
    record by id, write rejects with their reason to a side table; returns the index.

    Writes fail the job rather than being skipped, so nothing is reported as
    indexed unless it was written. ``index_table`` keeps the index as a catalog
    table bucketed by id.
    """
    records = _records(spark, folder).persist()
    idx.ensure_index(spark, index_location, index_table)
    idx.upsert_documents(accepted_documents(records), index_location, batch, index_table)
    (rejected_records(records).withColumn("_batch", F.lit(batch).cast("long"))
     .write.mode("append").parquet(rejects_table))
    records.unpersist()
    return idx.read_index(spark, index_location, index_table)
