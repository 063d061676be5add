"""A document index kept as an append-only Parquet table, and bulk requests for a
remote search index.

Documents are identified by their log position (topic-partition-offset), so a
replayed record rewrites the same id with the same source. Each write appends
(id, source, batch); reading keeps the newest batch per id. Appending never
rewrites the existing index, and a replay leaves the read view unchanged.
"""

from __future__ import annotations

import base64
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import one_line
from ..session import stored

INDEX_SCHEMA = "id string, source string, batch bigint"


def document_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Id of the document at a log position: topic, partition and offset joined by hyphens."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def ensure_index(spark: SparkSession, location: str, table: str | None = None,
                 buckets: int = 64) -> None:
    """Create an empty index at ``location`` unless one exists.

    With ``table``, the index is a catalog table over ``location`` bucketed by
    id into ``buckets`` buckets: every write lands in the bucket of its id, so
    reading the newest version per id needs no shuffle. Registering an existing
    location again (after a restart) picks up the documents already there.
    """
    if table is None:
        spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(location)
        return
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id STRING, source STRING, batch BIGINT) "
              f"USING parquet CLUSTERED BY (id) INTO {int(buckets)} BUCKETS LOCATION '{location}'")


def upsert_documents(docs: DataFrame, location: str, batch: int, table: str | None = None) -> None:
    """Append documents (id, source) as write ``batch``; later batches win on read."""
    rows = docs.select("id", "source", F.lit(batch).cast("long").alias("batch"))
    if table is None:
        rows.write.mode("append").parquet(location)
    else:
        rows.write.insertInto(table)


def latest_documents(versions: DataFrame) -> DataFrame:
    """One row per id: the source from its newest batch (partial aggregate per id)."""
    return (versions.groupBy("id")
            .agg(F.max(F.struct("batch", "source")).alias("_d"))
            .select("id", "_d.source"))


def read_index(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """The index as (id, source), newest batch per id."""
    if table is not None:
        return latest_documents(spark.table(table))
    return latest_documents(spark.read.schema(INDEX_SCHEMA).parquet(location))


def compact_index(spark: SparkSession, location: str, new_location: str) -> None:
    """Write the index's current view (one row per id) to a new location.

    Reads of an append-only index grow with every write; compacting keeps
    only each id's newest source, as batch 0 of the new index.
    """
    (read_index(spark, location).withColumn("batch", F.lit(0).cast("long"))
     .repartition("id").write.mode("errorifexists").parquet(new_location))


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """Bulk request lines per document: an index action and the source on one line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("id").alias("_id")).alias("index")))
    return docs.select("id", action.alias("action"), one_line(F.col("source")).alias("body"))


Sender = Callable[[str, str, bytes | None, dict], tuple[int, bytes]]


def http_sender(method: str, url: str, body: bytes | None, headers: dict) -> tuple[int, bytes]:
    """Send one HTTP request; returns (status, response body)."""
    req = urllib.request.Request(url, data=body, method=method, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as e:
        return e.code, e.read()


def endpoint_auth(endpoint: str) -> tuple[str, dict]:
    """Split user info out of an endpoint URL into a basic-auth header.

    The scheme is kept as given; the password is everything after the first colon.
    """
    parts = urllib.parse.urlsplit(endpoint)
    headers: dict = {}
    netloc = parts.netloc
    if "@" in netloc:
        userinfo, netloc = netloc.rsplit("@", 1)
        user, _, password = userinfo.partition(":")
        token = f"{urllib.parse.unquote(user)}:{urllib.parse.unquote(password)}"
        headers["Authorization"] = "Basic " + base64.b64encode(token.encode()).decode()
    return urllib.parse.urlunsplit((parts.scheme, netloc, parts.path.rstrip("/"), "", "")), headers


class BulkError(RuntimeError):
    """A bulk request failed in a way a retry may fix; the task fails so Spark retries it."""


def check_index(endpoint: str, index: str, sender: Sender = http_sender) -> None:
    """Create the remote index if it does not exist (run once, on the driver)."""
    base, headers = endpoint_auth(endpoint)
    status, _ = sender("HEAD", f"{base}/{index}", None, headers)
    if status == 404:
        status, body = sender("PUT", f"{base}/{index}", None, headers)
        if status >= 300 and b"resource_already_exists" not in body:
            raise BulkError(f"cannot create index {index}: {status}")
    elif status >= 300:
        raise BulkError(f"cannot reach index {index}: {status}")


def _chunks(lines: Iterable[bytes], max_bytes: int) -> Iterable[bytes]:
    buf: list[bytes] = []
    size = 0
    for line in lines:
        if buf and size + len(line) > max_bytes:
            yield b"".join(buf)
            buf, size = [], 0
        buf.append(line)
        size += len(line)
    if buf:
        yield b"".join(buf)


def send_bulk(lines: DataFrame, endpoint: str, index: str, max_bytes: int = 5 << 20,
              sender: Sender = http_sender) -> DataFrame:
    """Post bulk lines to ``endpoint`` in chunks of at most ``max_bytes`` per request.

    The index is checked first. A response to be retried (429 or 5xx), for a request
    or for one of its documents, raises, so Spark repeats the task. Documents that
    the index refuses for good are returned, as (action, status, reason).
    """
    check_index(endpoint, index, sender)
    base, headers = endpoint_auth(endpoint)
    headers = {**headers, "Content-Type": "application/x-ndjson"}
    url = f"{base}/_bulk"

    def post(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        encoded = ((a + "\n" + b + "\n").encode("utf-8") for pdf in batches for a, b in zip(pdf["action"], pdf["body"]))
        for chunk in _chunks(encoded, max_bytes):
            status, body = sender("POST", url, chunk, headers)
            if status == 429 or status >= 500:
                raise BulkError(f"bulk request to be retried: {status}")
            if status >= 300:
                raise BulkError(f"bulk request rejected: {status} {body[:200]!r}")
            results = [next(iter(item.values()), {}) for item in json.loads(body or b"{}").get("items", [])]
            refused = [(action.decode(), r["status"], json.dumps(r.get("error")))
                       for action, r in zip(chunk.split(b"\n")[::2], results) if r.get("status", 200) >= 300]
            if any(status == 429 or status >= 500 for _, status, _ in refused):
                raise BulkError("documents of a bulk request to be retried")
            yield pd.DataFrame(refused, columns=["action", "status", "reason"])

    return stored(lines.select("action", "body").mapInPandas(post, "action string, status int, reason string"),
                  "bulk-refused")
