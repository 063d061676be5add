from pyspark.sql import functions as F

from helpers import at, log, rows
from logweave.operators.tables import compact, latest_by_key, table_changes
from logweave.plans import records
from logweave.sources.topics import distinct_records, format_records


def test_delete_removes_key_and_compaction_keeps_markers(spark):
    df = log(spark, ["x", "y", None, "z"], keys=["a", "b", "a", "b"])
    assert rows(records.latest_values(df), "key", "value") == [("b", "z")]
    assert rows(compact(df), "key", "offset") == [("a", 2), ("b", 3)]
    assert rows(compact(df, drop_deletes=True), "key", "offset") == [("b", 3)]


def test_compacting_twice_changes_nothing(spark):
    df = log(spark, ["1", "2", "3", None, "", "6"], keys=["a", "b", "a", "b", None, "c"])
    once = compact(df)
    assert rows(compact(once), "key", "offset", "value") == rows(once, "key", "offset", "value")


def test_empty_value_is_not_a_delete(spark):
    df = log(spark, ["x", ""], keys=["a", "a"])
    assert rows(records.latest_values(df), "key", "value") == [("a", "")]


def test_change_feed_pairs_old_and_new(spark):
    df = log(spark, ["x", "y", None, "z", "w"], keys=["a", "a", "a", "a", "b"])
    got = rows(table_changes(df), "key", "offset", "old_value", "new_value")
    assert got == [("a", 0, None, "x"), ("a", 1, "x", "y"), ("a", 2, "y", None),
                   ("a", 3, None, "z"), ("b", 4, None, "w")]


def test_copies_count_once(spark):
    df = log(spark, ["x", "y"], keys=["a", "a"])
    doubled = df.unionByName(df)
    assert distinct_records(doubled).count() == 2


def test_listing_prints_null_and_empty(spark):
    df = log(spark, [None, ""], keys=[None, "k"])
    lines = [r.line for r in format_records(df).orderBy("offset").collect()]
    assert lines == ["Key: null, Value: null, Partitions: 0, offset: 0",
                     "Key: k, Value: , Partitions: 0, offset: 1"]


def test_latest_by_key_breaks_time_ties_by_partition_then_offset(spark):
    rows_in = [("k", "p0", "t", 0, 5, at(0)), ("k", "p1", "t", 1, 1, at(0)),
               ("k", "late", "t", 0, 9, at(-5))]
    df = spark.createDataFrame(rows_in, "key string, value string, topic string, partition int, "
                                        "offset bigint, timestamp timestamp")
    latest = latest_by_key(df, "key", ["timestamp", "partition", "offset"], ["value"])
    assert rows(latest, "key", "value") == [("k", "p1")]


def test_publish_continues_offsets_and_keeps_keys_together(spark, workdir):
    from logweave.sources.topics import publish
    df = spark.createDataFrame([(i % 5, i, at(i)) for i in range(40)], "user long, n long, ts timestamp")
    path = f"{workdir}/topic"
    first = publish(df.where("n < 20"), path, "t", 3, F.col("user"), order=["ts", "n"])
    second = publish(df.where("n >= 20"), path, "t", 3, F.col("user"), order=["ts", "n"])
    assert first.count() == 20 and second.count() == 20
    all_rows = first.unionByName(second).collect()
    parts = {}
    for r in all_rows:
        parts.setdefault(r.partition, []).append(r.offset)
    for offsets in parts.values():
        assert sorted(offsets) == list(range(len(offsets)))
    by_key = {}
    for r in all_rows:
        assert by_key.setdefault(r.key, r.partition) == r.partition


def test_records_to_archive_round_trip(spark, workdir):
    from logweave.sources.topics import archive_records, parse_records, to_records
    import datetime as dt
    schema = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
    data = [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 7, "click", 1.5, '{"k": 1}'),
            (2, dt.datetime(2024, 1, 2, 23, 59, 59, 999999), 8, None, None, None),
            (3, dt.datetime(2024, 1, 2, 0, 0, 1), 7, "view", -0.25, "")]
    events = spark.createDataFrame(data, schema)
    records = to_records(events, F.col("user_id"), events.columns)
    back = parse_records(records, schema)
    path = f"{workdir}/archive"
    archive_records(back.select(*events.columns), path, "ts", ["event_id"])
    archive_records(back.select(*events.columns), path, "ts", ["event_id"])  # a rerun adds nothing
    stored = spark.read.parquet(path)
    assert sorted(tuple(r) for r in stored.select(*events.columns).collect()) == sorted(data)
    assert sorted(str(r.day) for r in stored.collect()) == ["2024-01-01", "2024-01-02", "2024-01-02"]


def test_job_runners_write_their_outputs(spark, workdir):
    from helpers import write_table
    from logweave.plans import changes, votes
    folder = f"{workdir}/tables"
    write_table(log(spark, ["a,red", "b,blue", "a,blue", "bad"], topic="colour-votes"), folder, "vote_log")
    counts = votes.run_colour_count(spark, folder, f"{workdir}/user-colours", f"{workdir}/counts")
    assert rows(counts, "colour", "count") == [("blue", 2), ("red", 0)]
    assert rows(spark.read.parquet(f"{workdir}/user-colours"), "key", "value") == [
        ("a", "blue"), ("a", "red"), ("b", "blue")]
    write_table(log(spark, ['{"x":1}', "[]"], topic="change-feed"), folder, "change_log")
    index = changes.run_feed_index(spark, folder, f"{workdir}/index", f"{workdir}/rejects")
    assert rows(index, "id") == [("change-feed-0-0",)]
    again = changes.run_feed_index(spark, folder, f"{workdir}/index", f"{workdir}/rejects", batch=1)
    assert rows(again, "id", "source") == rows(index, "id", "source")
    assert rows(spark.read.parquet(f"{workdir}/rejects").select("offset", "reason").distinct(),
                "offset", "reason") == [(1, "not_object")]


def test_broker_paths_explain_a_missing_connector(spark):
    import pytest
    from logweave.sources.topics import ConnectorMissing, read_kafka, write_kafka
    try:
        read_kafka(spark, "broker.example:9092", ["t"], streaming=False)
    except ConnectorMissing as e:
        assert "classpath" in str(e)
    except Exception:
        pytest.skip("a Kafka connector is installed; nothing to explain")
    df = log(spark, ["v"], keys=["k"])
    with pytest.raises(Exception):
        write_kafka(df, "broker.example:9092", "t")


def test_unkeyed_records_spread_over_partitions(spark, workdir):
    from logweave.sources.topics import publish
    df = spark.createDataFrame([(i, at(i)) for i in range(60)], "n long, ts timestamp")
    receipts = publish(df, f"{workdir}/topic", "t", 4, None, order=["ts", "n"]).collect()
    assert len(receipts) == 60 and all(r.key is None for r in receipts)
    parts = {}
    for r in receipts:
        parts.setdefault(r.partition, []).append(r.offset)
    assert len(parts) > 1
    assert all(sorted(o) == list(range(len(o))) for o in parts.values())


def test_compacted_log_and_change_archive_writes_read_back(spark, workdir):
    from logweave.plans import changes, records as rec
    df = log(spark, ["x", "y", None, "z"], keys=["a", "b", "a", "b"], topic="t")
    rec.write_compacted(compact(df), f"{workdir}/compacted")
    back = spark.read.parquet(f"{workdir}/compacted")
    assert rows(back, "topic", "partition", "offset", "key") == [("t", 0, 2, "a"), ("t", 0, 3, "b")]
    feed = log(spark, ['{"kind":"edit","at":1741000000}', '{"kind":"new","at":1741100000}'])
    typed = changes.typed_events(changes.accepted_documents(feed)).select(*changes.ARCHIVE_COLUMNS)
    changes.write_archive(typed, f"{workdir}/archive")
    changes.write_archive(typed, f"{workdir}/archive")  # a rerun replaces its days
    stored = spark.read.parquet(f"{workdir}/archive")
    assert rows(stored, "offset", "kind") == [(0, "edit"), (1, "new")]
