import json

from helpers import log, rows
from logweave.functions.documents import reject_reason_of
from logweave.plans import changes
from logweave.sources import index as idx


def test_acceptance_and_reasons(spark):
    # deliberately broken JSON texts, made up for the test
    values = ['{"a":1,"m":{"x":"y"}}', ' {"a":"s","b":[1]}\n', "{bad", "[1]", "3", '{"a":1,"a":2}',
              "", None, '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":{"b":1,"b":2}}',
              '[{"a":1,"a":2}]', '{"a":NaN}', '{"cut']
    df = log(spark, values)
    accepted = rows(changes.accepted_documents(df), "offset")
    assert accepted == [(0,), (1,)]
    reasons = dict(rows(changes.rejected_records(df), "offset", "reason"))
    assert reasons == {2: "not_json", 3: "not_object", 4: "not_object", 5: "duplicate_key",
                       6: "not_json", 7: "null_value", 8: "not_json", 9: "not_json",
                       10: "not_json", 11: "duplicate_key", 12: "not_object", 13: "not_json",
                       14: "not_json"}


def test_reason_order_in_python(spark):
    assert reject_reason_of(None) == "null_value"
    assert reject_reason_of('"s"') == "not_object"
    assert reject_reason_of('{"a":[{"b":1,"b":1}]}') == "duplicate_key"
    assert reject_reason_of('{"a":1}') == ""


def test_ids_are_positions_and_replay_changes_nothing(spark, workdir):
    df = log(spark, ['{"a":1}', '{"a":1}', '{"b":2}'], topic="t")
    docs = changes.accepted_documents(df)
    assert rows(docs, "id") == [("t-0-0",), ("t-0-1",), ("t-0-2",)]
    location = f"{workdir}/index"
    idx.ensure_index(spark, location)
    idx.upsert_documents(docs, location, batch=0)
    once = rows(idx.read_index(spark, location), "id", "source")
    idx.upsert_documents(docs, location, batch=1)
    assert rows(idx.read_index(spark, location), "id", "source") == once
    assert len(once) == 3


def test_field_types(spark):
    df = log(spark, ['{"a":1,"b":1.5,"c":"s","d":null,"e":[1],"f":{"x":1},"g":true,"h":1e3}',
                     '{"a":"t","b":2}'])
    got = rows(changes.field_types(changes.accepted_documents(df)), "field", "type", "documents")
    assert got == [("a", "integer", 1), ("a", "string", 1), ("b", "integer", 1), ("b", "number", 1),
                   ("c", "string", 1), ("d", "null", 1), ("e", "array", 1), ("f", "object", 1),
                   ("g", "boolean", 1), ("h", "number", 1)]


def test_bulk_lines_form_a_valid_request(spark):
    df = log(spark, ['{\n  "b": 1,\r\n  "a": "x\\ny"\n}', '{"z":[1,\n2]}'], topic="t")
    lines = idx.bulk_lines(changes.accepted_documents(df), "change-index").orderBy("id").collect()
    body = "".join(r.action + "\n" + r.body + "\n" for r in lines)
    parsed = [json.loads(x) for x in body.splitlines()]
    assert parsed[0] == {"index": {"_index": "change-index", "_id": "t-0-0"}}
    assert list(parsed[1]) == ["b", "a"] and parsed[1]["a"] == "x\ny"
    assert parsed[3] == {"z": [1, 2]}


def test_send_bulk_chunks_and_checks_index(spark, workdir):
    df = log(spark, ['{"a":%d}' % i for i in range(50)], topic="t")
    lines = idx.bulk_lines(changes.accepted_documents(df), "ix").repartition(3)
    record = f"{workdir}/calls"

    def fake(method, url, body, headers):
        # made up for the test: an index server that accepts everything
        import json as j
        import os
        import uuid
        with open(os.path.join(record, uuid.uuid4().hex), "w") as f:
            j.dump([method, url, (body or b"").decode(), headers.get("Authorization")], f)
        if method == "HEAD":
            return 404, b""
        if method == "POST":
            n = body.count(b"\n") // 2
            return 200, j.dumps({"errors": False, "items": [{}] * n}).encode()
        return 200, b"{}"

    import os
    os.makedirs(record)
    # made-up credentials for the test
    idx.send_bulk(lines, "https://user:pa:ss@search.example:9200", "ix", max_bytes=300, sender=fake)
    calls = [json.load(open(os.path.join(record, f))) for f in os.listdir(record)]
    assert sorted(c[0] for c in calls if c[0] != "POST") == ["HEAD", "PUT"]
    posts = [c for c in calls if c[0] == "POST"]
    assert all(c[1] == "https://search.example:9200/_bulk" for c in posts)
    assert all(len(c[2].encode()) <= 300 for c in posts) and len(posts) > 3
    sent = [json.loads(x) for c in posts for x in c[2].splitlines()]
    assert sorted(d["a"] for d in sent[1::2]) == list(range(50))
    import base64
    assert posts[0][3] == "Basic " + base64.b64encode(b"user:pa:ss").decode()


def test_refused_documents_are_reported(spark):
    df = log(spark, ['{"a":1}', '{"a":"x"}', '{"a":3}'], topic="t")
    lines = idx.bulk_lines(changes.accepted_documents(df), "ix").coalesce(1)

    def strict(method, url, body, headers):
        # made up for the test: an index server that refuses documents with text
        results = [{"index": {"status": 400, "error": "mapping"} if b'"x"' in line else {"status": 201}}
                   for line in (body or b"").split(b"\n")[1::2]]
        return 200, json.dumps({"errors": True, "items": results}).encode()

    refused = idx.send_bulk(lines, "http://search.example:9200", "ix", sender=strict).collect()
    assert [(json.loads(r.action)["index"]["_id"], r.status) for r in refused] == [("t-0-1", 400)]


def test_numbers_and_times_out_of_range(spark):
    df = log(spark, ['{"ns":5.0,"at":1741000000000000,"size":{"old":1e2,"new":7}}', '{"ns":5,"at":1741000000}'])
    docs = changes.accepted_documents(df)
    got = changes.typed_events(docs).orderBy("offset").collect()
    assert [(r.ns, r.at is None, r.size_old, r.size_new) for r in got] == [(None, True, None, 7), (5, False, None, None)]
    kinds = {(r.field, r.type, r.documents) for r in changes.field_types(docs).collect()}
    assert kinds == {("ns", "number", 1), ("ns", "integer", 1), ("at", "integer", 2), ("size", "object", 1)}


def test_slices_of_a_day_add_up_in_the_archive(spark, workdir):
    df = log(spark, ['{"at":1741000000}', '{"at":1741000001}', '{"at":1741000002}'])
    events = changes.typed_events(changes.accepted_documents(df))
    for part in ("offset < 2", "offset = 2", "offset = 1"):
        changes.write_archive(events.where(part), f"{workdir}/archive")
    assert sorted(r.offset for r in spark.read.parquet(f"{workdir}/archive").collect()) == [0, 1, 2]


def test_typed_archive_fields(spark):
    df = log(spark, ['{"event_id":"e","ns":"5","at":1741000000,"size":{"old":3,"new":10},'
                     '"tags":["x","y"],"automated":true}',
                     '{"event_id":7,"ns":4,"at":1741003600.5,"tags":["x",1],"size":{"new":2}}'])
    got = changes.typed_events(changes.accepted_documents(df)).orderBy("offset").collect()
    assert got[0].event_id == "e" and got[0].ns is None and got[0].tags == ["x", "y"]
    assert got[0].size_old == 3 and got[0].size_new == 10 and got[0].automated is True
    assert str(got[0].day) == "2025-03-03"
    assert got[1].event_id is None and got[1].ns == 4 and got[1].tags is None
    assert got[1].at.microsecond == 500000
    metrics = changes.hourly_metrics(changes.typed_events(changes.accepted_documents(df)))
    assert sorted(r.net_bytes for r in metrics.collect()) == [0, 7]


def test_send_bulk_fails_on_retryable_response(spark):
    import pytest
    df = log(spark, ['{"a":1}'], topic="t")
    lines = idx.bulk_lines(changes.accepted_documents(df), "ix")

    def busy(method, url, body, headers):
        # made up for the test: an index server that is overloaded
        return (200, b"") if method == "HEAD" else (429, b"too many requests")

    with pytest.raises(Exception) as err:
        idx.send_bulk(lines, "http://search.example:9200", "ix", sender=busy)
    assert "retried" in str(err.value)


def test_endpoint_auth_keeps_scheme_and_splits_at_first_colon():
    base, headers = idx.endpoint_auth("http://u%40x:p:w@h:1/")
    assert base == "http://h:1"
    import base64
    assert base64.b64decode(headers["Authorization"].split()[1]) == b"u@x:p:w"
    assert idx.endpoint_auth("https://h")[1] == {}


def test_bucketed_index_reads_without_a_shuffle(spark, workdir):
    import uuid
    df = log(spark, ['{"a":%d}' % i for i in range(30)], topic="t")
    docs = changes.accepted_documents(df)
    table = "ix_" + uuid.uuid4().hex[:8]
    location = f"{workdir}/index"
    idx.ensure_index(spark, location, table, buckets=4)
    idx.upsert_documents(docs, location, 0, table)
    idx.upsert_documents(docs.where("offset < 10"), location, 1, table)
    view = idx.read_index(spark, location, table)
    assert "Exchange" not in view._jdf.queryExecution().executedPlan().toString()
    assert rows(view, "id", "source") == rows(docs, "id", "source")
    idx.ensure_index(spark, location, table, buckets=4)  # registering again keeps the documents
    assert view.count() == 30
