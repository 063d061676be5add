from helpers import rows
from logweave.sources.feeds import dispatched_events


def _captures(spark, bodies):
    return spark.createDataFrame([(i, "s", None, b) for i, b in enumerate(bodies)],
                                 "capture_id long, source string, started_at timestamp, body string")


def test_frames_comments_and_cut_last_frame(spark):
    body = ':ok\n\nevent: message\nid: 1\ndata: {"a":1}\n\ndata: {"a":\ndata:2}\n\ndata: {"cut'
    got = rows(dispatched_events(_captures(spark, [body])), "frame_no", "value")
    assert got == [(0, '{"a":1}'), (1, '{"a":\n2}')]


def test_line_endings_and_data_without_space(spark):
    bodies = ["data:x\r\n\r\ndata:  y\r\rretry: 5\n\n", "id: 1\n\n\n\ndata\n\ndata: z\n\n"]
    got = rows(dispatched_events(_captures(spark, bodies)), "capture_id", "frame_no", "value")
    assert got == [(0, 0, "x"), (0, 1, " y"), (1, 0, ""), (1, 1, "z")]


def test_last_frame_without_blank_line_is_dropped(spark):
    got = rows(dispatched_events(_captures(spark, ["data: a\n", "data: a\n\ndata: b"])),
               "capture_id", "value")
    assert got == [(1, "a")]


def test_published_events_get_receipts_in_frame_order(spark, workdir):
    from logweave.plans.changes import publish_events
    bodies = ["data: a\n\ndata: b\n\n", "data: c\n\n"]
    events = dispatched_events(_captures(spark, bodies))
    path = f"{workdir}/topic"
    first = publish_events(events, path, partitions=2).collect()
    again = publish_events(events.where("capture_id = 1"), path, partitions=2).collect()
    assert sorted(r.value for r in first) == ["a", "b", "c"] and all(r.key is None for r in first)
    by_value = {r.value: (r.partition, r.offset) for r in first}
    assert by_value["a"][0] == by_value["b"][0] and by_value["a"][1] < by_value["b"][1]
    assert again[0].offset == 1 + max(o for p, o in by_value.values() if p == again[0].partition)


def test_byte_order_mark_is_dropped(spark):
    got = rows(dispatched_events(_captures(spark, ["\ufeffdata: a\n\ndata: \ufeffb\n\n"])), "frame_no", "value")
    assert got == [(0, "a"), (1, "\ufeffb")]
