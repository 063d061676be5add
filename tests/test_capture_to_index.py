"""From captured event streams through the change topic to the index. The captures are made up."""

from helpers import at
from logweave.plans import changes
from logweave.sources.index import read_index

BODIES = ['data: {"a": 1}\n\ndata: [1]\n\ndata: {"a": 1}\n\n', 'data: {"b": 2}\n\ndata: {"cut":',
          ": nothing yet\n\n", 'data: {"c": 3, "c": 4}\n\ndata: {"d": 5}\n\n']


def captures(spark, bodies, first=0):
    return spark.createDataFrame([(first + i, "s", at(i), body) for i, body in enumerate(bodies)],
                                 "capture_id bigint, source string, started_at timestamp, body string")


def positions(spark, path):
    rows = spark.read.parquet(path).collect()
    for partition in {r.partition for r in rows}:
        offsets = sorted(r.offset for r in rows if r.partition == partition)
        assert offsets == list(range(len(offsets)))
    return sorted((r.partition, r.offset, r.value) for r in rows)


def test_repeated_batch_keeps_positions(spark, workdir):
    path, ends = f"{workdir}/topic", f"{workdir}/ends"
    events = [changes.dispatched_events(captures(spark, BODIES * 3, first)) for first in (0, 100)]
    changes.publish_batch(events[0], path, ends, 0, partitions=2)
    changes.publish_batch(events[1].where("frame_no < 1 and capture_id < 0"), path, ends, 1, partitions=2)
    changes.publish_batch(events[1], path, ends, 2, partitions=2)
    before = positions(spark, path)
    changes.publish_batch(events[1], path, ends, 2, partitions=2)
    assert positions(spark, path) == before and len(before) == 36
