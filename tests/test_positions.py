from helpers import at, rows
from logweave.sources import positions as pos
from logweave.sources.topics import ENVELOPE

COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp, metadata string"


def _records(spark):
    data = [(None, str(o), "t", p, o, at(o)) for p in (0, 1) for o in range(10)]
    data += [(None, "u", "u", 0, o, at(o)) for o in range(3)]
    return spark.createDataFrame(data, ENVELOPE)


def _commits(spark):
    return spark.createDataFrame([
        ("g", "t", 0, 8, at(10), None), ("g", "t", 0, 3, at(20), None),  # a reset wins
        ("g", "t", 0, 5, at(5), None), ("h", "t", 1, 4, at(1), None), ("h", "t", 1, 6, at(1), None),
        ("h", "x", 0, 2, at(1), None)], COMMITS)


def test_committed_positions_last_commit_wins(spark):
    got = rows(pos.committed_positions(_commits(spark)), "group_id", "topic", "partition", "next_offset")
    assert got == [("g", "t", 0, 3), ("h", "t", 1, 6), ("h", "x", 0, 2)]


def test_unread_records(spark):
    positions = pos.committed_positions(_commits(spark))
    got = rows(pos.unread_records(_records(spark), positions, "g"), "topic", "partition", "offset")
    assert got == [("t", 0, o) for o in range(3, 10)] + [("t", 1, o) for o in range(10)]


def test_lag(spark):
    got = rows(pos.lag(_records(spark).select("topic", "partition", "offset"), _commits(spark)),
               "group_id", "topic", "partition", "next_offset", "end_offset", "lag")
    assert got == [("g", "t", 0, 3, 10, 7), ("g", "t", 1, None, 10, 10),
                   ("h", "t", 0, None, 10, 10), ("h", "t", 1, 6, 10, 4)]
