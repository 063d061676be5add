"""Groups read on where they stopped after a topic was moved. All records are made up."""

import pytest
from pyspark.errors import AnalysisException

from helpers import at, log, rows
from logweave.operators.tables import compact
from logweave.plans import migration
from logweave.sources.positions import committed_positions, unread_records

COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"


def test_groups_read_exactly_what_is_left(spark, workdir):
    keys = [None if i % 11 == 0 else f"k{i * i % 23}" for i in range(200)]
    old = log(spark, [None if i % 7 == 0 else str(i) for i in range(200)], keys=keys).unionByName(
        log(spark, ["only", "unkeyed"], partition=1))
    old = old.unionByName(old.where("offset % 3 = 0"))  # an archive with copies
    places = {"start": 0, "middle": 180, "odd": 187, "end": 200, "beyond": 10**6}
    commits = [(g, "t", 0, n, at(0)) for g, n in places.items()]
    commits += [("start", "t", 1, 1, at(0)), ("start", "t", 9, 5, at(0)), ("start", "u", 0, 5, at(0)), ("odd", "t", 0, 3, at(-5))]
    migration.migrate(old, spark.createDataFrame(commits, COMMITS), workdir)

    topic = spark.read.parquet(f"{workdir}/topic")
    moved = spark.read.parquet(f"{workdir}/commits")
    kept = rows(compact(old), "offset", "key", "value")
    assert rows(topic, "offset", "key", "value") == [(i, *r[1:]) for i, r in enumerate(kept)]
    for group, place in places.items():
        left = unread_records(topic, committed_positions(moved), group)
        assert sorted(r.key for r in left.collect()) == sorted(k for n, k, _ in kept if n >= place)
    assert rows(moved.where("partition = 1"), "group_id", "next_offset", "remaining") == [("start", 0, 0)]
    assert moved.count() == len(places) + 1


def test_blocks_do_not_change_the_numbers(spark):
    kept = log(spark, list("abcdefgh"), keys=list("abcdefgh")).where("offset not in (2, 3)")
    positions = spark.createDataFrame([("g", "t", 0, n, at(0)) for n in range(10)], COMMITS)
    small, large = (rows(migration.renumbered(kept, positions, size), "is_record", "offset", "new_offset") for size in (2, 1 << 16))
    assert small == large
    assert [r[2] for r in small if r[0] == 0] == [0, 1, 2, 2, 2, 3, 4, 5, 6, 6]


def test_an_earlier_move_is_not_overwritten(spark, workdir):
    move = lambda: migration.migrate(log(spark, ["v"], keys=["k"]), spark.createDataFrame([], COMMITS), workdir)
    move()
    with pytest.raises(AnalysisException):
        move()
