"""Totals of the indexing stream add up, also when a batch is repeated. All records are made up."""

import datetime as dt

import pytest

from helpers import log, rows
from logweave.plans import changes
from logweave.sources.index import read_index
from logweave.streaming import index_totals
from logweave.streaming.runner import day_stream, stage_days

COLUMNS = ("day", "rows_read", "copies", "indexed", "rejected")


def test_totals_per_day_survive_stops_and_replays(spark, workdir):
    values = ['{"a": 1}', "[]", None, '{"a": 1}', '{"b": 2}', '{"c": 1, "c": 2}', "cut {", '{"d": 4}']
    times = [dt.datetime(2025, 3, 3 + 2 * (i // 3), 23, 59) for i in range(8)]
    records = log(spark, values, times=times)
    copied = records.unionByName(records.where("offset in (0, 1, 7)")).unionByName(records.where("offset = 0"))
    days = stage_days(copied, f"{workdir}/days")
    out, events = f"{workdir}/out", []
    for day in [*days, days[-1]]:
        index_totals.start_counted_index(day_stream(spark, f"{workdir}/days", [day]), out, lambda *e: events.append(e[1:]))
    want = [(dt.date(2025, 3, 3), 6, 3, 1, 2), (dt.date(2025, 3, 5), 3, 0, 2, 1), (dt.date(2025, 3, 7), 3, 1, 1, 1)]
    assert rows(index_totals.read_totals(spark, out), *COLUMNS) == want
    assert events == [("started", None), ("stopped", None)] * 4
    # The last batch once more, as after a crash between its writes and the commit.
    last = spark.read.parquet(f"{workdir}/days").where(f"day = '{days[-1]}'")
    index_totals.index_batch(last, 2, out)
    assert rows(index_totals.read_totals(spark, out), *COLUMNS) == want
    assert rows(read_index(spark, f"{out}/index"), "id", "source") == rows(changes.accepted_documents(records), "id", "source")


def test_failures_are_reported_with_their_error(spark, workdir):
    days = stage_days(log(spark, ["{}"]), f"{workdir}/days")
    events = []
    broken = day_stream(spark, f"{workdir}/days", days).selectExpr("*", "assert_true(offset > 0, 'made-up fault')")
    with pytest.raises(Exception, match="made-up fault"):
        index_totals.start_counted_index(broken.drop("value").withColumnRenamed(broken.columns[-1], "value"),
                                         f"{workdir}/out", lambda *e: events.append(e[1:]))
    assert [e[0] for e in events] == ["started", "failed"] and "made-up fault" in events[1][1]
