"""Snapshots are compared by ranges; only those that differ are read. All rows are made up."""

from helpers import rows
from logweave.plans import snapshots


def test_quiet_ranges_are_not_read(spark, workdir):
    table = [(f"k{i}", "same") for i in range(5000)]
    later = dict(table) | {"k7": "new", "k9000": "added"}
    del later["k11"]
    data = [("2025-03-03", *r) for r in table] + [("2025-03-04", *r) for r in later.items()] + [("2025-03-05", *r) for r in later.items()]
    snapshots.write_snapshots(spark.createDataFrame(data, "day string, key string, value string"), workdir)
    changes = snapshots.changes_between(spark, workdir, [("2025-03-03", "2025-03-04")])
    assert rows(changes, "key", "change", "old_value", "new_value") == [
        ("k11", "delete", "same", None), ("k7", "update", "same", "new"), ("k9000", "insert", None, "added")]
    scans = changes._jdf.queryExecution().executedPlan().toString()
    assert "In(wide" in scans.split("PushedFilters", 1)[1]
    assert snapshots.changes_between(spark, workdir, [("2025-03-04", "2025-03-05")]).count() == 0
    assert snapshots.changes_between(spark, workdir, [(None, "2025-03-05")]).count() == 5000


def test_changes_are_published_once_with_null_for_deletes(spark, workdir):
    changes = spark.createDataFrame([("a", "insert", None, "1"), ("b", "delete", "2", None)],
                                    "key string, change string, old_value string, new_value string")
    changes = changes.selectExpr("date'2025-03-04' as day", "*")
    for _ in range(2):
        snapshots.publish_changes(changes, f"{workdir}/topic", batch=0)
    assert rows(spark.read.parquet(f"{workdir}/topic"), "key", "value") == [("a", "1"), ("b", None)]
