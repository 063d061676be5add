"""Streams fed in several batches, with restarts, equal their batch jobs."""

from pyspark.sql import functions as F

from helpers import at, log, rows, write_table
from logweave.sources.topics import publish_rows, read_published


def test_scale_settings_apply(spark):
    from logweave.session import configure_for_scale
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    configure_for_scale(spark)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def _split_write(df, src, name, column, cuts):
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        write_table(part, src, name)


def test_a_repeated_batch_publishes_nothing_new(spark, workdir):
    totals = spark.createDataFrame([(i, i % 5, i % 3) for i in range(40)], "post_id long, likes long, comments long")
    for batch, part in ((0, "post_id < 30"), (1, "post_id >= 20"), (1, "post_id >= 20")):
        publish_rows(totals.where(part), f"{workdir}/topic", batch, "t", "post_id", totals.columns, partitions=3)
    topic = rows(read_published(spark, f"{workdir}/topic"), "partition", "offset")
    assert len(topic) == 50
    assert all([o for p, o in topic if p == part] == list(range(sum(p == part for p, _ in topic))) for part in range(3))
