"""Votes are reduced where they are read, before they reach the task that holds a user's state."""

from pyspark.sql import functions as F

from helpers import rows
from logweave.streaming.state import latest_in_batches


def test_a_busy_key_sends_few_records(spark):
    votes = spark.range(5000, numPartitions=1).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("u"), "id")).otherwise("bot").alias("user"),
        F.element_at(F.array(*map(F.lit, ("red", "blue"))), (F.col("id") % 2 + 1).cast("int")).alias("grp"),
        (5000 - F.col("id")).alias("t"), F.lit(0).alias("p"), F.col("id").alias("o"))
    left = latest_in_batches(votes, "user")
    assert left.count() == 502
    assert rows(left.where("user = 'bot'"), "grp", "o") == [("blue", 1), ("red", 2)]
