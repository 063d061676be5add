"""The colour count as a topic of updates: every change of a colour's count, falls included.

Valid votes go to the user-colour topic, keyed by user. The count is made from that
topic alone. A table holds each user's colour; a vote for another takes one from the
old colour. An update is given for every UTC day after which a colour's count differs
from the one last published, and for a colour's first vote. A backlog of several days,
read at once, gives the same updates as daily runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import votes
from ..session import new_run_dir, read_if_written, read_table, stored
from ..sources.topics import ENVELOPE, publish_batch
from .runner import day_stream, run, stage_days, topic_stream

COUNTS = "colour-counts"
COUNT_SCHEMA = f"{ENVELOPE}, day date, batch bigint"
SOURCE = "source_partition int, source_offset bigint"
HELD = "user string, vote struct<t: bigint, p: int, o: bigint, colour: string>, batch bigint"


def daily_votes(records: DataFrame, held: DataFrame) -> DataFrame:
    """Per user and UTC day: the last vote, if it comes after the one in ``held``; the colour before; colours named.

    ``held`` has a user's last vote so far. Votes are ordered as in their log. A busy user's
    votes are reduced within tasks first.
    """
    micros = F.unix_micros("timestamp")
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    vote = F.struct(micros.alias("t"), F.col("source_partition").alias("p"), F.col("source_offset").alias("o"),
                    F.col("value").alias("colour"))
    last = (records.groupBy(F.col("key").alias("user"), day.alias("day"))
            .agg(F.max(vote).alias("vote"), F.collect_set("value").alias("named")))  # of the few colours allowed
    last = last.join(held.select("user", F.col("vote").alias("held")), "user", "left")
    vote = F.when(F.col("held").isNull() | (F.col("vote") > F.col("held")), F.col("vote"))
    before = F.lag("vote.colour").over(Window.partitionBy("user").orderBy("vote"))
    return last.withColumn("vote", vote).select("user", "day", "vote", "named",
                                                F.coalesce(before, "held.colour").alias("before"))


def count_updates(daily: DataFrame, published: DataFrame) -> DataFrame:
    """(day, colour, count) updates from ``daily_votes``, following each colour's last count in ``published``."""
    change = lambda colour, by: F.struct(colour.alias("colour"), F.lit(by).alias("change"))
    moved = F.when(F.col("vote").isNotNull(), F.array(change(F.col("vote.colour"), 1), change(F.col("before"), -1)))
    changes = F.concat(F.transform("named", lambda colour: change(colour, 0)), F.coalesce(moved, F.array()))
    per_day = (daily.select("day", F.explode(changes).alias("c")).where("c.colour is not null")
               .groupBy("day", "c.colour").agg(F.sum("c.change").alias("change")))
    # From here on there is one row per colour and day.
    by_day = Window.partitionBy("colour").orderBy("day")
    counted = (per_day.join(F.broadcast(published.withColumnRenamed("count", "last")), "colour", "left")
               .withColumn("count", F.coalesce("last", F.lit(0)) + F.sum("change").over(by_day)))
    counted = counted.withColumn("last", F.coalesce(F.lag("count").over(by_day), "last"))
    return counted.where("last is null or count <> last").select("day", "colour", "count")


def start_colour_updates(log: DataFrame, out: str, partitions: int = 16) -> None:
    """Publish a stream of raw votes to the user-colour topic, then the counts to the count topic.

    Both topics lie under ``out``. Both steps keep a read position of their own and move it
    only after their write, so either may stop and go on, and a repeated batch adds nothing.
    """
    spark, users = log.sparkSession, f"{out}/{votes.USER_COLOUR_TOPIC}"

    def publish_votes(batch: DataFrame, batch_id: int) -> None:
        votes.publish_user_colours(votes.valid_votes(batch), users, batch_id, partitions)

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        session, earlier = batch.sparkSession, F.col("batch") < batch_id
        held = read_if_written(session, f"{out}/held", HELD).where(earlier).groupBy("user").agg(F.max("vote").alias("vote"))
        before = (read_if_written(session, f"{out}/{COUNTS}", COUNT_SCHEMA).where(earlier).groupBy(F.col("key").alias("colour"))
                  .agg(F.max_by(F.col("value").cast("long"), "offset").alias("count")))
        daily = stored(daily_votes(batch, held), "daily-votes")
        (daily.where("vote is not null").groupBy("user").agg(F.max("vote").alias("vote"))
         .withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/held"))
        records = count_updates(daily, before).select(
            F.col("colour").alias("key"), F.col("count").cast("string").alias("value"),
            F.col("day").cast("timestamp").alias("timestamp"), "day")
        publish_batch(stored(records, COUNTS), f"{out}/{COUNTS}", f"{out}/{COUNTS}-ends", batch_id, COUNTS, 1, order=["timestamp"])

    run(log, f"{out}/votes-read", "append", publish_votes)
    run(topic_stream(spark, users, SOURCE), f"{out}/votes-counted", "append", publish_counts)


def read_colour_updates(spark: SparkSession, out: str) -> DataFrame:
    """The published updates: the day after which a colour had the count."""
    return (read_if_written(spark, f"{out}/{COUNTS}", COUNT_SCHEMA)
            .select("day", F.col("key").alias("colour"), F.col("value").cast("long").alias("count")))


def colour_vote_updates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every published update of the colour count, falls to zero included, with the day it came after."""
    out = new_run_dir(spark, "colour-updates")
    days = stage_days(read_table(spark, folder, "vote_log"), f"{out}/days")
    # The first half as a backlog, then the rest after a stop.
    for part in filter(None, (days[:len(days) // 2], days[len(days) // 2:])):
        start_colour_updates(day_stream(spark, f"{out}/days", part), out)
    return read_colour_updates(spark, out)
