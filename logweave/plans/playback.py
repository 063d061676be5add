"""Video playback: resume points, co-viewing recommendations and their analysis,
audience reach, clusters of videos sharing audiences, factor-model
recommendations, and publishing pings as keyed topic records.

Players report their position every ten seconds. A viewer resumes where their
latest ping (by the player's own sequence number) left them, not at their
furthest position, since viewers rewind.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.coview import coview_counts, top_k, two_hop_scores
from ..operators.graph import connected_components
from ..operators.ids import dense_ids
from ..session import new_run_dir, read_if_written, read_table, stored
from ..sources.topics import (ENVELOPE, assign_positions, end_offsets, publish, to_records,
                              write_topic)

PLAYBACK_PARTITIONS = 8
PING_FIELDS = ["ping_id", "user_id", "video_id", "position_s", "seq", "ts", "received_at", "device"]
PING_SECONDS = 10
RECOMMENDATION_TOPIC = "recommendations"


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "playback_pings")


def resume_points(pings: DataFrame) -> DataFrame:
    """Per (user, video): position, seq and ts of the ping with the greatest (seq, ping_id)."""
    last = F.max(F.struct("seq", "ping_id", "position_s", "ts")).alias("_p")
    return (pings.where(F.col("position_s").isNotNull())
            .groupBy("user_id", "video_id").agg(last)
            .select("user_id", "video_id", "_p.position_s", "_p.seq", "_p.ts"))


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each viewer resumes each video: the position of their latest ping."""
    return resume_points(_pings(spark, folder))


def viewed(pings: DataFrame) -> DataFrame:
    """Distinct (user, video) pairs with any ping."""
    return pings.select("user_id", "video_id").distinct()


def recommendations(pings: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` unseen videos per user by summed co-view counts of what they watched."""
    views = stored(viewed(pings), "views")
    return top_k(two_hop_scores(views, stored(coview_counts(views), "co-views"), k), k)


def recommend(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three unseen videos per viewer, scored by co-viewing with what they watched; published to their topic."""
    lists = recommendations(_pings(spark, folder), k)
    publish_recommendations(lists, new_run_dir(spark, RECOMMENDATION_TOPIC))
    return lists


def recommendation_figures(recs: DataFrame) -> DataFrame:
    """Per recommended video: users reached, best rank, summed score."""
    return recs.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("rank").cast("int").alias("best_rank"),
        F.sum("score").cast("long").alias("total_score"))


def recommendation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per recommended video: viewers reached, best rank and total score."""
    return stored(recommendation_figures(recommendations(_pings(spark, folder))), "recommendation-stats")


def hits(pings: DataFrame, cutoff: Column, k: int = 3) -> DataFrame:
    """Per rank: viewers with a video recommended at that rank from their pings before
    ``cutoff``, and how many of them watched that video from then on."""
    lists = recommendations(pings.where(F.col("ts") < cutoff), k)
    later = viewed(pings.where(F.col("ts") >= cutoff)).withColumn("hit", F.lit(1))
    return (lists.join(later, ["user_id", "video_id"], "left").groupBy("rank")
            .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))


def recommendation_hits(spark: SparkSession, folder: str, cutoff: str = "2025-03-10 00:00:00Z") -> DataFrame:
    """How many videos recommended from the viewing before a date were watched after it."""
    figures = hits(_pings(spark, folder), F.lit(cutoff).cast("timestamp"))
    return stored(figures, "recommendation-hits")


def sessions(pings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per user and video: a longer pause than the gap starts a new one.

    Pings exactly the gap apart stay together, as Spark merges session windows that touch.
    """
    window = F.session_window("ts", f"{gap_minutes} minutes")
    position = F.when(~F.isnan("position_s"), F.col("position_s"))
    return (pings.dropDuplicates(["ping_id"]).groupBy("user_id", "video_id", window.alias("w"))
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                 F.count(F.lit(1)).alias("pings"), F.max(position).alias("furthest_s")).drop("w"))


def watch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Who watched which video from when to when, and how far they got."""
    return sessions(_pings(spark, folder))


def video_reach_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per video (HyperLogLog++, mergeable partial sketches)."""
    return (_pings(spark, folder).groupBy("video_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("viewers")))


def co_view_components(spark: SparkSession, folder: str, min_shared: int = 2) -> DataFrame:
    """Clusters of videos linked when at least ``min_shared`` distinct users watched both."""
    links = (coview_counts(viewed(_pings(spark, folder)))
             .where((F.col("coview") >= min_shared) & (F.col("a") < F.col("b"))))
    comps = connected_components(links, "a", "b")
    return comps.select(F.col("vertex").alias("video_id"), "component")


def watch_seconds(pings: DataFrame) -> DataFrame:
    """Approximate watch time per (user, video): distinct pings times the ping interval."""
    return (pings.dropDuplicates(["ping_id"])
            .groupBy("user_id", "video_id")
            .agg((F.count(F.lit(1)) * PING_SECONDS).cast("float").alias("seconds")))


def learned_recommendations(pings: DataFrame, k: int = 3, rank: int = 10,
                            iterations: int = 10, reg_param: float = 0.1, alpha: float = 10.0,
                            seed: int = 7) -> DataFrame:
    """Top ``k`` unseen videos per user from implicit-feedback ALS fitted to watch time.

    Watch time enters as confidence on a log scale (log(1 + seconds / interval)),
    so a long binge does not drown every other signal. User and video ids are
    64-bit, so they are renumbered densely first. To be sure ``k`` unseen videos
    survive, each user's list is drawn ``k`` plus the longest history deep
    before seen videos are removed.
    """
    watch = watch_seconds(pings)
    users = dense_ids(watch, "user_id", "u")
    videos = dense_ids(watch, "video_id", "i")
    ratings = (watch.join(users, "user_id").join(videos, "video_id")
               .withColumn("confidence", F.log1p(F.col("seconds") / PING_SECONDS).cast("float")))
    als = ALS(userCol="u", itemCol="i", ratingCol="confidence", implicitPrefs=True, rank=rank,
              maxIter=iterations, regParam=reg_param, alpha=alpha, seed=seed,
              coldStartStrategy="drop")
    model = als.fit(ratings)
    longest = ratings.groupBy("u").count().agg(F.max("count")).first()[0] or 0
    recs = (model.recommendForAllUsers(k + int(longest))
            .select("u", F.posexplode("recommendations").alias("pos", "r"))
            .select("u", F.col("r.i").alias("i"), F.col("r.rating").alias("score")))
    unseen = recs.join(ratings.select("u", "i"), ["u", "i"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("i"))
    ranked = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(users, "u").join(videos, "i")
            .select("user_id", F.col("rank").cast("int"), "video_id",
                    F.col("score").cast("double")))


def learned_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Three unseen videos per viewer from an implicit-feedback factor model of watch time."""
    return learned_recommendations(_pings(spark, folder))


def ping_records(pings: DataFrame, partitions: int = PLAYBACK_PARTITIONS,
                 base_offsets: DataFrame | None = None) -> DataFrame:
    """Pings as keyed JSON records with their topic coordinates.

    Key is the viewer; equal keys share a partition; offsets number each
    partition from 0 (or from ``base_offsets``) and rise with received_at, then ping_id, within a key.
    """
    records = to_records(pings.dropDuplicates(["ping_id"]), F.col("user_id"), PING_FIELDS)
    placed = assign_positions(records, partitions, order=["received_at", "ping_id"],
                              base_offsets=base_offsets)
    return placed.select("ping_id", "key", "value", "partition", "offset")


def playback_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Playback pings as keyed JSON topic records with their partition and offset."""
    return ping_records(_pings(spark, folder))


def publish_pings(pings: DataFrame, path: str, topic: str = "playback",
                  partitions: int = PLAYBACK_PARTITIONS) -> DataFrame:
    """Append pings to the playback topic keyed by viewer; returns the receipts.

    Offsets continue after those in the topic. Pings that it holds are not written
    again, so a retry returns the coordinates they got first.
    """
    spark = pings.sparkSession

    def written() -> DataFrame:
        records = read_if_written(spark, path, ENVELOPE).where(F.col("topic") == topic)
        return records.select(F.get_json_object("value", "$.ping_id").cast("long").alias("ping_id"),
                              "topic", "partition", "offset")

    new = pings.join(written(), "ping_id", "left_anti").select(*pings.columns)
    placed = ping_records(new, partitions, end_offsets(spark, path, topic))
    write_topic(placed.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp()), path)
    return written().join(pings, "ping_id", "left_semi")


def publish_recommendations(recs: DataFrame, path: str, partitions: int = 16) -> DataFrame:
    """Publish recommendation lists to the recommendation topic, keyed by user."""
    return publish(recs.withColumn("ts", F.current_timestamp()), path, RECOMMENDATION_TOPIC, partitions,
                   F.col("user_id"), order=["ts", "rank"], columns=recs.columns)


def store_figures(figures: DataFrame, path: str) -> None:
    """Store recommendation figures in a new analysis table."""
    figures.write.mode("error").parquet(path)


def audience_by_minute(pings: DataFrame) -> DataFrame:
    """Viewers of each minute of a video, and those whose last ping is there.

    Both figures come from one row per viewer, video and minute, so a viewer's many pings
    and a popular video's are reduced within tasks first. The last ping has the greatest
    seq, then the greatest ping_id. Pings without a place in the video are ignored.
    """
    place = F.col("position_s")
    minutes = (pings.where((place >= 0) & (place < float("inf")))  # NaN is greater than infinity
               .groupBy("video_id", "user_id", F.floor(place / 60).alias("minute"))
               .agg(F.max(F.struct("seq", "ping_id")).alias("last")))
    stops = minutes.groupBy("video_id", "user_id").agg(F.max_by("minute", "last").alias("minute"))
    figures = (minutes.select("video_id", "minute", F.lit(1).alias("viewers"), F.lit(0).alias("stopped"))
               .unionByName(stops.select("video_id", "minute", F.lit(0).alias("viewers"), F.lit(1).alias("stopped"))))
    return figures.groupBy("video_id", "minute").agg(F.sum("viewers").alias("viewers"), F.sum("stopped").alias("stopped"))


def viewer_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """How each video's audience shrinks minute by minute, and where viewers stop watching."""
    return stored(audience_by_minute(read_table(spark, folder, "playback_pings")), "viewer-dropoff")
