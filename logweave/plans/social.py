"""Social activity: like and comment totals per post, and trending posts per
sliding two-day window.

Likes and comments are counted once per distinct id (a person who liked twice
with two ids counts twice; an archived copy counts once), and only for posts
that exist in the posts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from ..sources.topics import publish

TRENDING_K = 3
TOTALS_TOPIC = "post-totals"


def activity(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """All activity items as (post_id, kind, item_id, ts): posts, distinct comments, distinct likes."""
    items = (comments.select("post_id", F.lit("comment").alias("kind"),
                             F.col("comment_id").alias("item_id"), "ts")
             .unionByName(likes.select("post_id", F.lit("like").alias("kind"),
                                       F.col("like_id").alias("item_id"), "ts"))
             .dropDuplicates(["kind", "item_id"]))
    own = posts.select("post_id", F.lit("post").alias("kind"),
                       F.col("post_id").alias("item_id"), "ts")
    return own.unionByName(items)


def totals(items: DataFrame) -> DataFrame:
    """Likes and comments per post present in posts; zero for posts without activity.

    One aggregation by post over the union replaces a join of counts to posts,
    and its partial aggregates absorb popular posts before the shuffle.
    """
    per_post = items.groupBy("post_id").agg(
        F.max(F.col("kind") == "post").alias("_present"),
        F.count(F.when(F.col("kind") == "like", 1)).alias("likes"),
        F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"))
    return per_post.where("_present").select("post_id", "likes", "comments")


def _tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "posts"), read_table(spark, folder, "post_comments"),
            read_table(spark, folder, "post_likes"))


def post_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Like and comment totals of every post."""
    return totals(activity(*_tables(spark, folder)))


def windowed_activity(items: DataFrame, posts: DataFrame, length: str = "2 days",
                      slide: str = "1 day") -> DataFrame:
    """Activity count per sliding window and post, for posts present in posts.

    Counts are aggregated first (partial aggregates per window and post), so the
    semi-join with posts sees one row per window and post, not per item.
    """
    counts = (items.groupBy(F.window("ts", length, slide).alias("w"), "post_id")
              .agg(F.count(F.lit(1)).alias("activity")))
    return counts.join(posts.select("post_id"), "post_id", "left_semi")


def top_per_window(counts: DataFrame, k: int = TRENDING_K) -> DataFrame:
    w = Window.partitionBy("w").orderBy(F.col("activity").desc(), F.col("post_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("rank").cast("int"), "post_id", "activity"))


def trending(spark: SparkSession, folder: str) -> DataFrame:
    """Top three posts by activity in each two-day window sliding by a day."""
    posts, comments, likes = _tables(spark, folder)
    return top_per_window(windowed_activity(activity(posts, comments, likes), posts))


def publish_totals(totals_df: DataFrame, path: str, partitions: int = 16) -> DataFrame:
    """Publish post totals to the refresh topic, keyed by post; returns receipts."""
    return publish(totals_df.withColumn("ts", F.current_timestamp()), path, TOTALS_TOPIC,
                   partitions, F.col("post_id"), order=["ts"],
                   columns=["post_id", "likes", "comments"])


def publish_trending(lists: DataFrame, path: str, partitions: int = 4) -> DataFrame:
    """Publish each window's list to the trending topic, keyed by window start."""
    return publish(lists, path, "trending-posts", partitions, F.col("window_start"),
                   order=["window_start", "rank"])
