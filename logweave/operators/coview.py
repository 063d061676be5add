"""Co-occurrence counts and two-hop scores over a (user, item) relation.

``coview(a, b)`` is the number of distinct users who viewed both items. The
pairs come from joining each user's views with themselves; a user with a long
history is split into chunks of at most ``chunk`` items on one side of the join,
with the other side replicated once per chunk, so no single join group holds
more than ``chunk`` x history rows. Each unordered pair is produced once
(a < b), combined map-side before the shuffle by item pair, and mirrored after
counting.

A popular item shares viewers with most others, so summing whole neighbour lists
would pair nearly all users with nearly all items. A user's best items follow from
the tops of the lists: what lies below them is bounded by their next count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def coview_counts(views: DataFrame, user: str = "user_id", item: str = "video_id",
                  chunk: int = 256) -> DataFrame:
    """(a, b, coview) for every ordered pair of different items sharing a viewer.

    ``views`` must hold distinct (user, item) rows.
    """
    sizes = views.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    sized = views.join(sizes, user)
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk))).cast("int")
    left = sized.select(user, F.col(item).alias("a"),
                        F.pmod(F.xxhash64(item), chunks).cast("int").alias("_chunk"))
    right = sized.select(user, F.col(item).alias("b"),
                         F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_chunk"))
    pairs = left.join(right, [user, "_chunk"]).where(F.col("a") < F.col("b"))
    half = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("coview"))
    mirrored = half.select(F.col("b").alias("a"), F.col("a").alias("b"), "coview")
    return half.unionByName(mirrored)


def _neighbour_lists(coview: DataFrame, depth: int) -> DataFrame:
    """Per item ``a``: its ``depth`` highest co-views, ``best``, and the next count after them, ``rest``."""
    w = Window.partitionBy("a").orderBy(F.col("coview").desc(), F.col("b"))
    listed = coview.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= depth + 1)
    inside = F.col("_place") <= depth
    return listed.groupBy("a").agg(
        F.collect_list(F.when(inside, F.struct("b", "coview"))).alias("best"),
        F.coalesce(F.max(F.when(~inside, F.col("coview"))), F.lit(0)).alias("rest"))


def _contenders(views: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """(u, item, settled): unseen items that may be among a user's best ``k`` by what the lists tell.

    A user whose best may lie outside the lists is not settled, and has the items seen instead.
    """
    entry = lambda item, count, rest, own, seen: F.struct(
        item.alias("item"), count.alias("count"), rest.alias("rest"), own.alias("own"), seen.alias("seen"))
    zero = F.lit(0).cast("long")
    listed = F.transform("best", lambda e: entry(e["b"], e["coview"], F.col("rest"), zero, F.lit(False)))
    itself = F.array(entry(F.col("a"), zero, zero, F.col("rest"), F.lit(True)))
    sums = (views.join(lists, "a").repartition("u").select("u", F.explode(F.concat(listed, itself)).alias("e"))
            .groupBy("u", "e.item").agg(F.sum("e.count").alias("least"), F.sum("e.rest").alias("rest"),
                                        F.sum("e.own").alias("own"), F.max("e.seen").alias("seen")))
    user = Window.partitionBy("u")
    unseen = F.when(~F.col("seen"), F.col("least"))
    ranked = sums.withColumn("place", F.row_number().over(user.orderBy(unseen.desc_nulls_last())))
    ranked = (ranked.withColumn("bar", F.coalesce(F.max(F.when(F.col("place") == k, unseen)).over(user), zero))
              .withColumn("unlisted", F.sum("own").over(user)))  # the most that an item outside all lists can have
    settled = (F.col("unlisted") == 0) | (F.col("unlisted") < F.col("bar"))
    most = F.col("least") + F.col("unlisted") - F.col("rest")
    return (ranked.withColumn("settled", settled)
            .where(F.when(F.col("settled"), ~F.col("seen") & (most >= F.col("bar"))).otherwise(F.col("seen")))
            .select("u", "item", "settled"))


def two_hop_scores(views: DataFrame, coview: DataFrame, k: int, user: str = "user_id",
                   item: str = "video_id", depth: int = 32) -> DataFrame:
    """score(u, c) = sum of coview(v, c) over the items v that u viewed, for u's best ``k`` unseen c > 0.

    A few lower scores come along, ties among them; ``top_k`` ranks them. Users whose best
    the lists of ``depth`` entries don't settle are taken again with longer lists. ``coview``
    is read several times and should be stored.
    """
    seen = views.select(F.col(user).alias("u"), F.col(item).alias("a"))
    found, left, counts = None, seen, coview
    while True:
        marked = stored(_contenders(left, _neighbour_lists(counts, depth), k), "contenders")
        settled = marked.where("settled")
        found = settled if found is None else found.unionByName(settled)
        left = marked.where("not settled").select("u", F.col("item").alias("a"))
        if left.isEmpty():
            break
        counts, depth = coview.join(left.select("a").distinct(), "a", "left_semi"), depth * 8
    return (found.join(seen, "u").join(coview.withColumnRenamed("b", "item"), ["a", "item"])
            .groupBy(F.col("u").alias(user), F.col("item").alias(item)).agg(F.sum("coview").alias("score")))


def top_k(scores: DataFrame, k: int, user: str = "user_id", item: str = "video_id") -> DataFrame:
    """Best ``k`` items per user by score descending, then item ascending.

    Spark plans the rank filter as a group limit applied before the shuffle, so
    each map task sends at most ``k`` rows per user.
    """
    w = Window.partitionBy(user).orderBy(F.col("score").desc(), F.col(item).asc())
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(user, F.col("rank").cast("int"), item, F.col("score").cast("long")))
