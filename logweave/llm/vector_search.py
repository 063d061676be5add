"""Nearest neighbours by largest inner product, with an adaptive scan over dimensions.

Vectors are dealt into lists around centroids that are fitted on a bounded sample;
every vector is indexed. A query reads the lists whose centroids are nearest to it.

Within a list, rotated vectors lie in blocks of columns. A random rotation spreads a
distance evenly over dimensions, so the part of it seen after a few columns tells what
the rest will be. After each block of columns a hypothesis test abandons the candidates whose
partial distance is too large for a place among the nearest found so far. What is
left is ranked by exact inner products of the original vectors.

Largest inner product becomes smallest distance when every vector gets one more
component that brings it to the length of the longest. A few very long vectors would
make all others look alike, so vectors are parted into bands of similar length, each
with its own lists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import read_table, stored

COLUMNS = 16  # dimensions in a block
DOUBT = 2.1  # of the hypothesis test; larger abandons later
BLOCK = 8192  # vectors of a list, or queries, that a task takes at once
LIST, MOST_LISTS = 2048, 4096
BANDS = 8  # of lengths, each down to 0.7 of the one before; the last has all shorter vectors


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids_of(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on a sample, from evenly spaced rows of it."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(rounds):
        nearest = nearest_lists(sample, centroids, 1)[:, 0]
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """For each vector, the ``count`` nearest centroids, nearest first."""
    distances = (centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T
    if count == 1:
        return distances.argmin(axis=1)[:, None]
    return np.argsort(distances, axis=1, kind="stable")[:, :count]


def probes_for(sample: np.ndarray, centroids: np.ndarray, nearest: int, recall: float) -> int:
    """How many lists hold this share of the true neighbours, measured on the sample.

    Neighbours in a sample lie farther off than in the whole table, so this errs to more lists.
    """
    questions = sample[::len(sample) // 256 + 1].copy()
    questions[:, -1] = 0
    distances = (sample ** 2).sum(axis=1) - 2 * questions @ sample.T
    nearest = min(nearest, len(sample) - 1)
    true = np.argpartition(distances, nearest, axis=1)[:, :nearest + 1]
    place = np.argsort(nearest_lists(questions, centroids, len(centroids)), axis=1)
    own = nearest_lists(sample, centroids, 1)[:, 0]
    return int(np.quantile(np.take_along_axis(place, own[true], axis=1), recall, method="higher")) + 1


def scan(query: np.ndarray, columns: list[np.ndarray], squares: list[np.ndarray], nearest: int) -> np.ndarray:
    """Positions of the candidates that may be among the ``nearest`` of a list.

    ``columns`` holds the rotated candidates in blocks of dimensions, (dimensions, candidates),
    and ``squares`` the squared length of each candidate's part in each block.
    """
    parts = [query[i:i + COLUMNS] for i in range(0, len(query), COLUMNS)]
    own = [part @ part for part in parts]
    rounding = 1e-12 * (sum(own) + sum(square[0] for square in squares))  # candidates of a list are equally long
    size, total = columns[0].shape[1], len(query)
    at = np.arange(size)
    if size <= nearest:
        return at
    first = min(size, 4 * nearest)  # read whole, for a first bound
    known = sum(square[:first] - 2 * (part @ block[:, :first]) + length
                for part, block, square, length in zip(parts, columns, squares, own))
    best = np.argpartition(known, nearest - 1)[:nearest]  # these stay, whatever the test says
    bound = known[best].max()
    partial, seen = np.zeros(size), 0
    for i, block in enumerate(columns):
        some, square = (block, squares[i]) if len(at) == size else (block[:, at], squares[i][at])
        partial += square - 2 * (parts[i] @ some) + own[i]
        seen += len(block)
        slack = (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / total if seen < total else 1
        left = partial <= bound * slack + rounding
        at, partial = at[left], partial[left]
    return np.union1d(at, best)


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.97,
           sample: int = 20_000, seed: int = 11) -> DataFrame:
    """The ``nearest`` vectors found for each query: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and embedding; a query's own vec_id is no candidate. score is the
    inner product in double precision; ties go to the smaller vec_id. Vectors that
    are null, zero, of another length than most, or hold null or non-finite components take no part.

    At most ``sample`` vectors fit the lists, one per 2,048 vectors and 4,096 at most in
    each band of lengths. A query reads as many lists of each band as hold the share ``recall`` of true neighbours in the
    sample, and more where these hold few vectors. With fewer vectors than
    ``nearest``, all are found.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = good.withColumn("square", F.aggregate("embedding", F.lit(0.0), lambda t, x: t + x * x))
    lengths = good.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("rows"), F.max("square").alias("top"))
    shape = lengths.orderBy(F.desc("rows"), "length").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = shape
    good = good.where(F.size("embedding") == size).withColumn(
        "band", F.least(F.floor(F.log2(longest / F.col("square"))), F.lit(BANDS - 1)).cast("int"))
    asked = queries.where(usable()).where(F.size("embedding") == size).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def lengthened(values: pd.Series, top: float | None = None) -> np.ndarray:
        """Vectors brought to the squared length ``top``; queries, without one, stay as long as they are."""
        data = np.array(values.tolist()).reshape(-1, size)
        rest = np.zeros(len(data)) if top is None else np.sqrt(np.maximum(top - (data ** 2).sum(axis=1), 0))
        return np.column_stack([data, rest])

    bands = sorted(good.groupBy("band").agg(F.max("square").alias("top"), F.count(F.lit(1)).alias("rows")).collect())
    tops, centroids, probes, first = {}, {}, {}, {}
    lists = 0
    for band, top, members in bands:  # at most BANDS
        some = (good.where(F.col("band") == band).orderBy(F.xxhash64("vec_id"), "vec_id")
                .limit(max(1, sample // len(bands))).toPandas())  # bounded by ``sample``
        fitted = lengthened(some["embedding"], top)
        tops[band], first[band] = top, lists
        centroids[band] = centroids_of(fitted, max(1, min(MOST_LISTS, members // LIST, len(some))))
        probes[band] = probes_for(fitted, centroids[band], nearest, recall)
        lists += len(centroids[band])
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size + 1, size + 1)))[0]

    @F.pandas_udf("int")
    def list_of(embedding: pd.Series, band: pd.Series) -> pd.Series:
        places = pd.Series(0, index=embedding.index)
        for b in band.unique():
            mine = band == b
            places[mine] = first[b] + nearest_lists(lengthened(embedding[mine], tops[b]), centroids[b], 1)[:, 0]
        return places

    indexed = stored(good.withColumn("list", list_of("embedding", "band")).drop("square"), "vector-lists")
    held = np.zeros(lists, np.int64)
    for place, count in indexed.groupBy("list").count().collect():  # one row per list
        held[place] = count
    blocks = held // BLOCK + 1
    enough = min(rows, 4 * nearest)

    @F.pandas_udf("array<int>")
    def lists_for(embedding: pd.Series) -> pd.Series:
        questions, read = lengthened(embedding), []
        for band in centroids:
            order = first[band] + nearest_lists(questions, centroids[band], len(centroids[band])).astype(int)
            before = np.cumsum(held[order], axis=1) - held[order]
            keep = ((np.arange(order.shape[1]) < probes[band]) | (before < enough)) & (held[order] > 0)
            read.append([row[kept] for row, kept in zip(order, keep)])
        return pd.Series([np.concatenate(parts) for parts in zip(*read)])

    # A list's vectors are dealt over blocks; queries meet each block of the lists they read.
    number = F.array(*(F.lit(int(b)) for b in blocks))
    dealt = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), number[F.col("list")]).cast("int"))
    share = max(min(1.0, probes[band] / len(centroids[band])) for band in centroids)
    turns = int(asked.count() * share // BLOCK) + 1
    dealt = dealt.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = (asked.withColumn("list", F.explode(lists_for("embedding")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), number[F.col("list")] - 1)))
             .withColumn("turn", F.pmod(F.xxhash64("vec_id", F.lit("turn")), F.lit(turns)).cast("int")))

    def compare(questions: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(questions) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            ids = candidates["vec_id"].to_numpy()
            plain = np.array(candidates["embedding"].tolist())
            rotated = np.ascontiguousarray((lengthened(candidates["embedding"], tops[candidates["band"].iloc[0]]) @ rotation).T)
            columns = [rotated[i:i + COLUMNS] for i in range(0, size + 1, COLUMNS)]
            squares = [(block ** 2).sum(axis=0) for block in columns]
            turned = lengthened(questions["embedding"]) @ rotation
            for query_id, vector, query in zip(questions["vec_id"], questions["embedding"], turned):
                at = scan(query, columns, squares, nearest + 1)  # one more, as the query may find itself
                at = at[ids[at] != query_id]
                scores = (plain[at] * np.asarray(vector)).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:nearest]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    place = ["list", "block", "turn"]
    found = asked.groupBy(*place).cogroup(dealt.groupBy(*place)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
