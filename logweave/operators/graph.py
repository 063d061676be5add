"""Connected components of an undirected edge list, by alternating star contractions.

A large-star step links every vertex's larger neighbours to its least neighbour; a
small-star step does so for the smaller neighbours and the vertex itself. Both keep
components connected, and the number of steps grows with the logarithm of the
longest chain. When every vertex has one link, to a vertex that has none, the
links are the answer.

A vertex may have a large share of all edges. Its edges are joined with its least
neighbour in slices, and minima are taken within tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stored

SLICES = 8


def _link_to_least(edges: DataFrame) -> DataFrame:
    """For edges (a, b): b, with the least b of its a where that is less than a, else a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("slice", F.explode(F.array(*map(F.lit, range(SLICES)))))
    return (edges.withColumn("slice", F.pmod(F.hash("b"), F.lit(SLICES)))
            .join(least, ["a", "slice"]).select("a", "b", F.least("a", "least").alias("least")))


def _is_settled(links: DataFrame) -> bool:
    """Whether every vertex has one link at most, and those linked to have none."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("b").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("e")).select("e.*")
    busy = ends.groupBy("v").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return busy.where("out > 1 or out = 1 and into = 1").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) with component the least vertex id in its component.

    Every vertex of ``edges`` has one row. Repeated edges, both directions of an edge
    and edges from a vertex to itself may occur; edges with a null end are ignored.
    """
    edges = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                   .where("a is not null and b is not null").distinct(), "components")
    alone = edges.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    links = edges.where("a <> b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _link_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(large.distinct(), "components")  # from a vertex to a lesser one
        if _is_settled(links):
            break
        small = _link_to_least(links)
        small = (small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))))
        links = stored(small.distinct(), "components")
        if _is_settled(links):
            break
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    return (links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(roots).unionByName(alone).groupBy("vertex").agg(F.min("component").alias("component")))
