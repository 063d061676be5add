"""Running aggregates along a log order, split so that one hot key never fills a task.

A window partitioned by a key puts every row of that key into one task: a
colour that holds a third of all votes, or a topic partition that holds a
quarter of a log, would be sorted by a single core. These operators instead
partition by (key, bucket), where the bucket is a coarse, order-preserving
slice of the order (an hour of the timestamp, a block of offsets). Each bucket
is scanned in parallel, and a small table of per-bucket totals (one row per key
and bucket) carries the running value from earlier buckets. The carry table is
joined back on (key, bucket); the large side is already partitioned that way,
so only the small side moves.

Requirements: ``buckets`` must never decrease along ``order`` within a key,
``order`` must be a total order within a key, and keys and buckets must not be
null (rows with a null key or bucket are dropped).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equi-join on the (key, bucket) columns, so the left side keeps its partitioning."""
    return left.join(right, list(cols), "inner")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                buckets: Sequence[str], value: Column, name: str) -> DataFrame:
    """Inclusive running sum of ``value`` per key along ``order``."""
    kb = [*keys, *buckets]
    v = "_rs_v"
    src = df.withColumn(v, value)
    local_w = (Window.partitionBy(*kb).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = src.withColumn("_rs_local", F.sum(v).over(local_w))
    carry_w = (Window.partitionBy(*keys).orderBy(*buckets)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (src.groupBy(*kb).agg(F.sum(v).alias("_rs_tot"))
             .withColumn("_rs_carry", F.coalesce(F.sum("_rs_tot").over(carry_w), F.lit(0)))
             .drop("_rs_tot"))
    out = _join_on(local, carry, kb)
    return (out.withColumn(name, F.col("_rs_local") + F.col("_rs_carry"))
            .drop("_rs_local", "_rs_carry", v))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  buckets: Sequence[str], name: str) -> DataFrame:
    """1-based position of each row among its key's rows along ``order``."""
    return running_sum(df, keys, order, buckets, F.lit(1).cast("long"), name)


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              buckets: Sequence[str], value: str, name: str) -> DataFrame:
    """Greatest ``value`` among the key's strictly earlier rows (null for the first)."""
    kb = [*keys, *buckets]
    local_w = (Window.partitionBy(*kb).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn("_pm_local", F.max(value).over(local_w))
    carry_w = (Window.partitionBy(*keys).orderBy(*buckets)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (df.groupBy(*kb).agg(F.max(value).alias("_pm_tot"))
             .withColumn("_pm_carry", F.max("_pm_tot").over(carry_w))
             .drop("_pm_tot"))
    out = _join_on(local, carry, kb)
    return (out.withColumn(name, F.greatest("_pm_local", "_pm_carry"))
            .drop("_pm_local", "_pm_carry"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 buckets: Sequence[str], columns: Sequence[str],
                 prefix: str = "prev_") -> DataFrame:
    """Values of ``columns`` from the key's previous row along ``order``.

    Adds ``prefix + column`` for each column and ``prefix + 'exists'``, true
    when the row has a predecessor (so a null value and no predecessor differ).
    """
    kb = [*keys, *buckets]
    local_w = Window.partitionBy(*kb).orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    local = (df.withColumn("_pr_local", F.lag(packed).over(local_w))
             .withColumn("_pr_first", F.row_number().over(local_w) == 1))
    carry_w = Window.partitionBy(*keys).orderBy(*buckets)
    carry = (df.groupBy(*kb)
             .agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_pr_last"))
             .withColumn("_pr_carry", F.lag("_pr_last").over(carry_w))
             .drop("_pr_last"))
    out = _join_on(local, carry, kb)
    prev = F.when(F.col("_pr_first"), F.col("_pr_carry")).otherwise(F.col("_pr_local"))
    out = out.withColumn("_pr", prev)
    for c in columns:
        out = out.withColumn(prefix + c, F.col("_pr")[c])
    return (out.withColumn(prefix + "exists", F.col("_pr").isNotNull())
            .drop("_pr", "_pr_local", "_pr_first", "_pr_carry"))


def hour_bucket(ts: str) -> Column:
    """Hour slice of a timestamp: a bucket for orders that start with that timestamp."""
    return F.date_trunc("hour", F.col(ts))


def offset_bucket(offset: str, size: int = 1 << 16) -> Column:
    """Block of ``size`` offsets: a bucket for orders by offset within a partition."""
    return F.floor(F.col(offset) / F.lit(size)).cast("long")
