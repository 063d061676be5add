"""Dense integer ids for 64-bit keys, for algorithms that index by int."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import running_count


def dense_ids(df: DataFrame, column: str, name: str, buckets: int = 1024) -> DataFrame:
    """Distinct values of ``column`` numbered 0..n-1 (``name``), computed in parallel.

    Values are spread over hash buckets, numbered within each bucket, and
    shifted by the sizes of earlier buckets, so no task sees all values.
    """
    values = (df.select(column).distinct()
              .withColumn("_b", F.pmod(F.xxhash64(column), F.lit(buckets))))
    numbered = running_count(values, keys=[], order=["_b", column], buckets=["_b"], name="_n")
    return numbered.select(column, (F.col("_n") - 1).cast("int").alias(name))
