"""Selecting rows of a document table by a decision that was made per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 8


def text_mark(text: str = "text") -> Column:
    """Tells rows apart that share a document id: a hash of the text as it stands."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def whole_row(table: DataFrame) -> Column:
    """All columns of a table in one, ``row``, so that their names clash with no others."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in table.columns)).alias("row")


def keep_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` named in ``kept`` (doc_id, mark), each once, with all their columns.

    Null ids match null ids. Rows that agree in id and text count as one row.
    """
    keys = ["no_id", "id", "mark"]
    left = documents.select(whole_row(documents), F.col("doc_id").isNull().alias("no_id"),
                            F.coalesce("doc_id", F.lit(0)).alias("id"), text_mark().alias("mark"))
    right = kept.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "mark")
    return left.join(right, keys, "left_semi").dropDuplicates(keys).select("row.*")


def join_hot(rows: DataFrame, values: DataFrame, key: str, spread: tuple[str, ...] = ("doc_id", "mark")) -> DataFrame:
    """Left join of rows with one row of values per key, where a key may hold a large share of the rows.

    Each key's rows are dealt over several tasks by the columns ``spread``, and its values
    are repeated for each.
    """
    values = values.withColumn("_slice", F.explode(F.array(*map(F.lit, range(SLICES)))))
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*spread), F.lit(SLICES)).cast("int"))
    return rows.join(values, [key, "_slice"], "left").drop("_slice")
