"""Helpers for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """Texts of a column; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def id_types(table: DataFrame, column: str) -> tuple[str, pa.DataType]:
    """Spark's and Arrow's type of an id column."""
    kind = table.schema[column].dataType
    return kind.simpleString(), to_arrow_type(kind)


def batch_of(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                           schema=schema)


def groups_of(texts: Sequence[str], size: int = 1 << 20) -> Iterator[slice]:
    """Consecutive texts in groups of about ``size`` characters; a longer text is a group of its own."""
    begin = total = 0
    for end, text in enumerate(texts):
        if end > begin and total + len(text) > size:
            yield slice(begin, end)
            begin, total = end, 0
        total += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))
