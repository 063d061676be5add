"""An explicit mapping for documents without one: each field's path and the one type that fits.

Types form a lattice. An integer is also a number, every plain value can be a string, and
an object fits with nothing else. Lists don't count as a level: their elements are values
of the list's own field.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT, STRING, BOOLEAN, INTEGER, NUMBER = 1, 2, 4, 8, 16
MOST_FIELDS = 100_000  # counted in a task before they are given out
KINDS = {dict: OBJECT, str: STRING, bool: BOOLEAN, int: INTEGER, float: NUMBER}


def fields_of(source: str) -> dict[str, int]:
    """The paths of a document that hold values, with the kinds of these values added up."""
    # Numbers stay unread: their text may be longer than a number can be.
    document = json.loads(source, parse_int=lambda text: 0, parse_float=lambda text: 0.0)
    found: dict[str, int] = {}
    waiting = [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            waiting += [(path, element) for element in value]
        elif value is not None:
            if path:
                found[path] = found.get(path, 0) | KINDS[type(value)]
            if isinstance(value, dict):
                waiting += [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
    return found


def fitting_type(kinds: Column) -> Column:
    """The type that fits all values of the given kinds."""
    plain = {STRING: "string", BOOLEAN: "boolean", INTEGER: "integer", NUMBER: "number", INTEGER | NUMBER: "number",
             OBJECT: "object"}
    found = F.when(F.lit(False), "")
    for kind, name in plain.items():
        found = found.when(kinds == kind, name)
    return found.when(kinds.bitwiseAND(F.lit(OBJECT)) != 0, "conflict").otherwise("string")


def field_mapping(documents: DataFrame) -> DataFrame:
    """path, type and number of documents for each field of JSON objects in the column ``source``.

    Only Python's parser tells 5 from 5.0 at every depth; each task adds up its own documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[str, int] = {}
        counts: dict[str, int] = {}

        def given_out() -> pa.RecordBatch:
            return pa.record_batch({"path": pa.array(kinds, pa.string()), "kinds": pa.array(kinds.values(), pa.int32()),
                                    "documents": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for source in batch.column(0).to_pylist():
                for path, kind in fields_of(source).items():
                    kinds[path] = kinds.get(path, 0) | kind
                    counts[path] = counts.get(path, 0) + 1
                if len(kinds) > MOST_FIELDS:
                    yield given_out()
                    kinds.clear()
                    counts.clear()
        yield given_out()

    fields = documents.select("source").mapInArrow(count, "path string, kinds int, documents long").groupBy("path").agg(
        F.bit_or("kinds").alias("kinds"), F.sum("documents").alias("documents"))
    return fields.select("path", fitting_type(F.col("kinds")).alias("type"), "documents")
