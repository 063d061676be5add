"""JSON documents in record values: acceptance, reject reasons, field types.

A value is an indexable document when it is exactly one JSON value (white
space around it allowed), that value is an object, and no object at any depth
names a key twice.

The test runs in the JVM on every record. ``try_parse_json`` rejects bad syntax
and duplicate keys, but it stops after the first complete value and ignores
what follows. Parsing the value inside ``[...]`` and inside ``{"k": ...}`` closes
that gap: any text after the first value either breaks one of the two wrappers
or shows up as a second array element. Only the records that fail (a small
share of a healthy feed) go through the Python classifier that names the reason.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

JSON_SPACE = " \t\r\n"
INTEGER_SCHEMAS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _parse(text: Column) -> Column:
    return F.call_function("try_parse_json", text)


def is_document(value: Column) -> Column:
    """True when ``value`` is one JSON object without duplicate keys at any depth."""
    wrapped = _parse(F.concat(F.lit("["), value, F.lit("]")))
    keyed = _parse(F.concat(F.lit('{"k":'), value, F.lit("}")))
    starts_object = F.substring(F.ltrim(value, F.lit(JSON_SPACE)), 1, 1) == "{"
    single = F.call_function("try_variant_get", wrapped, F.lit("$[1]")).isNull()
    return F.coalesce(value.isNotNull() & starts_object & wrapped.isNotNull()
                      & keyed.isNotNull() & single, F.lit(False))


class _DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise _DuplicateKey(k)
        seen.add(k)
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _classify_with_duplicates(text: str) -> str:
    try:
        json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except _DuplicateKey:
        return "duplicate_key" if text.strip(JSON_SPACE).startswith("{") else "not_object"
    except (ValueError, RecursionError):
        return "not_json"
    return ""


def reject_reason_of(text: str | None) -> str:
    """First failing test: null_value, not_json, not_object, duplicate_key."""
    if text is None:
        return "null_value"
    try:
        parsed = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json"
    if not isinstance(parsed, dict):
        return "not_object"
    return _classify_with_duplicates(text)


@pandas_udf(StringType())
def reject_reason(values: pd.Series) -> pd.Series:
    """Vectorised reason for records that failed ``is_document``.

    A value the JVM test rejected but this parser would accept (a parser
    difference) is reported as not_json, so every record gets exactly one reason.
    """
    return values.map(lambda v: reject_reason_of(v) or "not_json")


def json_kind(v: Column) -> Column:
    """JSON type of a variant: string, integer, number, boolean, null, object, array."""
    schema = F.call_function("schema_of_variant", v)
    return (F.when(v.isNull(), F.lit(None))
            .when(schema == "STRING", "string")
            .when(schema.isin(*INTEGER_SCHEMAS) | schema.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
            .when(schema.isin("DOUBLE", "FLOAT") | schema.startswith("DECIMAL"), "number")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .otherwise("other"))


def member(doc: Column, path: str) -> Column:
    return F.call_function("try_variant_get", doc, F.lit(path))


def typed_member(doc: Column, path: str, kind: str, sql_type: str) -> Column:
    """Value at ``path`` as ``sql_type`` when its JSON type is ``kind``, else null."""
    v = member(doc, path)
    return F.when(json_kind(v) == kind,
                  F.call_function("try_variant_get", v, F.lit("$"), F.lit(sql_type)))


def is_whole(text: Column) -> Column:
    """Whether a JSON number is written without fraction or exponent."""
    return text.rlike(r"^-?[0-9]+$")


def whole_member(doc: Column, source: Column, path: str) -> Column:
    """Integer at ``path``; null for other types, and for numbers written like 5.0."""
    return F.when(is_whole(F.get_json_object(source, path)), typed_member(doc, path, "integer", "bigint"))


def string_list(doc: Column, path: str) -> Column:
    """A list of strings at ``path``; null when absent or any element is not a string."""
    items = F.call_function("try_variant_get", member(doc, path), F.lit("$"),
                            F.lit("array<variant>"))
    all_strings = F.forall(items, lambda x: json_kind(x) == "string")
    return F.when(all_strings, F.transform(
        items, lambda x: F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))))


def one_line(source: Column) -> Column:
    """A JSON text on one line with the same value and member order.

    Valid JSON can hold a raw line break only as white space between tokens,
    so turning CR and LF into spaces changes nothing else.
    """
    return F.translate(source, "\r\n", "  ")
