"""Text splitting with the semantics of a JVM ``String.split`` on one character.

``"a,,b,,".split(",")`` keeps leading and inner empty fields and drops trailing
ones; ``"".split(",")`` is ``[""]``; a string of delimiters only gives ``[]``.
Spark's ``split`` keeps trailing empty fields, so the trailing delimiters are
removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(text: Column, delimiter: str) -> Column:
    """Split on one character, dropping trailing empty fields only."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    trimmed = F.rtrim(text, F.lit(delimiter))
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(delimiter), -1)))


def field(text: Column, delimiter: str, index: int) -> Column:
    """Field ``index`` (0-based) of a split, null when absent."""
    return F.get(split_keep_inner(text, delimiter), index)


def lower_tokens(text: Column) -> Column:
    """Lower-case (full Unicode mapping, final sigma, locale-independent) and split on U+0020."""
    return split_keep_inner(F.lower(text), " ")
