"""Server-sent event captures to change-topic records.

A capture is the raw text of an event stream. Lines end with CRLF, LF or CR. A
blank line dispatches the current frame; a line starting with a colon is a
comment; a ``data`` field line adds its value (one leading space removed) to the
frame, and a frame's values are joined with LF. Other fields (event, id,
retry) do not change the payload. A frame without data lines dispatches
nothing, and a last frame not ended by a blank line is discarded.

A byte-order mark at the start is no part of the first line.

Each capture is one row, so parsing stays inside the row: the text is cut at
blank lines with array functions, without exploding lines or shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _frames(body: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(body, "^\ufeff", ""), "\r\n?", "\n")
    complete = F.regexp_extract(text, r"^([\s\S]*\n)", 1)
    pieces = F.split(F.concat(F.lit("\n"), complete), "\n\n", -1)
    terminated = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(terminated, lambda p: F.filter(F.split(p, "\n", -1), lambda x: x != ""))


def _data_values(lines: Column) -> Column:
    data = F.filter(lines, lambda x: (x == "data") | x.startswith("data:"))
    return F.transform(data, lambda x: F.when(x == "data", F.lit("")).otherwise(
        F.regexp_replace(F.substring(x, 6, 1 << 30), "^ ", "")))


def dispatched_events(captures: DataFrame) -> DataFrame:
    """One row per dispatched frame: capture_id, frame_no (0-based), value."""
    frames = F.transform(_frames(F.col("body")), _data_values)
    payloads = F.transform(F.filter(frames, lambda v: F.size(v) > 0),
                           lambda v: F.array_join(v, "\n"))
    return (captures.select("capture_id", F.posexplode(payloads).alias("frame_no", "value"))
            .select("capture_id", F.col("frame_no").cast("int"), "value"))
