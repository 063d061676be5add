"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import os

from logweave.sources.topics import ENVELOPE

BASE = dt.datetime(2025, 3, 3, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def log(spark, values, topic="t", partition=0, keys=None, times=None):
    """Envelope rows at offsets 0..n-1 of one partition, one second apart."""
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys is not None else None
        ts = times[i] if times is not None else at(i)
        rows.append((key, v, topic, partition, i, ts))
    return spark.createDataFrame(rows, ENVELOPE)


def write_table(df, folder: str, name: str, mode: str = "append") -> None:
    """Write ``df`` as (more) files of table ``name`` in ``folder``."""
    df.coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
