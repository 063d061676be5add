"""Keyed state for counts that fall: each key holds its current group, and a
later record that moves the key retracts one from the old group and adds one to
the new.

Spark has no retractions in its streaming aggregates, so the move is computed
per key with ``applyInPandasWithState`` (one call per touched key per batch)
and emitted as (group, delta) rows that an ordinary streaming sum adds up.
State keeps the group and the log position of the record that set it; a record
at or before that position (a late or replayed one) changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DELTA_SCHEMA = "grp string, delta long"
STATE_SCHEMA = "grp string, t long, p int, o long"


def _moves(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best, seen = None, set()
    for pdf in batches:
        if pdf.empty:
            continue
        seen.update(pdf["grp"])
        t, p, o = pdf["t"].to_numpy(), pdf["p"].to_numpy(), pdf["o"].to_numpy()
        i = np.lexsort((o, p, t))[-1]
        cand = (int(t[i]), int(p[i]), int(o[i]), pdf["grp"].iat[i])
        if best is None or cand[:3] > best[:3]:
            best = cand
    if best is None:
        return
    # Every group named has a count, even one that no key is in.
    yield pd.DataFrame({"grp": sorted(seen), "delta": 0})
    old = state.get if state.exists else None
    if old is not None and (old[1], old[2], old[3]) >= best[:3]:
        return
    state.update((best[3], best[0], best[1], best[2]))
    if old is None:
        yield pd.DataFrame({"grp": [best[3]], "delta": [1]})
    else:
        yield pd.DataFrame({"grp": [old[0], best[3]], "delta": [-1, 1]})


def latest_in_batches(records: DataFrame, key: str) -> DataFrame:
    """Each key's last record per group in every batch of rows that a task reads.

    Only these can matter to ``_moves``. A key with a large share of all records then sends
    few of them to the one task that holds its state.
    """
    def latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.sort_values(["t", "p", "o"]).drop_duplicates([key, "grp"], keep="last")

    return records.mapInPandas(latest, records.schema)


def group_moves(records: DataFrame, key: str, group: str) -> DataFrame:
    """(grp, delta) rows: -1 for a key's old group and +1 for its new one.

    ``records`` needs ``timestamp``, ``partition`` and ``offset``; order is
    timestamp, then partition, then offset.
    """
    slim = records.select(key, F.col(group).alias("grp"),
                          F.unix_micros("timestamp").alias("t"),
                          F.col("partition").alias("p"), F.col("offset").alias("o"))
    return latest_in_batches(slim, key).groupBy(key).applyInPandasWithState(
        _moves, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def group_counts(records: DataFrame, key: str, group: str) -> DataFrame:
    """Running keys-per-group counts, updated as keys move; write in update mode."""
    return (group_moves(records, key, group)
            .groupBy(F.col("grp").alias(group)).agg(F.sum("delta").alias("count")))
