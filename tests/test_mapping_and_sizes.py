"""Field mappings of nested documents, and change sizes within their rank error. All documents are made up."""

import datetime as dt
import random

from logweave.functions import mapping
from logweave.plans import changes
from helpers import rows


def test_types_fit_all_values_at_any_depth(spark, monkeypatch):
    sources = ['{"a": 1, "b": {"c": [1, [2.0, null]], "d": "x"}, "e": [], "f": null}',
               '{"a": 2.5, "b": {"c": 3, "d": {"x": true}}, "g": [{"h": 1e2}, {"h": 4}], "i": true}',
               '{"a": 7, "i": "yes", "n": ' + "9" * 6000 + ', "deep": ' + "[" * 500 + "1" + "]" * 500 + "}"]
    docs = spark.createDataFrame([(s,) for s in sources], "source string").coalesce(1)
    want = [("a", "number", 3), ("b", "object", 2), ("b.c", "number", 2), ("b.d", "conflict", 2), ("b.d.x", "boolean", 1),
            ("deep", "integer", 1), ("g", "object", 1), ("g.h", "number", 1), ("i", "string", 2), ("n", "integer", 1)]
    assert rows(mapping.field_mapping(docs), "path", "type", "documents") == want
    assert mapping.field_mapping(docs.limit(0)).count() == 0


def test_percentiles_keep_their_rank_error_when_merged(spark):
    random.seed(3)
    start = dt.datetime(2025, 3, 3)
    events = [(start + dt.timedelta(seconds=random.randrange(3 * 86_400)), 0, int(random.paretovariate(0.5))) for _ in range(60_000)]
    events += [(None, 0, 5), (start, None, 5)]
    table = spark.createDataFrame(events, "at timestamp, size_old long, size_new long").repartition(7)
    hours = changes.size_summaries(table)
    for day in changes.merged_summaries(hours, "1 day").selectExpr(
            "window_start", "changes", *(f"kll_sketch_get_quantile_bigint(sketch, {q}D) as q{i}" for i, q in enumerate((0.5, 0.9, 0.99)))).collect():
        sizes = [new for at, old, new in events if at and old is not None and at.date() == day.window_start.date()]
        assert day.changes == len(sizes)
        for size, share in zip(day[2:], (0.5, 0.9, 0.99)):
            assert size in sizes
            assert sum(s <= size for s in sizes) / len(sizes) >= share - 0.01
            assert sum(s < size for s in sizes) / len(sizes) <= share + 0.01
