"""The bucketed running operators against a plain per-key scan."""

import random

from pyspark.sql import functions as F

from logweave.operators.ordered import previous_row, prior_max, running_count, running_sum


def _data(spark, n=400, seed=3):
    rnd = random.Random(seed)
    # one hot key holds about a third of the rows
    data = [(("hot" if rnd.random() < 0.34 else f"k{rnd.randrange(12)}"), i,
             rnd.randrange(20), rnd.randrange(-5, 6)) for i in range(n)]
    rnd.shuffle(data)
    return data, spark.createDataFrame(data, "k string, o long, b long, v long")


def _brute(data):
    by_key = {}
    for k, o, b, v in data:
        by_key.setdefault(k, []).append((b, o, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        total, best, prev = 0, None, None
        for n, (b, o, v) in enumerate(items, 1):
            total += v
            out[(k, o)] = (n, total, best, prev)
            best = v if best is None else max(best, v)
            prev = v
    return out


def test_running_operators_match_a_plain_scan(spark):
    data, df = _data(spark)
    expect = _brute(data)
    order = ["b", "o"]
    got = running_count(df, ["k"], order, ["b"], "n")
    got = running_sum(got, ["k"], order, ["b"], F.col("v"), "s")
    got = prior_max(got, ["k"], order, ["b"], "v", "m")
    got = previous_row(got, ["k"], order, ["b"], ["v"], prefix="p_")
    for r in got.collect():
        assert (r.n, r.s, r.m, r.p_v) == expect[(r.k, r.o)]
        assert r.p_exists == (r.n > 1)


def test_running_count_without_keys_numbers_densely(spark):
    df = spark.range(0, 1000).withColumn("b", F.col("id") % 7)
    got = running_count(df, [], ["b", "id"], ["b"], "n")
    assert sorted(r.n for r in got.collect()) == list(range(1, 1001))
