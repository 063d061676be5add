"""Vector search against brute force on generated vectors."""

from collections import defaultdict

import numpy as np

from logweave.llm.vector_search import search

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, queries, nearest):
    ids = np.array([r[0] for r in rows])
    data = np.array([r[1] for r in rows], np.float32).astype(float)
    want = {}
    for i in queries:
        scores = data @ data[i]
        order = np.lexsort((ids, -scores))
        want[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order if j != i][:nearest]
    return want


def test_recall_on_clusters_of_differing_length(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    data = (centres[rng.integers(0, 30, 4000)] + 0.5 * rng.normal(size=(4000, 24))) * rng.uniform(0.5, 1.5, (4000, 1))
    data[1000:1800] = data[1000]  # many copies of one vector
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(data)]
    odd = [(9000, None, 0), (9020, [], 0), (9040, [0.0] * 24, 0), (9060, [float("nan")] * 24, 0), (9080, [1.0], 0),
           (9100, [None] * 24, 0), (9120, [float("inf")] * 24, 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = defaultdict(list)
    for r in search(table, table.where("vec_id % 20 = 0"), nearest=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, range(0, 4000, 20), 10)
    assert set(got) == set(want)
    hits = 0
    for query, best in want.items():
        assert len(got[query]) == 10
        hits += len({i for i, _ in best} & {i for i, _ in got[query]})
        exact = dict(brute_force(rows, [query], 4000)[query]) if query % 400 == 0 else {}
        assert all(abs(exact[i] - score) < 1e-9 for i, score in got[query] if exact)
    assert hits / (10 * len(want)) > 0.95


def test_a_few_long_vectors_spoil_nothing(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(9000, 16))
    data /= np.linalg.norm(data, axis=1)[:, None]
    data[::450] *= 3
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = defaultdict(set)
    for r in search(table, table.where("vec_id % 50 = 0")).collect():
        got[r.query_id].add(r.vec_id)
    want = brute_force(rows, range(0, 9000, 50), 20)
    assert all(len(got[query]) == 20 for query in want)
    assert sum(len(got[query] & {i for i, _ in best}) for query, best in want.items()) / (20 * len(want)) > 0.9


def test_every_query_finds_enough(spark):
    for seed in range(3):
        data = np.random.default_rng(seed).normal(size=(60, 256))
        table = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in enumerate(data)], SCHEMA)
        counts = search(table, table).groupBy("query_id").count().collect()
        assert len(counts) == 60 and {r["count"] for r in counts} == {20}


def test_few_vectors_are_all_found(spark):
    rows = [(20 * i, [1.0, float(i % 3)], 0) for i in range(7)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = search(table, table).collect()
    want = brute_force(rows, range(7), 20)
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {
        (q, rank, i) for q, best in want.items() for rank, (i, _) in enumerate(best, 1)}
    assert search(table.limit(0), table).count() == 0
    assert search(table, table.limit(0)).count() == 0
