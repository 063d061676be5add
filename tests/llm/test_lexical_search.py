"""Ranked search against scores worked out term by term for all pairs."""

import math
import random
import re
from collections import Counter

from logweave.llm import lexical_search
from logweave.llm.lexical_search import BestDocuments, Impacts, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, k):
    docs = [(d, terms(t)) for d, t in documents if terms(t)]
    count, length = len(docs), sum(len(t) for _, t in docs)
    df = Counter(term for _, t in docs for term in set(t))
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, found in docs:
            tf, m = Counter(found), 100 - 75 + (75 * len(found) * count) // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * tf[t]) // (1000 * tf[t] + 8 * m)) for t in terms(text) if t in tf)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def tables(spark):
    random.seed(9)
    words = [f"w{int(random.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Été", "漢字", "É", "ẞ", "x_y", "a-b", "A1"]
    texts = [" ".join(random.choices(words, k=random.choice([0, 1, 5, 40, 300]))) for _ in range(400)]
    texts += [None, "", "?!", "same words here"] + ["same words here"] * 20 + ["w1 " * 50_000]
    documents = [*enumerate(texts), (None, "same words here"), (3, "w2 w3 again")]
    items = [(i, " ".join(random.choices(words, k=random.randint(1, 30)))) for i in range(25)]
    items += [(100, None), (101, "??"), (102, "same SAME words"), (102, "same SAME words"), (103, "unheard")]
    return (documents, items, spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(5),
            spark.createDataFrame(items, "item_id long, text string"))


def test_search_finds_the_best_of_all_pairs(spark, monkeypatch):
    documents, items, document_rows, item_rows = tables(spark)
    want = brute_force(documents, items, 10)
    assert Counter(map(tuple, search(document_rows, item_rows).collect())) == want
    assert Counter(map(tuple, search(document_rows, item_rows, most_characters=700).collect())) == want
    assert search(document_rows.limit(0), item_rows).count() == 0
    assert search(document_rows, item_rows.limit(0)).count() == 0


def test_bounds_hold_and_spare_most_documents(monkeypatch):
    monkeypatch.setattr(lexical_search, "TOGETHER", 4000)
    random.seed(2)
    frequencies = {f"t{i}".encode(): i + 1 for i in range(3000)}
    impacts = Impacts(5000, 500_000, frequencies)
    items = [Counter(random.choices([*frequencies], k=30)) for _ in range(20)]
    found = BestDocuments(items, 10)
    for i in range(3000):
        found.add(i, impacts.of(Counter(random.choices([*frequencies], k=100))))
    bounds = found.bounds()
    for at in range(0, 3000, 50):
        for i, item in enumerate(items):
            assert bounds[at, i] >= sum(n * found.waiting[at][1].get(t, 0) for t, n in item.items())
    found.score()
    assert found.scored < 0.2 * 3000 * 20
