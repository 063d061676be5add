"""Held-out accuracy of the classifiers, and mixtures against their targets, on invented texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm.mixing import mix, mixed_documents
from logweave.llm.quality import drop_low_quality, judge_quality

ENGLISH = "the and of to in is that for was with this from are not have they which one you were all her would there".split()
GERMAN = "der die und das nicht von sie ist des sich mit dem dass ein eine auf für auch werden wurde durch schon".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain sentences in two languages; every fifth row is invented junk; odd rows at the end."""
    random.seed(8)
    rows = []
    for i in range(600):
        words = random.choices(GERMAN if i % 4 == 0 else ENGLISH, k=random.randint(20, 200))
        if i % 5 == 0:
            words = [w.upper() + "!!$" for w in words] if i % 2 else [words[0]] * len(words)
        rows.append((i, " ".join(words), "de" if i % 4 == 0 else "en", i))
    rows += [(600, None, "en", 0), (601, "", None, 0), (None, " ".join(ENGLISH), "en", 0), (1, "an id again", "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, copies long").repartition(3)


def test_quality_on_documents_without_labels(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 600, 3)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    rows = judge_quality(corpus, labels).collect()
    assert len(rows) == 604
    held_out = [r for r in rows if r.doc_id and r.doc_id < 600 and r.doc_id % 3]
    good = [r.kept for r in held_out if r.doc_id % 5]
    junk = [r.kept for r in held_out if r.doc_id % 5 == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(junk) / len(junk) < 0.05
    left = drop_low_quality(corpus, labels)
    assert left.columns == corpus.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in rows if r.kept)


def test_quality_without_labels_or_documents(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(corpus, none).where("kept").count() == 604
    assert judge_quality(corpus.limit(0), none).count() == 0


def test_mixture_meets_its_targets(corpus, tokenizer):
    rows = mix(corpus, tokenizer, weights={"de": 0.5, "en": 0.5}, least=1.0).collect()
    assert len(rows) == 604
    tokens = Counter()
    for r in rows:
        assert r.rate >= 1 and r.copies in (int(r.rate), int(r.rate) + 1)
        assert abs(sum(r.domains.values()) - 1) < 1e-9
        for name, share in r.domains.items():
            tokens[name] += r.n_tokens * r.rate * share
    assert abs(tokens["de"] / sum(tokens.values()) - 0.5) < 0.01
    right = [max(r.domains, key=r.domains.get) == ("de" if r.doc_id % 4 == 0 else "en")
             for r in rows if r.doc_id and 1 < r.doc_id < 600 and r.doc_id % 5]
    assert sum(right) / len(right) > 0.98
    mixed = mixed_documents(corpus, tokenizer, weights={"de": 0.5, "en": 0.5}, least=1.0)
    assert mixed.columns == corpus.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_any_weights_are_met(spark, tokenizer, caplog):
    random.seed(21)
    words = {"en": ENGLISH, "de": GERMAN, "xx": [w[::-1] + "q" for w in GERMAN]}
    rows = [(i, " ".join(random.choices(words[lang], k=random.randint(50, 100))), lang, i, i, i)
            for i, lang in enumerate(random.choices([*words], [5, 3, 1], k=600))]
    rows += [(9000, "the and of " * 100_000, "en", 0, 0, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, _id long, _copies long, id long")
    for weights in ({"en": 0.2, "de": 0.2, "xx": 0.6}, {"en": 0.3, "de": 0.7}, {"xx": 1.0}):
        tokens = Counter()
        for r in mix(table, tokenizer, weights=weights).collect():
            for name, share in r.domains.items():
                tokens[name] += r.n_tokens * r.rate * share
        assert all(abs(tokens[name] / sum(tokens.values()) - weights.get(name, 0)) < 0.01 for name in words)
    only = mixed_documents(table, tokenizer, weights={"xx": 1.0})
    assert only.columns == table.columns and {r.lang for r in only.select("lang").distinct().collect()} == {"xx"}


def test_rare_domains_take_part(spark, tokenizer):
    random.seed(13)
    rows = [(i, " ".join(random.choices(ENGLISH, k=50)), "en") for i in range(2000)]
    rows += [(2000 + i, " ".join(random.choices(GERMAN, k=50)), "de") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mix(table, tokenizer, weights={"de": 0.1, "en": 0.9}, most_labels=40).collect()
    assert all((r.domains["de"] > 0.5) == (r.doc_id >= 2000) for r in found)
    assert all(r.rate > 10 for r in found if r.doc_id >= 2000)
    with pytest.raises(ValueError, match="fr"):
        mix(table, tokenizer, weights={"en": 0.5, "fr": 0.5})


def test_mixture_of_odd_tables(corpus, tokenizer):
    assert mix(corpus.limit(0), tokenizer).count() == 0
    unlabelled = corpus.withColumn("lang", F.lit(None).cast("string"))
    assert {r.rate for r in mix(unlabelled, tokenizer).collect()} == {1.0}
